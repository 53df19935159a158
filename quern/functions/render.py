"""Number-to-text rendering for the text outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double(c) -> Column:
    """A double as Java prints it: ``23.0``, ``0.5``, ``1.0E7``, ``1.0E-4``."""
    x = F.col(c) if isinstance(c, str) else c
    return x.cast("double").cast("string")


# Splits a double's 53 binary digits into two halves.
_SPLIT = float((1 << 27) + 1)


def fixed3(c) -> Column:
    """A double with exactly three decimals, halves away from zero, no grouping.

    A cast to ``DECIMAL(38,3)`` rounds halves up and prints plain digits;
    it is cheaper than Java's formatter, which is kept for magnitudes the
    decimal cannot hold and for negative zero. ``format_number`` would add
    thousands separators. Both round the shortest decimal that reads back
    as the double, which may be a half-way point where the double itself is
    just below it (1.0005). Such a value is first moved down by a few units
    in its last place. From 2**39 on, ten-thousandths are no longer exact, so
    the whole part is set aside and only the rest is rounded. From 2**63 on,
    the shortest decimal decides.
    """
    x = F.col(c) if isinstance(c, str) else c
    size = F.abs(x)
    whole = size.try_cast("bigint")
    rest = _halves_settled(size - whole.cast("double")).try_cast("decimal(4,3)")
    large = F.concat(F.when(x < 0, "-").otherwise(""), (whole.cast("decimal(19,0)") + rest).cast("string"))
    as_decimal = _halves_settled(x).try_cast("decimal(38,3)").cast("string")
    plain = (F.when((size >= float(1 << 39)) & (size < float(1 << 63)), large)
             .when(x != F.lit(0.0), as_decimal)
             .when(x.cast("string") == F.lit("0.0"), F.lit("0.000")))
    return F.coalesce(plain, F.format_string("%.3f", x))


def _halves_settled(x: Column) -> Column:
    """``x``, moved down where its shortest decimal is half-way between thousandths but ``x`` is below that."""
    size = F.abs(x)
    units = F.rint(size * 10_000)
    # The upper half of the digits times 10000 is exact, and so is the rest: their sum tells the side.
    upper = size * _SPLIT - (size * _SPLIT - size)
    below = (upper * 10_000 - units) + (size - upper) * 10_000 < 0
    return F.when((size < float(1 << 39)) & (units % 10 == 5) & below, x * (1 - 2.0 ** -50)).otherwise(x)
