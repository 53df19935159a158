"""Rounding to the nearest integer with halves going up (toward +infinity)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c) -> Column:
    """Nearest integer as BIGINT; 2.5 gives 3 and -0.5 gives 0.

    ``floor(x + 0.5)`` is wrong for 0.49999999999999994 (the sum rounds up
    to 1.0), and Spark's ``round``/``bround`` send -0.5 to -1 and 2.5 to 2,
    so the fraction is compared with one half instead. Callers bound ``x``
    first; the floor of a huge double does not fit a BIGINT.
    """
    x = F.col(c) if isinstance(c, str) else c
    base = F.floor(x)
    return (base + F.when(x - base >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def bucket_bounds(lo: int, hi: int):
    """The value range ``[lo - 0.5, hi - 0.5)`` whose rounded value lies in ``[lo, hi)``."""
    return float(lo) - 0.5, float(hi) - 0.5
