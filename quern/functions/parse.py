"""Text-to-number parsing as column expressions.

Numbers are validated by pattern before they are cast, so that only plain
decimals are accepted: Spark's own casts would also take ``NaN``,
``Infinity``, hexadecimal floats and ``d``/``f`` suffixes.

The readers apply these in stages (trim, split, pick fields, parse,
check), each stage a projection over named columns. A parsed value is
referenced several times (null test, finiteness, output); as a named
column it is computed once, where a nested expression would be rebuilt at
every reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a
# fraction alone, as in '.5'), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# White space trimmed around lines and fields.
WHITE_SPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and newlines."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank(c) -> Column:
    """True when the text is empty after trimming white space."""
    return trim_spaces(c) == F.lit("")


def strip_trailing_commas(c) -> Column:
    """Drop trailing empty fields, as a split that discards trailing empties.

    The regular expression runs only on texts that end with a comma.
    """
    text = _col(c)
    return F.when(text.endswith(","), F.regexp_replace(text, r",+$", "")).otherwise(text)


def fields(c) -> Column:
    """Split on commas with no quoting, after dropping trailing empty fields."""
    return F.split(strip_trailing_commas(c), ",", -1)


def field(fields_col, position: int) -> Column:
    """Field ``position`` (1-based; negative counts from the end), trimmed; NULL if absent."""
    return trim_spaces(F.try_element_at(_col(fields_col), F.lit(position)))


def decimal_text(c) -> Column:
    """True when a trimmed text is a plain decimal."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c) -> Column:
    """A trimmed plain decimal as a double (possibly infinite), else NULL."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def finite(c) -> Column:
    """The double if finite, else NULL."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def finite_double(c) -> Column:
    """Parse a plain decimal (spaces around it allowed) to a finite double, else NULL.

    Convenience for single use; the readers use ``parse_decimal`` and
    ``finite`` in separate stages.
    """
    return finite(parse_decimal(trim_spaces(c)))


def _integer(c, spark_type: str) -> Column:
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))


def int32(c) -> Column:
    """A trimmed integer text as a 32-bit integer, else NULL (also on overflow)."""
    return _integer(c, "int")


def int64(c) -> Column:
    """A trimmed integer text as a 64-bit integer, else NULL (also on overflow)."""
    return _integer(c, "bigint")


def settle(df: DataFrame, keep: list[str], parsed: list[Column]) -> DataFrame:
    """Emit ``parsed`` columns through a one-row generator, next to ``keep``.

    Filters on a derived column are normally pushed below the projections
    that compute it, with the column's whole expression substituted into
    the filter at every reference (and then computed again above). A
    generator's output cannot be substituted, so filters on the parsed
    columns (accepted rows, a distance range) stay above this point and
    read the values computed once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*parsed))))
