"""Column expressions shared by the readers and jobs (all JVM-side)."""

from quern.functions.parse import (
    blank, decimal_text, field, fields, finite, finite_double, int32, int64, parse_decimal,
    strip_trailing_commas, trim_spaces,
)
from quern.functions.rounding import round_half_up
from quern.functions.render import fixed3, java_double

__all__ = [
    "blank", "decimal_text", "field", "fields", "finite", "finite_double", "int32", "int64",
    "parse_decimal",
    "strip_trailing_commas", "trim_spaces", "round_half_up", "fixed3", "java_double",
]
