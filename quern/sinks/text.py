"""Plain text output: one line per row, no header, optionally ordered.

Ordering uses a global sort, which range-partitions the rows, so the part
files are themselves in order and no single task has to take every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.storage import store


def write_lines(df: DataFrame, path: str, line: str = "line",
                order_by: list[str] | None = None) -> str:
    """Write column ``line`` as text files under ``path``; return ``path``."""
    out = df.orderBy(*order_by) if order_by else df
    return store(out.select(F.col(line).alias("value")), path, "text")


def kv_line(key, value_text) -> F.Column:
    """``key TAB value``."""
    return F.concat(F.col(key).cast("string"), F.lit("\t"), value_text)
