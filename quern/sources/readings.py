"""Keyed readings: headerless ``key,value`` lines; further fields are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.parse import blank, field, fields, finite, int32, parse_decimal, settle


def classify_readings(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('blank', 'accepted', 'rejected'), ``key`` INT and ``value`` DOUBLE."""
    base = ["path", "line_no", "line"]
    s1 = lines.select(*base, fields("line").alias("__f"))
    s2 = s1.select(*base, F.size("__f").alias("__n"), field("__f", 1).alias("__k"),
                   field("__f", 2).alias("__v"))
    s3 = s2.select(*base, "__n", int32("__k").alias("key"), parse_decimal("__v").alias("__d"))
    s4 = s3.select(*base, "__n", "key", finite("__d").alias("value"))
    good = (F.col("__n") >= 2) & F.col("key").isNotNull() & F.col("value").isNotNull()
    kind = (F.when(blank("line"), F.lit("blank"))
            .when(good, F.lit("accepted")).otherwise(F.lit("rejected")))
    return settle(s4, base, [kind.alias("kind"), F.col("key"), F.col("value")])


def keyed_values(lines: DataFrame) -> DataFrame:
    """Accepted readings: ``path, line_no, key, value``."""
    return (classify_readings(lines).where(F.col("kind") == "accepted")
            .select("path", "line_no", "key", "value"))


def reading_rejects(lines: DataFrame) -> DataFrame:
    """Rejected non-blank lines: ``path, line_no, line``."""
    return (classify_readings(lines).where(F.col("kind") == "rejected")
            .select("path", "line_no", "line"))
