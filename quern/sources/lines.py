"""Line tables: ``(path, line_no, line)`` rows from Parquet or raw text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.storage import qualified

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored line table (Parquet with ``path, line_no, line``)."""
    return spark.read.parquet(path).select("path", "line_no", "line")


def relative_path(root: str, file_col: str = "file") -> F.Column:
    """A file's path below ``root``, from the file URI Spark reports.

    The URI's scheme part varies (``file:/`` or ``file:///``), so the root's
    bare path is located in it with a plain substring search and the rest
    after it is kept; no regular expression runs per row.
    """
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/")) + "/"
    uri = F.col(file_col)
    at = F.instr(uri, bare)
    return F.when(at > 0, F.substr(uri, at + F.lit(len(bare)))).otherwise(uri)


def read_text_lines(spark: SparkSession, root: str, glob: str | None = None,
                    numbered: bool = True) -> DataFrame:
    """Read every text file under ``root`` into a line table.

    Lines end at ``\\n`` only, so a trailing carriage return stays in the
    text. Line numbers are computed without sending a file through one
    task: each input split is counted, the counts of the splits before it
    in the same file give its first line number, and a row's place inside
    its split comes from ``monotonically_increasing_id`` (consecutive
    within a split, which one task reads in order). Only the per-split
    summary, one row per split, is joined back; adaptive execution
    broadcasts it when its measured size is small.

    ``numbered=False`` skips the numbering (``line_no`` is NULL), saving a
    scan and the join for jobs that never report line numbers.
    """
    root = qualified(spark, root)  # a relative root could match inside a parent folder's name
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(root).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
    )
    if not numbered:
        return raw.select(relative_path(root).alias("path"),
                          F.lit(None).cast("bigint").alias("line_no"), "line")
    splits = raw.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("rid").alias("first_rid"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select(
        "file", "block", "first_rid", relative_path(root).alias("path"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_rid") + 1).alias("base"))
    return (raw.join(splits, ["file", "block"])
            .select("path", (F.col("base") + F.col("rid")).alias("line_no"), "line"))
