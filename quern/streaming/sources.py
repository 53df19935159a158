"""Streaming file sources producing the line-table shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.sources.lines import LINE_SCHEMA, relative_path


def stream_lines(spark: SparkSession, folder: str, fmt: str = "parquet", glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream lines from files arriving under ``folder``.

    ``fmt='parquet'`` reads line-table files; ``fmt='text'`` reads raw text,
    where ``path`` is the file's path below ``folder`` and ``line_no`` is
    NULL (no streaming job here needs it).
    """
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "parquet":
        return reader.schema(LINE_SCHEMA).parquet(folder).select("path", "line_no", "line")
    raw = reader.option("lineSep", "\n").text(folder)
    return raw.select(
        relative_path(folder, "_metadata.file_path").alias("path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"))


def run_until_idle(writer) -> None:
    """Start a stream writer, process every arrived file, and stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
