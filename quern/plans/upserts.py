"""Incremental jobs: merge input files batch by batch into stored state tables.

The batch list is the set of input file paths (or month folders), a
metadata-sized list. All new batches are read and aggregated in one pass,
each for itself, so the work follows their rows and not their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators.state import StateTable, add_counts, latest_values
from quern.session import line_table, run_dir
from quern.sources.lines import read_line_table
from quern.sources.matrices import matrix_cells
from quern.sources.readings import keyed_values
from quern.sources.trips import classify_trips, with_bucket


def _merge_new(table: StateTable, lines: DataFrame, batch: F.Column,
               rows: Callable[[DataFrame], DataFrame]) -> StateTable:
    """Merge the batches of ``lines`` that ``table`` does not have yet, in the order of their names.

    ``rows`` turns lines into one row per ``batch`` and key.
    """
    new = table.missing(sorted(r[0] for r in lines.select(batch.alias("b")).distinct().collect()))
    if new:
        table.merge_all(new, rows(lines.where(batch.isin(new))))
    return table


def merge_keyed_batches(spark: SparkSession, lines: DataFrame, state_root: str) -> StateTable:
    """Merge each file's accepted readings as one batch, in path order."""
    table = StateTable(spark, state_root, add_counts(["key"], ["count", "value_sum"]))
    return _merge_new(table, lines, F.col("path"), lambda new: keyed_values(new).groupBy(
        F.col("path").alias("batch"), "key").agg(F.count(F.lit(1)).alias("count"), F.sum("value").alias("value_sum")))


def keyed_value_state_upsert(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Per-key ``key, count, value_sum, mean_value`` after merging every reading file."""
    out_dir = out_dir or run_dir(spark, "keyed_value_state_upsert")
    lines = read_line_table(spark, line_table(data_dir, "pair_lines"))
    table = merge_keyed_batches(spark, lines, f"{out_dir}/state")
    current = table.current()
    if current is None:
        current = spark.createDataFrame([], "key int, count bigint, value_sum double")
    return current.select(
        "key", "count", "value_sum", (F.col("value_sum") / F.col("count")).alias("mean_value"))


def month_folder(path: F.Column) -> F.Column:
    """The ``yellow/YYYY-MM/`` folder of a trip file path."""
    return F.regexp_extract(path, r"^(.*/)[^/]*$", 1)


def merge_trip_batches(spark: SparkSession, lines: DataFrame, state_root: str) -> StateTable:
    """Merge each month folder's kept trips as one batch, in folder order."""
    table = StateTable(spark, state_root, add_counts(["bucket"], ["trips", "total_sum"]))
    folder = month_folder(F.col("path"))
    return _merge_new(table, lines, folder, lambda new: with_bucket(
        classify_trips(new).where(F.col("kind") == "accepted")).groupBy(folder.alias("batch"), "bucket").agg(
            F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_sum")))


def trip_bucket_state_upsert(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Per-bucket ``bucket, trips, total_sum, mean_total`` after merging every month."""
    out_dir = out_dir or run_dir(spark, "trip_bucket_state_upsert")
    lines = read_line_table(spark, line_table(data_dir, "trip_lines"))
    table = merge_trip_batches(spark, lines, f"{out_dir}/state")
    current = table.current()
    if current is None:
        current = spark.createDataFrame([], "bucket bigint, trips bigint, total_sum double")
    return current.select(
        "bucket", "trips", "total_sum", (F.col("total_sum") / F.col("trips")).alias("mean_total"))


def merge_cell_batches(spark: SparkSession, lines: DataFrame, state_root: str) -> dict:
    """Merge each matrix file as one batch into its matrix's cell table, in path order."""
    tables = {}
    for matrix, prefix in (("M", "m/"), ("N", "n/")):
        table = StateTable(spark, f"{state_root}/{matrix}", latest_values(["i", "j"], ["v"]))
        tables[matrix] = _merge_new(
            table, lines.where(F.col("path").startswith(prefix)), F.col("path"),
            lambda new: matrix_cells(new).groupBy(F.col("path").alias("batch"), "i", "j").agg(F.max("v").alias("v")))
    return tables


def matrix_cell_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``matrix, i, j, v`` of both stored cell tables after merging every file."""
    out_dir = out_dir or run_dir(spark, "matrix_cell_upsert")
    lines = read_line_table(spark, line_table(data_dir, "matrix_lines"))
    tables = merge_cell_batches(spark, lines, f"{out_dir}/state")
    out = None
    for matrix, table in tables.items():
        current = table.current()
        if current is None:
            continue
        part = current.select(F.lit(matrix).alias("matrix"), "i", "j", "v")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "matrix string, i bigint, j bigint, v double")
    return out
