"""The streaming jobs: trip bucket means, keyed means, the employee join, graph labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators.labels import edges_of, lowered, seed_labels, sent
from quern.operators.state import StateTable, least_values
from quern.session import line_table, run_dir
from quern.sources.adjacency import adjacency_lines_accepted
from quern.sources.lines import read_line_table
from quern.sources.readings import keyed_values
from quern.sources.staff import departments, employees
from quern.sources.trips import classify_trips, with_bucket
from quern.storage import store
from quern.streaming.snapshots import latest, newest_rows, publish
from quern.streaming.sources import run_until_idle, stream_lines


def trip_means_stream(spark: SparkSession, source: str, work_dir: str, fmt: str = "parquet",
                      glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the trip bucket means over files arrived under ``source``; return the result.

    State (per-bucket count and sum) and progress live in
    ``work_dir/checkpoint``; every batch publishes the current
    ``bucket, trips, mean_total`` under ``work_dir/out``.
    """
    lines = stream_lines(spark, source, fmt, glob, files_per_batch)
    trips = with_bucket(classify_trips(lines).where(F.col("kind") == "accepted"))
    agg = trips.groupBy("bucket").agg(F.count(F.lit(1)).alias("trips"),
                                      F.sum("total_amount").alias("total_sum"))
    result = agg.select("bucket", "trips", (F.col("total_sum") / F.col("trips")).alias("mean_total"))
    run_until_idle(result.writeStream.outputMode("complete")
                   .option("checkpointLocation", f"{work_dir}/checkpoint")
                   .foreachBatch(publish(f"{work_dir}/out")))
    return latest(spark, f"{work_dir}/out")


def hourly_totals_stream(spark: SparkSession, source: str, work_dir: str, fmt: str = "parquet",
                         glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Trips and revenue per pickup hour over files arrived under ``source``: ``hour, trips, total_sum``.

    Each batch publishes only the hours it changed, so a late trip corrects
    its own hour whenever it arrives; readers take an hour's newest row.
    Without a watermark, no hour is ever closed. There is one state for each
    hour, however many trips it has.
    """
    lines = stream_lines(spark, source, fmt, glob, files_per_batch)
    trips = classify_trips(lines, with_pickup=True).where(F.col("kind") == "accepted")
    # The stream's clock is UTC whatever the session's, so that hours keep their written time.
    hour = F.date_trunc("hour", "pickup").cast("timestamp_ntz")
    totals = trips.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"),
                                                   F.sum("total_amount").alias("total_sum"))
    run_until_idle(totals.writeStream.outputMode("update")
                   .option("checkpointLocation", f"{work_dir}/checkpoint")
                   .foreachBatch(publish(f"{work_dir}/out")))
    return newest_rows(spark, f"{work_dir}/out", "hour")


def keyed_means_stream(spark: SparkSession, source: str, work_dir: str, fmt: str = "parquet",
                       glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the keyed means over files arrived under ``source``: ``key, count, mean_value``.

    Each batch publishes only the keys it changed; readers take a key's newest row.
    """
    values = keyed_values(stream_lines(spark, source, fmt, glob, files_per_batch))
    agg = values.groupBy("key").agg(F.count(F.lit(1)).alias("count"),
                                    F.sum("value").alias("value_sum"))
    result = agg.select("key", "count", (F.col("value_sum") / F.col("count")).alias("mean_value"))
    run_until_idle(result.writeStream.outputMode("update")
                   .option("checkpointLocation", f"{work_dir}/checkpoint")
                   .foreachBatch(publish(f"{work_dir}/out")))
    return newest_rows(spark, f"{work_dir}/out", "key")


def join_stream(spark: SparkSession, source: str, department_lines: DataFrame, work_dir: str,
                fmt: str = "parquet", glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Join arriving employee files to the fixed departments; append rows to ``work_dir/out``.

    Spark broadcasts the department list when its measured size allows it;
    the file sink and the checkpoint make each output row appear
    exactly once across restarts.
    """
    emps = employees(stream_lines(spark, source, fmt, glob, files_per_batch))
    depts = departments(department_lines).select("dno", F.col("name").alias("dname"))
    rows = emps.select("dno", F.col("name").alias("ename")).join(depts, "dno")
    run_until_idle(rows.select("dno", "ename", "dname").writeStream.format("parquet")
                   .option("checkpointLocation", f"{work_dir}/checkpoint")
                   .option("path", f"{work_dir}/out").outputMode("append"))
    return spark.read.parquet(f"{work_dir}/out")


def graph_labels_stream_run(spark: SparkSession, source: str, work_dir: str, rounds: int = 5,
                            fmt: str = "parquet", glob: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep five-round labels current as adjacency files arrive: ``id, label``.

    The labels after every round are a state table of their own. A batch
    starts from its new vertices and links and stores, round by round, only
    the labels that these lower: those within ``rounds`` links of them.
    What was stored before is looked up, not worked out again. A replayed
    batch finds its own changes, and merging them twice changes nothing.
    """
    tables = [StateTable(spark, f"{work_dir}/labels/after={r}", least_values(["id"], "label"))
              for r in range(rounds + 1)]

    def known(r: int) -> DataFrame:
        labels = tables[r].current()
        return spark.createDataFrame([], "id bigint, label bigint") if labels is None else labels

    def on_batch(batch: DataFrame, epoch: int) -> None:
        new = adjacency_lines_accepted(batch).select("id", "links")
        fresh = spark.read.parquet(store(new, f"{work_dir}/accepted/epoch={epoch}", once=True))
        fresh_edges = spark.read.parquet(store(edges_of(fresh), f"{work_dir}/edges/epoch={epoch}", once=True))
        # A link stored twice sends the same label twice, which leaves every minimum unchanged.
        edges = spark.read.parquet(f"{work_dir}/edges").select("src", "dst")
        arrived = seed_labels(fresh)
        for r, table in enumerate(tables):
            path = f"{work_dir}/changes/epoch={epoch}/after={r}"
            changed = spark.read.parquet(store(lowered(arrived, known(r)), path, once=True))
            table.merge(str(epoch), changed)
            if r < rounds:
                # A vertex keeps its label; it also sends it along all links if new, and along new links in any case.
                arrived = changed.unionByName(sent(changed, edges)).unionByName(sent(known(r), fresh_edges))

    run_until_idle(stream_lines(spark, source, fmt, glob, files_per_batch).writeStream
                   .option("checkpointLocation", f"{work_dir}/checkpoint")
                   .foreachBatch(on_batch))
    return known(rounds)


# Jobs over a data folder whose line tables are the arriving files.

def _table_stream(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Where a table's files arrive: its own folder, or ``<table>*.parquet`` files in ``data_dir``."""
    from quern import storage
    folder = line_table(data_dir, table)
    if storage.is_dir(spark, folder):
        return folder, None
    return data_dir, f"{table}*.parquet"


def trip_fare_means_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming trip means over the trip line files of ``data_dir``."""
    source, glob = _table_stream(spark, data_dir, "trip_lines")
    return trip_means_stream(spark, source, work_dir or run_dir(spark, "trip_fare_means_stream"),
                             glob=glob)


def trip_hourly_totals_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming totals per pickup hour over the trip line files of ``data_dir``."""
    source, glob = _table_stream(spark, data_dir, "trip_lines")
    return hourly_totals_stream(spark, source, work_dir or run_dir(spark, "trip_hourly_totals_stream"), glob=glob)


def keyed_value_means_stream(spark: SparkSession, data_dir: str,
                             work_dir: str | None = None) -> DataFrame:
    """Streaming keyed means over the reading line files of ``data_dir``."""
    source, glob = _table_stream(spark, data_dir, "pair_lines")
    return keyed_means_stream(spark, source,
                              work_dir or run_dir(spark, "keyed_value_means_stream"), glob=glob)


def employee_department_join_stream(spark: SparkSession, data_dir: str,
                                    work_dir: str | None = None) -> DataFrame:
    """Streaming join of the employee line files of ``data_dir`` to its departments."""
    depts = read_line_table(spark, line_table(data_dir, "department_lines"))
    source, glob = _table_stream(spark, data_dir, "employee_lines")
    return join_stream(spark, source, depts,
                       work_dir or run_dir(spark, "employee_department_join_stream"), glob=glob)


def graph_labels_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming five-round labels over the adjacency line files of ``data_dir``."""
    source, glob = _table_stream(spark, data_dir, "adjacency_lines")
    return graph_labels_stream_run(spark, source,
                                   work_dir or run_dir(spark, "graph_labels_stream"), glob=glob)
