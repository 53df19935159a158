"""Raw text in and out, stored state, and streaming restarts."""

from __future__ import annotations

import os

import pytest

from line_tables import write_tables
from quern.operators.state import StateTable, add_counts, latest_values
from quern.plans import audit, matrices, readings, trips, upserts
from quern.session import shared_dir
from quern.sinks.text import write_lines
from quern.sources.lines import read_text_lines
from quern.storage import store
from quern.streaming.jobs import join_stream, keyed_means_stream, trip_means_stream


def test_read_text_lines_numbers_lines_across_splits(spark, tmp_path):
    root = tmp_path / "raw"
    (root / "yellow" / "2015-01").mkdir(parents=True)
    expected = {}
    for name, n in (("yellow/2015-01/a.csv", 3000), ("yellow/2015-01/b.csv", 7), ("c.txt", 1)):
        texts = [f"{i},line {i}" + ("\r" if i % 5 == 0 else "") for i in range(n)]
        texts[min(2, n - 1)] = ""
        (root / name).write_bytes(("\n".join(texts) + "\n").encode())
        expected.update({(name, i + 1): t for i, t in enumerate(texts)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r["path"], r["line_no"]): r["line"]
               for r in read_text_lines(spark, str(root)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_text_output_is_ordered_and_exact(spark, tmp_path):
    means = spark.createDataFrame([(3, 2.5), (1, 23.0), (2, 1.0e7), (10, 0.0001)],
                                  "bucket bigint, mean_total double")
    out = write_lines(trips.text_lines(means), str(tmp_path / "text"), order_by=["bucket"])
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    text = "".join(open(os.path.join(out, f)).read() for f in files)
    assert text == "1\t23.0\n2\t1.0E7\n3\t2.5\n10\t1.0E-4\n"


def test_text_jobs_return_the_lines_they_write(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    for job, rows, key in ((trips.trip_fare_means_text, trips.trip_fare_means, "bucket"),
                           (readings.keyed_value_means_text, readings.keyed_value_means, "key")):
        out = str(tmp_path / key)
        lines = [r["line"] for r in job(spark, data, out).orderBy(key).collect()]
        files = sorted(f for f in os.listdir(f"{out}/text") if f.startswith("part-"))
        assert "".join(open(f"{out}/text/{f}").read() for f in files).splitlines() == lines
        parsed = [(int(k), float(v)) for k, v in (line.split("\t") for line in lines)]
        assert parsed == [tuple(r) for r in rows(spark, data).orderBy(key).collect()]


def test_store_replaces_nothing(spark, tmp_path):
    path = store(spark.range(3), str(tmp_path / "t"))
    assert os.listdir(tmp_path) == ["t"]
    with pytest.raises(FileExistsError):
        store(spark.range(5), path)
    assert spark.read.parquet(store(spark.range(5), path, once=True)).count() == 3


def test_matrix_sum_reads_stored_tiles_until_the_input_changes(spark, tmp_path):
    data = write_tables(tmp_path, spark, {"matrix_lines": [("m/a", "0,0,1"), ("n/a", "0,0,2")]})
    matrices.matrix_tiles(spark, data, rows=2, cols=2)
    tiled = os.listdir(os.path.join(shared_dir(spark), "quern", "tiles"))

    def total():
        return matrices.matrix_sum_from_tiles(spark, data, rows=2, cols=2).agg({"v": "sum"}).first()[0]

    assert total() == 3 and os.listdir(os.path.join(shared_dir(spark), "quern", "tiles")) == tiled
    spark.createDataFrame([("n/b", 1, "1,1,4")], "path string, line_no bigint, line string") \
        .write.mode("append").parquet(os.path.join(data, "matrix_lines.parquet"))
    assert total() == 7


def test_audit_counts_matrix_files_outside_both_folders(spark):
    lines = spark.createDataFrame([("m/a", 1, "0,0,1"), ("x/a", 1, "0,0,1"), ("x/a", 2, " ")],
                                  "path string, line_no bigint, line string")
    rows = sorted(tuple(r)[1:] for r in audit.audit_table("matrix_lines", lines).collect())
    assert rows == [("m/a", 1, 0, 0, 1, 0), ("x/a", 2, 1, 0, 0, 1)]


def test_state_table_merge_is_idempotent(spark, tmp_path):
    table = StateTable(spark, str(tmp_path / "state"), add_counts(["key"], ["count", "value_sum"]))
    b1 = spark.createDataFrame([(1, 2, 3.0), (2, 1, 1.0)], "key int, count bigint, value_sum double")
    b2 = spark.createDataFrame([(1, 1, 1.0), (3, 4, 4.0)], "key int, count bigint, value_sum double")
    assert table.merge("a", b1)
    assert table.merge("b", b2)
    assert not table.merge("a", b1)
    got = sorted(tuple(r) for r in table.current().collect())
    assert got == [(1, 3, 4.0), (2, 1, 1.0), (3, 4, 4.0)]


def test_a_small_batch_writes_few_rows(spark, tmp_path):
    table = StateTable(spark, str(tmp_path / "state"), latest_values(["key"], ["v"]))
    table.merge("large", spark.range(1000).selectExpr("id AS key", "0 AS v"))
    for n in range(1, 7):
        table.merge(f"small {n}", spark.createDataFrame([(n, n), (0, n)], "key bigint, v int"))
    assert sum(r["rows"] for r in table.ledger()[1:]) < 50
    assert len(table.live()) <= 4
    got = {r["key"]: r["v"] for r in table.current().collect()}
    assert got == {k: 0 for k in range(1000)} | {n: n for n in range(1, 7)} | {0: 6}


def test_many_batches_are_merged_in_their_order_at_the_cost_of_one(spark, tmp_path):
    def jobs(batches, name):
        table = StateTable(spark, str(tmp_path / name), latest_values(["key"], ["v"]))
        rows = spark.createDataFrame([(f"{b:02}", k, b) for b in range(batches) for k in (b, 99)], "batch string, key int, v int")
        spark.sparkContext.setJobGroup(name, name)
        assert len(table.merge_all([f"{b:02}" for b in range(batches)], rows)) == batches
        assert not table.merge_all(["00"], rows)
        assert {r["key"]: r["v"] for r in table.current().collect()} == {b: b for b in range(batches)} | {99: batches - 1}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs(30, "many") <= jobs(3, "few") + 5


def test_files_that_arrive_later_replace_cells(spark, tmp_path):
    def merged(rows):
        lines = spark.createDataFrame([(p, n, t) for n, (p, t) in enumerate(rows)], "path string, line_no bigint, line string")
        table = upserts.merge_cell_batches(spark, lines, str(tmp_path / "cells"))["M"]
        return sorted(tuple(r) for r in table.current().select("i", "j", "v").collect())

    rows = [("m/b", "0,0,2"), ("m/a", "0,0,9"), ("m/a", "0,1,1"), ("m/b", "0,0,1"), ("m/c", "x"), ("n/a", "0,0,7")]
    assert merged(rows) == [(0, 0, 2.0), (0, 1, 1.0)]
    assert merged([*rows, ("m/d", "0,1,5")]) == [(0, 0, 2.0), (0, 1, 5.0)]


def reading_tables(tmp_path, spark):
    rows = [("readings/a.txt", "1,1.0"), ("readings/a.txt", "2,4.0"), ("readings/a.txt", "x"),
            ("readings/b.txt", "1,3.0"), ("readings/b.txt", ""), ("readings/c.txt", " 5,.5,note")]
    return write_tables(tmp_path, spark, {"pair_lines": rows})


def test_keyed_upsert_equals_batch_means(spark, tmp_path):
    data = reading_tables(tmp_path, spark)
    out = str(tmp_path / "out")
    first = sorted(tuple(r) for r in upserts.keyed_value_state_upsert(spark, data, out).collect())
    again = sorted(tuple(r) for r in upserts.keyed_value_state_upsert(spark, data, out).collect())
    assert first == again == [(1, 2, 4.0, 2.0), (2, 1, 4.0, 4.0), (5, 1, 0.5, 0.5)]
    means = sorted(tuple(r) for r in readings.keyed_value_means_rows(spark, data).collect())
    assert means == [(1, 2.0), (2, 4.0), (5, 0.5)]


def stage(spark, rows, folder, name):
    spark.createDataFrame(rows, "path string, line_no bigint, line string") \
        .coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_keyed_stream_survives_restart(spark, tmp_path):
    src = str(tmp_path / "src")
    work = str(tmp_path / "work")
    stage(spark, [("r/a", 1, "1,1.0"), ("r/a", 2, "2,2.0")], src, "a")
    first = {r["key"]: (r["count"], r["mean_value"])
             for r in keyed_means_stream(spark, src + "/*", work).collect()}
    assert first == {1: (1, 1.0), 2: (1, 2.0)}
    stage(spark, [("r/b", 1, "1,3.0"), ("r/b", 2, "bad")], src, "b")
    second = {r["key"]: (r["count"], r["mean_value"])
              for r in keyed_means_stream(spark, src + "/*", work).collect()}
    assert second == {1: (2, 2.0), 2: (1, 2.0)}


def test_trip_stream_equals_batch(spark, tmp_path):
    line = "1,2015-01-01 00:00:00,x,1,{d},0,0,1,N,0,0,1,6,0,0.5,0,0,0.3,{t}"
    rows_a = [("y/a", 1, "VendorID,x"), ("y/a", 2, line.format(d="2.5", t="10")),
              ("y/a", 3, line.format(d=".4", t="-4"))]
    rows_b = [("y/b", 1, line.format(d="2.6", t="20")), ("y/b", 2, "")]
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    stage(spark, rows_a, src, "a")
    trip_means_stream(spark, src + "/*", work)
    stage(spark, rows_b, src, "b")
    got = sorted(tuple(r) for r in trip_means_stream(spark, src + "/*", work).collect())
    assert got == [(0, 1, -4.0), (3, 2, 15.0)]


def test_join_stream_has_no_repeats_after_restart(spark, tmp_path):
    depts = spark.createDataFrame([("d.txt", 1, "Ops,1"), ("d.txt", 2, "Lab,1"), ("d.txt", 3, "Art,2")],
                                  "path string, line_no bigint, line string")
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    stage(spark, [("e/a", 1, "Ann,1,1 Elm St"), ("e/a", 2, "Bo,3,2 Oak Rd")], src, "a")
    join_stream(spark, src + "/*", depts, work)
    stage(spark, [("e/b", 1, "Cy,2,3 Ash Ct")], src, "b")
    got = sorted(tuple(r) for r in join_stream(spark, src + "/*", depts, work).collect())
    assert got == [(1, "Ann", "Lab"), (1, "Ann", "Ops"), (2, "Cy", "Art")]


def test_read_text_lines_unnumbered_keeps_paths(spark, tmp_path):
    root = tmp_path / "raw"
    (root / "m").mkdir(parents=True)
    (root / "m" / "a.txt").write_text("1,2,3\n\n4,5,6\n")
    got = sorted((r["path"], r["line_no"], r["line"])
                 for r in read_text_lines(spark, str(root), numbered=False).collect())
    assert got == [("m/a.txt", None, ""), ("m/a.txt", None, "1,2,3"), ("m/a.txt", None, "4,5,6")]


def test_stream_jobs_read_a_table_stored_as_a_folder(spark, tmp_path):
    from quern.streaming.jobs import keyed_value_means_stream
    data = reading_tables(tmp_path, spark)
    got = sorted(tuple(r) for r in keyed_value_means_stream(
        spark, data, str(tmp_path / "work")).collect())
    assert got == [(1, 2, 2.0), (2, 1, 4.0), (5, 1, 0.5)]
