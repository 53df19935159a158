"""Jobs without an exact reference result, checked by their defining properties."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from line_tables import write_tables
from quern.operators.labels import final_labels
from quern.plans import audit, graph, readings, staff, trips
from quern.plans.matrices import matrix_cells
from quern.streaming.jobs import graph_labels_stream_run


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def check_rank_bounds(values_by_key, rows, key, count, qs):
    for r in rows:
        vs = sorted(values_by_key[r[key]])
        n = len(vs)
        assert r[count] == n
        for name, q in qs.items():
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_keyed_quantiles_rank_error(spark, data_dir):
    values = {}
    for r in readings.keyed_values(spark, data_dir).select("key", "value").collect():
        values.setdefault(r["key"], []).append(r["value"])
    rows = readings.keyed_value_quantiles_approx(spark, data_dir).collect()
    assert {r["key"] for r in rows} == set(values)
    check_rank_bounds(values, rows, "key", "count", {"p50": 0.5, "p90": 0.9})


def test_trip_quantiles_rank_error(spark, data_dir):
    values = {}
    for r in trips.trip_distance_buckets(spark, data_dir).collect():
        values.setdefault(r["bucket"], []).append(r["total_amount"])
    rows = trips.trip_fare_quantiles_approx(spark, data_dir).collect()
    assert {r["bucket"] for r in rows} == set(values)
    check_rank_bounds(values, rows, "bucket", "trips", {"p50": 0.5, "p90": 0.9})


def test_distinct_keys_within_five_percent(spark, data_dir):
    exact = readings.keyed_values(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("key").alias("d")).collect()[0]
    got = readings.keyed_distinct_keys_approx(spark, data_dir).collect()[0]
    assert got["readings"] == exact["n"]
    assert abs(got["distinct_keys"] - exact["d"]) <= 0.05 * exact["d"]


def test_audit_law_and_reader_counts(spark, data_dir):
    rows = audit.input_line_audit(spark, data_dir).collect()
    for r in rows:
        counted = r["blank"] + r["header"] + r["accepted"] + r["rejected"]
        if r["source"] == "adjacency_lines":
            assert counted <= r["lines"]
        else:
            assert counted == r["lines"]
        if r["source"] != "trip_lines":
            assert r["header"] == 0
    accepted = {}
    for r in rows:
        accepted[r["source"]] = accepted.get(r["source"], 0) + r["accepted"]
    assert accepted["trip_lines"] == trips.trip_amounts(spark, data_dir).count()
    assert accepted["pair_lines"] == readings.keyed_values(spark, data_dir).count()
    assert accepted["employee_lines"] == staff.employees_parsed(spark, data_dir).count()
    assert accepted["department_lines"] == staff.departments_parsed(spark, data_dir).count()
    assert accepted["matrix_lines"] == matrix_cells(spark, data_dir).count()
    lines = spark.read.parquet(f"{data_dir}/adjacency_lines.parquet")
    assert accepted["adjacency_lines"] == lines.count() - sum(
        r["blank"] + r["rejected"] for r in rows if r["source"] == "adjacency_lines") - \
        lines.where(F.trim(F.regexp_replace("line", ",", "")) == "").where(F.trim("line") != "").count()


def test_graph_label_stream_restart_equals_batch(spark, tmp_path):
    lines = ["1,2", "2,3", "3,4", "4,5", "5,6", "6,7", "7", "10,11", "12,10",
             "0,4,11", "3,12", "9"]
    data = write_tables(tmp_path / "all", spark,
                        {"adjacency_lines": [("graph/a.txt", t) for t in lines]})
    batch = sorted(tuple(r) for r in graph.graph_labels_after_rounds(
        spark, data, out_dir=str(tmp_path / "batch")).collect())
    src, work = tmp_path / "src", str(tmp_path / "work")
    for k, chunk in enumerate((lines[:4], lines[4:9], lines[9:])):
        rows = [("graph/a.txt", i + 1 + 4 * k, t) for i, t in enumerate(chunk)]
        spark.createDataFrame(rows, "path string, line_no bigint, line string") \
            .coalesce(1).write.parquet(str(src / f"part{k}"))
        got = graph_labels_stream_run(spark, str(src) + "/*", work)
    assert sorted(tuple(r) for r in got.collect()) == batch


def test_block_sums_agree_with_cell_sums_for_any_block_size(spark, data_dir, tmp_path):
    from quern.plans import matrices
    cells = {(r["i"], r["j"]): r["v"] for r in matrices.matrix_cell_sums(spark, data_dir).collect()}
    for fn, (rows, cols) in ((matrices.matrix_block_sum_fine, (8, 6)),
                             (matrices.matrix_block_sum, (200, 300))):
        out = fn(spark, data_dir, out_dir=str(tmp_path / f"b{rows}"))
        dense = {(r["block_i"] * rows + r["row"], r["block_j"] * cols + r["col"]): r["v"]
                 for r in out.collect()}
        assert all(dense[c] == v for c, v in cells.items())
        assert all(v == 0.0 for c, v in dense.items() if c not in cells)


def test_block_addition_commutes(spark, data_dir):
    from quern.operators.blocks import add_blocks
    from quern.plans.matrices import matrix_cells, tile_matrices
    tiles = tile_matrices(matrix_cells(spark, data_dir), 8, 6)
    m = tiles.where("matrix = 'M'").drop("matrix")
    n = tiles.where("matrix = 'N'").drop("matrix")
    ab = {(r[0], r[1]): list(r[2]) for r in add_blocks(m, n, 8, 6).collect()}
    ba = {(r[0], r[1]): list(r[2]) for r in add_blocks(n, m, 8, 6).collect()}
    assert ab == ba


def test_group_sizes_sum_to_labelled_vertices(spark, data_dir, tmp_path):
    out = str(tmp_path / "g")
    sizes = graph.graph_group_sizes(spark, data_dir, out_dir=out).collect()
    labelled = final_labels(spark, f"{out}/labels", 5).count()
    assert sum(r["size"] for r in sizes) == labelled
    rounds = [{r["id"]: r["label"] for r in final_labels(spark, f"{out}/labels", k).collect()}
              for k in range(6)]
    for before, after in zip(rounds, rounds[1:]):
        assert all(after[v] <= label for v, label in before.items())
