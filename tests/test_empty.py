"""Every job on empty inputs returns an empty result with its columns."""

from __future__ import annotations

import pytest

from test_jobs import CASES
from quern.plans import audit, graph, readings, trips

TABLES = ["trip_lines", "pair_lines", "employee_lines", "department_lines", "matrix_lines",
          "adjacency_lines"]

EXTRA = {
    "trip_fare_quantiles_approx": trips.trip_fare_quantiles_approx,
    "keyed_value_quantiles_approx": readings.keyed_value_quantiles_approx,
    "graph_round_changes": graph.graph_round_changes,
    "input_line_audit": audit.input_line_audit,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        spark.createDataFrame([], "path string, line_no bigint, line string") \
            .write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(CASES) + sorted(EXTRA))
def test_empty_input(spark, empty_dir, name):
    fn = CASES[name][0] if name in CASES else EXTRA[name]
    df = fn(spark, empty_dir)
    rows = df.collect()
    if name == "trip_fare_regression":
        assert len(rows) == 1 and rows[0]["trips"] == 0
    elif name == "graph_round_changes":
        assert [tuple(r) for r in rows] == [(1, 0)]
    else:
        assert rows == []
    assert df.columns
