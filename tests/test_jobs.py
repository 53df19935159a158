"""Every job with reference SQL, compared with DuckDB over the same line tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from quern.plans import graph, matrices, readings, staff, trips, upserts
from quern.streaming import jobs as streams

TABLES = ["trip_lines", "pair_lines", "employee_lines", "department_lines", "matrix_lines",
          "adjacency_lines"]

CASES = {
    "trip_amounts": (trips.trip_amounts, trips.TRIP_AMOUNTS_SQL),
    "trip_rejects": (trips.trip_rejects_table, trips.TRIP_REJECTS_SQL),
    "trip_distance_buckets": (trips.trip_distance_buckets, trips.TRIP_DISTANCE_BUCKETS_SQL),
    "trip_fare_means": (trips.trip_fare_means, trips.TRIP_FARE_MEANS_SQL),
    "trip_fare_means_all": (trips.trip_fare_means_all, trips.TRIP_FARE_MEANS_ALL_SQL),
    "trip_fare_medians": (trips.trip_fare_medians, trips.TRIP_FARE_MEDIANS_SQL),
    "trip_fare_means_by_month": (trips.trip_fare_means_by_month, trips.TRIP_FARE_MEANS_BY_MONTH_SQL),
    "trip_fare_regression": (trips.trip_fare_regression, trips.TRIP_FARE_REGRESSION_SQL),
    "trip_bucket_state_upsert": (upserts.trip_bucket_state_upsert, trips.TRIP_BUCKET_STATE_UPSERT_SQL),
    "trip_fare_means_stream": (streams.trip_fare_means_stream, trips.TRIP_FARE_MEANS_ALL_SQL),
    "trip_reject_counts": (trips.trip_reject_counts, trips.TRIP_REJECT_COUNTS_SQL),
    "trip_records": (trips.trip_records, trips.TRIP_RECORDS_SQL),
    "trip_fleet_peaks": (trips.trip_fleet_peaks, trips.TRIP_FLEET_PEAKS_SQL),
    "keyed_value_outliers": (readings.keyed_value_outliers, readings.KEYED_VALUE_OUTLIERS_SQL),
    "trip_late_lines": (trips.trip_late_lines, trips.TRIP_LATE_LINES_SQL),
    "trip_hourly_totals_stream": (streams.trip_hourly_totals_stream, trips.TRIP_HOURLY_TOTALS_SQL),
    "keyed_value_means_by_file": (readings.keyed_value_means_by_file, readings.KEYED_VALUE_MEANS_BY_FILE_SQL),
    "matrix_product": (matrices.matrix_product, matrices.MATRIX_PRODUCT_SQL),
    "matrix_block_sum_last_listing": (matrices.matrix_block_sum_last_listing,
                                      matrices.MATRIX_BLOCK_SUM_LAST_LISTING_SQL),
    "graph_triangles": (graph.graph_triangles, graph.GRAPH_TRIANGLES_SQL),
    "keyed_value_spread": (readings.keyed_value_spread, readings.KEYED_VALUE_SPREAD_SQL),
    "keyed_values": (readings.keyed_values, readings.KEYED_VALUES_SQL),
    "keyed_value_rejects": (readings.keyed_value_rejects, readings.KEYED_VALUE_REJECTS_SQL),
    "keyed_value_means": (readings.keyed_value_means, readings.KEYED_VALUE_MEANS_SQL),
    "keyed_value_medians": (readings.keyed_value_medians, readings.KEYED_VALUE_MEDIANS_SQL),
    "keyed_value_state_upsert": (upserts.keyed_value_state_upsert, readings.KEYED_VALUE_STATE_UPSERT_SQL),
    "keyed_value_means_stream": (streams.keyed_value_means_stream, readings.KEYED_VALUE_MEANS_STREAM_SQL),
    "employees_parsed": (staff.employees_parsed, staff.EMPLOYEES_PARSED_SQL),
    "departments_parsed": (staff.departments_parsed, staff.DEPARTMENTS_PARSED_SQL),
    "employee_rejects": (staff.employee_rejects, staff.EMPLOYEE_REJECTS_SQL),
    "employee_department_join": (staff.employee_department_join, staff.EMPLOYEE_DEPARTMENT_JOIN_SQL),
    "employee_department_text": (staff.employee_department_text, staff.EMPLOYEE_DEPARTMENT_TEXT_SQL),
    "employees_without_department": (staff.employees_without_department,
                                     staff.EMPLOYEES_WITHOUT_DEPARTMENT_SQL),
    "departments_shared_numbers": (staff.departments_shared_numbers, staff.DEPARTMENTS_SHARED_NUMBERS_SQL),
    "department_join_counts": (staff.department_join_counts, staff.DEPARTMENT_JOIN_COUNTS_SQL),
    "employee_department_join_stream": (streams.employee_department_join_stream,
                                        staff.EMPLOYEE_DEPARTMENT_JOIN_SQL),
    "matrix_cells": (matrices.matrix_cells, matrices.MATRIX_CELLS_SQL),
    "matrix_rejects": (matrices.matrix_rejects, matrices.MATRIX_REJECTS_SQL),
    "matrix_duplicate_cells": (matrices.matrix_duplicate_cells, matrices.MATRIX_DUPLICATE_CELLS_SQL),
    "matrix_cell_sums": (matrices.matrix_cell_sums, matrices.MATRIX_CELL_SUMS_SQL),
    "matrix_block_presence": (matrices.matrix_block_presence, matrices.MATRIX_BLOCK_PRESENCE_SQL),
    "matrix_block_sum": (matrices.matrix_block_sum, matrices.MATRIX_BLOCK_SUM_SQL),
    "matrix_block_sum_fine": (matrices.matrix_block_sum_fine, matrices.MATRIX_BLOCK_SUM_FINE_SQL),
    "matrix_tiles": (matrices.matrix_tiles, matrices.MATRIX_TILES_SQL),
    "matrix_sum_from_tiles": (matrices.matrix_sum_from_tiles, matrices.MATRIX_BLOCK_SUM_SQL),
    "matrix_cell_upsert": (upserts.matrix_cell_upsert, matrices.MATRIX_CELL_UPSERT_SQL),
    "graph_adjacency": (graph.graph_adjacency, graph.GRAPH_ADJACENCY_SQL),
    "graph_edges": (graph.graph_edges, graph.GRAPH_EDGES_SQL),
    "graph_seed_labels": (graph.graph_seed_labels, graph.GRAPH_SEED_LABELS_SQL),
    "graph_first_round": (graph.graph_first_round, graph.GRAPH_FIRST_ROUND_SQL),
    "graph_labels_after_rounds": (graph.graph_labels_after_rounds, graph.GRAPH_LABELS_AFTER_ROUNDS_SQL),
    "graph_group_sizes": (graph.graph_group_sizes, graph.GRAPH_GROUP_SIZES_SQL),
    "graph_group_sizes_resume": (graph.graph_group_sizes_resume, graph.GRAPH_GROUP_SIZES_SQL),
    "graph_labels_stream": (streams.graph_labels_stream, graph.GRAPH_LABELS_AFTER_ROUNDS_SQL),
    "graph_group_sizes_text": (graph.graph_group_sizes_text, graph.GRAPH_GROUP_SIZES_TEXT_SQL),
    "graph_components_converged": (graph.graph_components_converged,
                                   graph.GRAPH_COMPONENTS_CONVERGED_SQL),
    "graph_components_symmetric": (graph.graph_components_symmetric,
                                   graph.GRAPH_COMPONENTS_SYMMETRIC_SQL),
    "graph_undeclared_vertices": (graph.graph_undeclared_vertices, graph.GRAPH_UNDECLARED_VERTICES_SQL),
    "graph_repeated_vertices": (graph.graph_repeated_vertices, graph.GRAPH_REPEATED_VERTICES_SQL),
    "graph_one_way_links": (graph.graph_one_way_links, graph.GRAPH_ONE_WAY_LINKS_SQL),
    "adjacency_rejects": (graph.adjacency_rejects_table, graph.ADJACENCY_REJECTS_SQL),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, duck, name):
    fn, sql = CASES[name]
    df = fn(spark, data_dir)
    rel = duck.execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    assert bag(tuple(r) for r in df.collect()) == bag(rel.fetchall())
