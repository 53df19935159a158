"""Strict jobs: the first rejected line stops a job, which leaves no output."""

from __future__ import annotations

import os

from line_tables import write_tables
from quern.plans.strict import strict_job_outcomes

GOOD_TRIP = "1,2015-01-01 00:00:00,2015-01-01 00:10:00,1,2.4,0,0,1,N,0,0,1,9,0,0,0,0,0,9.5"


def test_outcomes_name_the_first_rejected_line(spark, tmp_path):
    data = write_tables(tmp_path, spark, {
        "trip_lines": [("yellow/a.csv", "VendorID"), ("yellow/a.csv", ""), ("yellow/a.csv", " 9 is no data line"),
                       ("yellow/a.csv", GOOD_TRIP)],
        "pair_lines": [("readings/b.txt", "1,2"), ("readings/b.txt", "x"), ("readings/a.txt", "1,1"),
                       ("readings/a.txt", "1,"), ("readings/a.txt", "y")],
        "employee_lines": [("emps/a.txt", "Ann,1,Here")],
        "department_lines": [("depts/d.txt", "Sales,1"), ("depts/d.txt", "Odd,none")],
        "matrix_lines": [("m/a.txt", "0,0,1"), ("n/a.txt", "0,0,2"), ("n/a.txt", "0,-1,2")],
        "adjacency_lines": [("graph/a.txt", "1,2"), ("graph/a.txt", ",,")]})
    out = str(tmp_path / "out")
    got = {r["job"]: tuple(r)[1:] for r in strict_job_outcomes(spark, data, out).collect()}
    assert got == {"trip_fare_means": (False, None, None), "keyed_value_means": (True, "readings/a.txt", 2),
                   "employee_department_join": (True, "depts/d.txt", 2), "matrix_block_sum": (True, "n/a.txt", 2),
                   "graph_group_sizes": (False, None, None)}
    assert sorted(os.listdir(out)) == ["graph_group_sizes", "trip_fare_means"]
    text = spark.read.text(f"{out}/trip_fare_means/text").collect()
    assert [r["value"] for r in text] == ["2\t9.5"]
