"""Plan checks: no job uses a Cartesian product, a nested-loop join or a row-at-a-time Python UDF."""

from __future__ import annotations

import os

import pytest

from test_jobs import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_has_no_forbidden_operator(spark, data_root, name):
    fn = CASES[name][0]
    df = fn(spark, os.path.join(data_root, "sf0.001"))
    # The adaptive plan's initial form lists every operator the planner chose.
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"
