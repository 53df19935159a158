"""The whole jobs run strictly: a line that cannot be parsed stops a job before it writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.plans.graph import graph_group_sizes
from quern.plans.matrices import matrix_block_sum
from quern.plans.readings import keyed_value_means
from quern.plans.staff import employee_department_join
from quern.plans.trips import trip_fare_means
from quern.session import run_dir
from quern.sources.policy import RejectedLines

JOBS = (trip_fare_means, keyed_value_means, employee_department_join, matrix_block_sum, graph_group_sizes)


def strict_job_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every job strictly; tell which failed, and on which line: ``job, failed, path, line_no``.

    Each job writes below ``out_dir`` in a folder of its name, which a failed job leaves absent.
    """
    out_dir = out_dir or run_dir(spark, "strict_job_outcomes")
    outcomes = []
    for job in JOBS:
        try:
            job(spark, data_dir, f"{out_dir}/{job.__name__}", strict=True)
            outcomes.append((job.__name__, False, None, None))
        except RejectedLines as first:
            outcomes.append((job.__name__, True, first.path, first.line_no))
    return spark.createDataFrame(outcomes, "job string, failed boolean, path string, line_no bigint")
