"""Per-file validation summary over every raw input.

Each table is classified by its own reader, and one grouping per table
counts the kinds; the six summaries are unioned. The counts are combined
map-side, so a file of any size is just one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.parse import blank
from quern.session import line_table
from quern.sources.adjacency import classify_adjacency
from quern.sources.lines import read_line_table
from quern.sources.matrices import classify_cells, matrix_name
from quern.sources.readings import classify_readings
from quern.sources.staff import classify_departments, classify_employees
from quern.sources.trips import classify_trips

CLASSIFIERS = {
    "trip_lines": classify_trips,
    "pair_lines": classify_readings,
    "employee_lines": classify_employees,
    "department_lines": classify_departments,
    "matrix_lines": classify_cells,
    "adjacency_lines": classify_adjacency,
}


def _count(kind: str) -> F.Column:
    return F.count(F.when(F.col("kind") == kind, F.lit(1))).cast("bigint").alias(kind)


def audit_table(name: str, lines: DataFrame) -> DataFrame:
    """``source, path, lines, blank, header, accepted, rejected`` for one line table."""
    if name == "matrix_lines":
        # Lines outside both matrix folders belong to no matrix: all but the blank ones are rejected.
        stray = lines.where(matrix_name(F.col("path")).isNull()).select(
            "path", F.when(blank("line"), "blank").otherwise("rejected").alias("kind"))
        classified = classify_cells(lines).select("path", "kind").unionByName(stray)
    else:
        classified = CLASSIFIERS[name](lines)
    return classified.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), _count("blank"), _count("header"),
        _count("accepted"), _count("rejected")).select(
        F.lit(name).alias("source"), "path", "lines", "blank", "header", "accepted", "rejected")


def input_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all six line tables in ``data_dir``."""
    out = None
    for name in CLASSIFIERS:
        part = audit_table(name, read_line_table(spark, line_table(data_dir, name)))
        out = part if out is None else out.unionByName(part)
    return out
