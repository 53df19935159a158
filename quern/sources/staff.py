"""Employees (``name,dno,address``) and departments (``name,dno``).

Names are kept exactly as written (case, spaces and accents), so joins and
outputs compare them byte for byte. An address ends at the next comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.parse import blank, field, fields, int32, settle


def _classify(lines: DataFrame, min_fields: int) -> DataFrame:
    base = ["path", "line_no", "line"]
    s1 = lines.select(*base, fields("line").alias("__f"))
    named = [F.try_element_at("__f", F.lit(1)).alias("name")]
    if min_fields >= 3:
        named.append(F.try_element_at("__f", F.lit(3)).alias("address"))
    s2 = s1.select(*base, F.size("__f").alias("__n"), field("__f", 2).alias("__d"), *named)
    s3 = s2.select(*base, "__n", int32("__d").alias("dno"), *[c for c in ("name", "address")
                                                              if c in s2.columns])
    good = (F.col("__n") >= min_fields) & F.col("dno").isNotNull()
    kind = (F.when(blank("line"), F.lit("blank"))
            .when(good, F.lit("accepted")).otherwise(F.lit("rejected")))
    cols = [kind.alias("kind"), F.col("name"), F.col("dno")]
    if min_fields >= 3:
        cols.append(F.col("address"))
    return settle(s3, base, cols)


def classify_employees(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``name``, ``dno`` and ``address`` to every employee line."""
    return _classify(lines, 3)


def classify_departments(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``name`` and ``dno`` to every department line."""
    return _classify(lines, 2)


def employees(lines: DataFrame) -> DataFrame:
    """Accepted employees: ``path, line_no, name, dno, address``."""
    return (classify_employees(lines).where(F.col("kind") == "accepted")
            .select("path", "line_no", "name", "dno", "address"))


def departments(lines: DataFrame) -> DataFrame:
    """Accepted departments: ``path, line_no, name, dno``."""
    return (classify_departments(lines).where(F.col("kind") == "accepted")
            .select("path", "line_no", "name", "dno"))


def staff_rejects(employee_lines: DataFrame, department_lines: DataFrame) -> DataFrame:
    """Rejected lines of both inputs: ``source, path, line_no, line``."""
    emp = (classify_employees(employee_lines).where(F.col("kind") == "rejected")
           .select(F.lit("employee").alias("source"), "path", "line_no", "line"))
    dep = (classify_departments(department_lines).where(F.col("kind") == "rejected")
           .select(F.lit("department").alias("source"), "path", "line_no", "line"))
    return emp.unionByName(dep)
