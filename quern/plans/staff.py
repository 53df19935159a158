"""Employee and department jobs: the equi-join and its diagnostics.

Departments are a short list as a rule; Spark broadcasts them when their
measured size allows it, so the employee side, with about an eighth of its
rows on department 1, is not shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators.joins import equi_join
from quern.session import line_table, run_dir
from quern.sinks.text import write_lines
from quern.sources.lines import read_line_table
from quern.sources.policy import require_accepted
from quern.sources.staff import classify_departments, classify_employees, staff_rejects
from quern.sources.staff import departments as parse_departments
from quern.sources.staff import employees as parse_employees
from quern.storage import store

EMPLOYEES, DEPARTMENTS = "employee_lines", "department_lines"


def employees_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted employees: ``path, line_no, name, dno, address``."""
    return parse_employees(read_line_table(spark, line_table(data_dir, EMPLOYEES)))


def departments_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted departments: ``path, line_no, name, dno``."""
    return parse_departments(read_line_table(spark, line_table(data_dir, DEPARTMENTS)))


def employee_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines of both inputs: ``source, path, line_no, line``."""
    return staff_rejects(read_line_table(spark, line_table(data_dir, EMPLOYEES)),
                         read_line_table(spark, line_table(data_dir, DEPARTMENTS)))


def join_rows(emps: DataFrame, depts: DataFrame) -> DataFrame:
    """``dno, ename, dname`` for every employee/department pair with equal dno."""
    left = emps.select("dno", F.col("name").alias("ename"))
    right = depts.select("dno", F.col("name").alias("dname"))
    return equi_join(left, right, "dno").select("dno", "ename", "dname")


def join_text(rows: DataFrame) -> DataFrame:
    """``line`` = ``dno TAB ename SPACE dname``."""
    return rows.select(F.concat(F.col("dno").cast("string"), F.lit("\t"), F.col("ename"),
                                F.lit(" "), F.col("dname")).alias("line"))


def join_job(spark: SparkSession, employee_lines: DataFrame, department_lines: DataFrame,
             out_dir: str, strict: bool = False) -> DataFrame:
    """The join job over any two line tables (stored, or raw text).

    Writes rejects (``rejects/``), the joined rows (``joined/``) and the
    ``dno TAB ename dname`` text (``text/``); returns ``dno, ename, dname``.
    With ``strict``, a rejected line of either input stops the job before it
    writes anything.
    """
    if strict:
        require_accepted(classify_employees(employee_lines), classify_departments(department_lines))
    store(staff_rejects(employee_lines, department_lines), f"{out_dir}/rejects")
    store(join_rows(parse_employees(employee_lines), parse_departments(department_lines)), f"{out_dir}/joined")
    joined = spark.read.parquet(f"{out_dir}/joined")
    write_lines(join_text(joined), f"{out_dir}/text")
    return joined


def employee_department_join(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """The whole join job over the tables of ``data_dir`` (see ``join_job``)."""
    out_dir = out_dir or run_dir(spark, "employee_department_join")
    return join_job(spark, read_line_table(spark, line_table(data_dir, EMPLOYEES)),
                    read_line_table(spark, line_table(data_dir, DEPARTMENTS)), out_dir, strict)


def employee_department_text(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The join's text lines; also written as text files."""
    out_dir = out_dir or run_dir(spark, "employee_department_text")
    joined = join_rows(employees_parsed(spark, data_dir), departments_parsed(spark, data_dir))
    rows = spark.read.parquet(store(join_text(joined), f"{out_dir}/lines"))
    write_lines(rows, f"{out_dir}/text")
    return rows


def employees_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted employees whose dno no accepted department has: ``path, line_no, name, dno``."""
    numbers = departments_parsed(spark, data_dir).select("dno").distinct()
    return equi_join(employees_parsed(spark, data_dir), numbers, "dno", "left_anti").select(
        "path", "line_no", "name", "dno")


def departments_shared_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department numbers on two or more lines: ``dno, lines, names`` (distinct, sorted)."""
    depts = departments_parsed(spark, data_dir)
    return (depts.groupBy("dno")
            .agg(F.count(F.lit(1)).alias("lines"), F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.col("lines") >= 2))


def department_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dno on both sides: ``dno, employees, departments, joined_rows``.

    Both sides are counted per key first (map-side combined), so the join
    is between two tables of one row per number.
    """
    emp = employees_parsed(spark, data_dir).groupBy("dno").agg(
        F.count(F.lit(1)).alias("employees"))
    dep = departments_parsed(spark, data_dir).groupBy("dno").agg(
        F.count(F.lit(1)).alias("departments"))
    return emp.join(dep, "dno").select(
        "dno", "employees", "departments",
        (F.col("employees") * F.col("departments")).alias("joined_rows"))


# Reference SQL (DuckDB) over ``employee_lines`` and ``department_lines``, used by the tests.
_STAFF_PARSE_SQL = r"""
WITH ef AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS fs
  FROM employee_lines WHERE regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''),
ep AS (
  SELECT path, line_no, line, len(fs) AS n, fs[1] AS name, fs[3] AS address,
         CASE WHEN regexp_matches(trim(fs[2]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fs[2]) AS INTEGER) END AS dno
  FROM ef),
emp AS (SELECT * FROM ep WHERE n >= 3 AND dno IS NOT NULL),
df AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS fs
  FROM department_lines WHERE regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''),
dp AS (
  SELECT path, line_no, line, len(fs) AS n, fs[1] AS name,
         CASE WHEN regexp_matches(trim(fs[2]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fs[2]) AS INTEGER) END AS dno
  FROM df),
dep AS (SELECT * FROM dp WHERE n >= 2 AND dno IS NOT NULL)
"""

EMPLOYEES_PARSED_SQL = _STAFF_PARSE_SQL + "SELECT path, line_no, name, dno, address FROM emp"

DEPARTMENTS_PARSED_SQL = _STAFF_PARSE_SQL + "SELECT path, line_no, name, dno FROM dep"

EMPLOYEE_REJECTS_SQL = _STAFF_PARSE_SQL + """
SELECT 'employee' AS source, path, line_no, line FROM ep WHERE NOT (n >= 3 AND dno IS NOT NULL)
UNION ALL
SELECT 'department', path, line_no, line FROM dp WHERE NOT (n >= 2 AND dno IS NOT NULL)"""

EMPLOYEE_DEPARTMENT_JOIN_SQL = _STAFF_PARSE_SQL + """
SELECT e.dno, e.name AS ename, d.name AS dname FROM emp e JOIN dep d ON e.dno = d.dno"""

EMPLOYEE_DEPARTMENT_TEXT_SQL = _STAFF_PARSE_SQL + """
SELECT CAST(e.dno AS VARCHAR) || chr(9) || e.name || ' ' || d.name AS line
FROM emp e JOIN dep d ON e.dno = d.dno"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = _STAFF_PARSE_SQL + """
SELECT path, line_no, name, dno FROM emp WHERE dno NOT IN (SELECT dno FROM dep)"""

DEPARTMENTS_SHARED_NUMBERS_SQL = _STAFF_PARSE_SQL + """
SELECT dno, count(*) AS lines, list_sort(list(DISTINCT name)) AS names
FROM dep GROUP BY dno HAVING count(*) >= 2"""

DEPARTMENT_JOIN_COUNTS_SQL = _STAFF_PARSE_SQL + """,
ec AS (SELECT dno, count(*) AS employees FROM emp GROUP BY dno),
dc AS (SELECT dno, count(*) AS departments FROM dep GROUP BY dno)
SELECT dno, employees, departments, employees * departments AS joined_rows
FROM ec JOIN dc USING (dno)"""
