"""Command line: run a whole job from raw text files to text output.

    python -m quern trip  IN OUT            mean total per rounded distance
    python -m quern keyed IN OUT            mean value per integer key
    python -m quern join  EMPS DEPTS OUT    employees joined to departments
    python -m quern add   M N OUT [--rows R --cols C]   block matrix addition
    python -m quern graph IN OUT [--rounds K]           group sizes after K rounds

IN is a file or a folder of text files. OUT receives ``text/`` (the job's
text output), ``rejects/`` and any stored tables; finished output is never
replaced. With ``--strict`` a job stops before its work when a line cannot be
parsed, naming the file and line number. Spark settings come from
the usual ``spark-submit`` options (``QUERN_MASTER`` names a master when
run without it).
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import functions as F

from quern.session import build_session


def _lines(spark, path: str, prefix: str = "", numbered: bool = True):
    from quern.sources.lines import read_text_lines
    lines = read_text_lines(spark, path, numbered=numbered)
    if prefix:
        lines = lines.withColumn("path", F.concat(F.lit(prefix), F.col("path")))
    return lines


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quern", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)
    helps = {"trip": "mean total amount per rounded trip distance (positive means)",
             "keyed": "mean value per integer key"}
    for name in ("trip", "keyed"):
        p = sub.add_parser(name, help=helps[name])
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("join", help="every employee paired with every department of its number")
    p.add_argument("employees")
    p.add_argument("departments")
    p.add_argument("output")
    p = sub.add_parser("add", help="tile two coordinate-format matrices into blocks and add them")
    p.add_argument("m")
    p.add_argument("n")
    p.add_argument("output")
    p.add_argument("--rows", type=int, default=200)
    p.add_argument("--cols", type=int, default=300)
    p = sub.add_parser("graph", help="group sizes after minimum-label propagation rounds")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--rounds", type=int, default=5)
    for p in sub.choices.values():
        p.add_argument("--strict", action="store_true", help="fail on the first line that cannot be parsed")
    args = parser.parse_args(argv)

    spark = build_session(os.environ.get("QUERN_MASTER"), shuffle_partitions=None)
    if args.job == "trip":
        from quern.plans.trips import trip_means_job
        lines = _lines(spark, args.input)
        trip_means_job(spark, lines, args.output, strict=args.strict)
    elif args.job == "keyed":
        from quern.plans.readings import keyed_means_job
        lines = _lines(spark, args.input)
        keyed_means_job(spark, lines, args.output, args.strict)
    elif args.job == "join":
        from quern.plans.staff import join_job
        employees, departments = _lines(spark, args.employees), _lines(spark, args.departments)
        join_job(spark, employees, departments, args.output, args.strict)
    elif args.job == "add":
        from quern.plans.matrices import block_sum_job
        lines = _lines(spark, args.m, "m/").unionByName(_lines(spark, args.n, "n/"))
        cells = _lines(spark, args.m, "m/", False).unionByName(_lines(spark, args.n, "n/", False))
        block_sum_job(spark, lines, args.output, args.rows, args.cols, cell_lines=cells, strict=args.strict)
    elif args.job == "graph":
        from quern.plans.graph import group_sizes_job
        lines = _lines(spark, args.input)
        group_sizes_job(spark, lines, args.output, args.rounds, args.strict)


if __name__ == "__main__":
    main()
