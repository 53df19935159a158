"""Coordinate-format matrices: ``i,j,v`` lines, M under ``m/`` and N under ``n/``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.parse import blank, field, fields, finite, int64, parse_decimal, settle


def matrix_name(path_col) -> F.Column:
    """'M' for paths under ``m/``, 'N' under ``n/``, else NULL."""
    return (F.when(path_col.startswith("m/"), F.lit("M"))
            .when(path_col.startswith("n/"), F.lit("N")))


def classify_cells(lines: DataFrame) -> DataFrame:
    """Add ``matrix``, ``kind``, ``reason`` and the parsed ``i``, ``j``, ``v``.

    Reasons, first that applies: 'too_few_fields', 'bad_number',
    'negative_index'. Lines outside both matrix folders are dropped.
    """
    base = ["matrix", "path", "line_no", "line"]
    in_folders = F.col("path").startswith("m/") | F.col("path").startswith("n/")
    s0 = lines.where(in_folders).select(matrix_name(F.col("path")).alias("matrix"),
                                        "path", "line_no", "line")
    s1 = s0.select(*base, fields("line").alias("__f"))
    s2 = s1.select(*base, F.size("__f").alias("__n"), field("__f", 1).alias("__i"),
                   field("__f", 2).alias("__j"), field("__f", 3).alias("__v"))
    s3 = s2.select(*base, "__n", int64("__i").alias("i"), int64("__j").alias("j"),
                   parse_decimal("__v").alias("__d"))
    s4 = s3.select(*base, "__n", "i", "j", finite("__d").alias("v"))
    reason = (F.when(F.col("__n") < 3, F.lit("too_few_fields"))
              .when(F.col("i").isNull() | F.col("j").isNull() | F.col("v").isNull(),
                    F.lit("bad_number"))
              .when((F.col("i") < 0) | (F.col("j") < 0), F.lit("negative_index")))
    s5 = s4.select(*base, "i", "j", "v", blank("line").alias("__blank"), reason.alias("__why"))
    kind = (F.when(F.col("__blank"), F.lit("blank"))
            .when(F.col("__why").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
    return settle(s5, base, [kind.alias("kind"),
                             F.when(~F.col("__blank"), F.col("__why")).alias("reason"),
                             F.col("i"), F.col("j"), F.col("v")])


def matrix_cells(lines: DataFrame) -> DataFrame:
    """Accepted cells: ``matrix, path, line_no, i, j, v`` (repeats unresolved)."""
    return (classify_cells(lines).where(F.col("kind") == "accepted")
            .select("matrix", "path", "line_no", "i", "j", "v"))


def matrix_rejects(lines: DataFrame) -> DataFrame:
    """Rejected non-blank lines: ``path, line_no, line, reason``."""
    return (classify_cells(lines).where(F.col("kind") == "rejected")
            .select("path", "line_no", "line", "reason"))
