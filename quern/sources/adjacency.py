"""Adjacency lists: ``id,n1,n2,...`` lines; a lone id has no links.

Empty fields are skipped (``,,`` and trailing commas), tokens are trimmed,
and every token must be a 64-bit integer or the whole line is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.parse import INTEGER_PATTERN, blank, settle, trim_spaces


def classify_adjacency(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('blank', 'empty', 'accepted', 'rejected'), ``id`` and ``links``.

    'empty' marks lines that hold only commas (and spaces): they have no
    token at all and are neither accepted nor rejected.
    """
    base = ["path", "line_no", "line"]
    s1 = lines.select(*base, F.filter(
        F.transform(F.split(F.col("line"), ",", -1), lambda t: trim_spaces(t)),
        lambda t: t != F.lit("")).alias("__tok"))
    s2 = s1.select(*base, F.size("__tok").alias("__n"), F.transform(
        "__tok", lambda t: F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))).alias("__ids"))
    s3 = s2.select(*base, "__n", "__ids",
                   F.exists("__ids", lambda x: x.isNull()).alias("__bad"))
    kind = (F.when(blank("line"), F.lit("blank"))
            .when(F.col("__n") == 0, F.lit("empty"))
            .when(~F.col("__bad"), F.lit("accepted")).otherwise(F.lit("rejected")))
    s4 = s3.select(*base, "__n", "__ids", kind.alias("kind"))
    accepted = F.col("kind") == F.lit("accepted")
    return settle(s4, base, [
        F.col("kind"),
        F.when(accepted, F.element_at("__ids", 1)).alias("id"),
        F.when(accepted, F.slice("__ids", 2, F.greatest(F.col("__n") - 1, F.lit(0))))
        .alias("links")])


def adjacency_lines_accepted(lines: DataFrame) -> DataFrame:
    """Accepted lines: ``path, line_no, id, links`` (one row per line)."""
    return (classify_adjacency(lines).where(F.col("kind") == "accepted")
            .select("path", "line_no", "id", "links"))


def adjacency_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines: ``path, line_no, line``."""
    return (classify_adjacency(lines).where(F.col("kind") == "rejected")
            .select("path", "line_no", "line"))
