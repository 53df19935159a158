"""Graph grouping by minimum-label propagation.

A graph is given by declared vertices (``id, links``). Seeds label every
declared vertex with its own id; a vertex that only appears as a link is
never a candidate label but takes labels sent to it. In one synchronous
round every labelled vertex sends its label along its listed (directed)
links, and every vertex keeps the minimum of its label and what it
received. After k rounds a vertex's label is the smallest declared id
that reaches it along at most k links.

Rounds are semi-naive: only vertices whose label changed in the previous
round send, since an unchanged label was already delivered. Each round
stores only the labels it changed (``round=r``), so a late round with few
changes writes few rows. Labels never rise: a vertex's label after a round
is the least one stored for it up to then. The stored rounds cut the plan's
lineage, make a stopped job resumable, and are the convergence trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern import storage

LABELS = "id bigint, label bigint"


def merge_adjacency(accepted: DataFrame) -> DataFrame:
    """One row per declared id with its distinct links ascending: ``id, links``."""
    return (accepted.select("id", F.explode_outer("links").alias("dst"))
            .groupBy("id")
            .agg(F.array_sort(F.collect_set("dst")).alias("links")))


def edges_of(accepted: DataFrame) -> DataFrame:
    """Distinct directed edges ``src, dst`` as listed; no reverse edges are added."""
    return (accepted.select(F.col("id").alias("src"), F.explode("links").alias("dst"))
            .distinct())


def symmetric(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, distinct."""
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .distinct()


def seed_labels(accepted: DataFrame) -> DataFrame:
    """Labels of round 0: each declared id is labelled with itself."""
    return accepted.select("id").distinct().select("id", F.col("id").alias("label"))


def least_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("id").agg(F.min("label").alias("label"))


def sent(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, label``: the labels that arrive along ``edges``, repeats included."""
    return (edges.join(labels.select(F.col("id").alias("src"), "label"), "src")
            .select(F.col("dst").alias("id"), "label"))


def lowered(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """The least label that arrived at each vertex, where it is its first or below its ``known`` ones.

    What arrived is reduced and stored first. Spark then knows its size: when
    few vertices are concerned, it looks them up without moving all others.
    """
    arrived = storage.stored(least_labels(arrived), "arrived-labels")
    own = least_labels(known.join(arrived.select("id"), "id", "left_semi")).withColumnRenamed("label", "own")
    return (arrived.join(own, "id", "left").where("own IS NULL OR label < own").select("id", "label"))


def round_path(state_dir: str, r: int) -> str:
    return f"{state_dir.rstrip('/')}/round={r}"


def last_stored_round(spark: SparkSession, state_dir: str) -> int | None:
    """The highest round whose table was completely written, if any."""
    done = []
    for name in storage.list_dirs(spark, state_dir):
        if name.startswith("round=") and name[6:].isdigit():
            r = int(name[6:])
            if storage.committed(spark, round_path(state_dir, r)):
                done.append(r)
    return max(done) if done else None


def read_rounds(spark: SparkSession, state_dir: str, first: int, last: int) -> DataFrame:
    """``id, label`` as stored by the rounds from ``first`` to ``last``."""
    return spark.read.schema(LABELS).parquet(*[round_path(state_dir, r) for r in range(first, last + 1)])


def store_round(labels: DataFrame, state_dir: str, r: int) -> None:
    storage.store(labels.select("id", "label"), round_path(state_dir, r), once=True)


def propagate(spark: SparkSession, accepted: DataFrame, edges: DataFrame, state_dir: str,
              rounds: int | None = 5, stop_after: int | None = None) -> int:
    """Run rounds, storing each as ``round=r`` under ``state_dir``; return the last round.

    ``rounds=None`` runs until a round changes no label. An existing
    stored round resumes the job from there instead of starting over.
    ``stop_after`` ends this run after that round (as a stop would).
    """
    r = last_stored_round(spark, state_dir)
    if r is None:
        store_round(seed_labels(accepted), state_dir, 0)
        r = 0
    while rounds is None or r < rounds:
        if stop_after is not None and r >= stop_after:
            return r
        changed = read_rounds(spark, state_dir, r, r)
        if rounds is None and r > 0 and changed.isEmpty():
            return r
        store_round(lowered(sent(changed, edges), read_rounds(spark, state_dir, 0, r)), state_dir, r + 1)
        r += 1
    return r


def final_labels(spark: SparkSession, state_dir: str, r: int) -> DataFrame:
    """``id, label`` after the stored round ``r``."""
    return least_labels(read_rounds(spark, state_dir, 0, r))


def round_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """``round, changed``: vertices whose label changed (or first appeared) per stored round.

    Every stored round from 1 on gets a row, including rounds with no
    labelled vertex at all.
    """
    stored = [int(n[6:]) for n in storage.list_dirs(spark, state_dir)
              if n.startswith("round=") and n[6:].isdigit() and int(n[6:]) >= 1]
    rounds = spark.createDataFrame([(r,) for r in sorted(stored)], "round int")
    counts = (spark.read.parquet(state_dir).where(F.col("round") >= 1).groupBy("round")
              .agg(F.count(F.lit(1)).alias("changed"))
              .select(F.col("round").cast("int").alias("round"), "changed"))
    return rounds.join(counts, "round", "left").select(
        "round", F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"))


def group_sizes(labels: DataFrame) -> DataFrame:
    """``label, size``: labelled vertices per label."""
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
