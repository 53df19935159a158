"""Connected components by star contraction (alternating large-star and small-star).

Label propagation needs one round per link of the longest shortest path
in a component; long chains make that the cost of the whole job. The
large-star / small-star alternation (Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014)
rewrites the edge set instead, and converges in O(log^2 n) rounds: at the
end every vertex links straight to the smallest vertex of its component.

Vertices are ordered with declared ids before ids that only appear as
links (then by id), so the smallest vertex of a component is its smallest
declared id. Every step is a grouping (minimum, combined map-side) and a
join on the vertex; each round's edge table is written to the shared
folder, which cuts lineage and keeps the run restartable.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.storage import store


def _key(declared_flag, vid):
    return F.struct(declared_flag.alias("u"), vid.alias("id"))


def keyed_edges(edges: DataFrame, declared: DataFrame) -> DataFrame:
    """Undirected edges ``a, b`` between vertex keys, both directions, no self links."""
    flags = declared.select(F.col("id").alias("v"), F.lit(0).alias("u"))

    tagged = (edges.select("src", "dst")
              .join(flags.withColumnRenamed("v", "src").withColumnRenamed("u", "src_u"), "src", "left")
              .join(flags.withColumnRenamed("v", "dst").withColumnRenamed("u", "dst_u"), "dst", "left"))
    keyed = tagged.where(F.col("src") != F.col("dst")).select(
        _key(F.coalesce("src_u", F.lit(1)), F.col("src")).alias("a"),
        _key(F.coalesce("dst_u", F.lit(1)), F.col("dst")).alias("b"))
    return both_ways(keyed)


def both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def neighbourhoods(e: DataFrame) -> DataFrame:
    """``a, low, high``: the least and greatest neighbour of every vertex (combined map-side)."""
    return e.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))


def large_star(e: DataFrame, near: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest of its closed neighbourhood.

    ``near`` is the stored result of ``neighbourhoods(e)``: with a plain
    table on either side, Spark can split a vertex that holds most edges.
    """
    out = e.where(F.col("b") > F.col("a")).join(near, "a").select(
        F.col("b").alias("a"), F.least("a", "low").alias("b"))
    return both_ways(out.where(F.col("a") != F.col("b")))


def smallest(e: DataFrame) -> DataFrame:
    """``a, m``: the smallest neighbour of every vertex that has a smaller one."""
    return e.where(F.col("b") < F.col("a")).groupBy("a").agg(F.min("b").alias("m"))


def small_star(e: DataFrame, low: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them.

    ``low`` is the stored result of ``smallest(e)``, and ``e`` is stored too,
    so Spark can split a vertex with many smaller neighbours here as well.
    """
    neighbours = e.where(F.col("b") < F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    itself = low.select("a", F.col("m").alias("b"))
    return both_ways(neighbours.unionByName(itself).where(F.col("a") != F.col("b")))


def contract(spark: SparkSession, e: DataFrame, work_dir: str) -> DataFrame:
    """Alternate large-star and small-star until every component is a star.

    That is so when a vertex with a smaller neighbour has no other one,
    which the stored neighbourhoods of a round show without comparing edges.
    """
    folder = work_dir.rstrip("/")
    for r in itertools.count():
        current = spark.read.parquet(store(e, f"{folder}/round={r}/edges", once=True))
        near = spark.read.parquet(store(neighbourhoods(current), f"{folder}/round={r}/near", once=True))
        if near.where((F.col("low") < F.col("a")) & (F.col("high") != F.col("low"))).isEmpty():
            return current
        large = spark.read.parquet(store(large_star(current, near), f"{folder}/round={r}/large", once=True))
        low = spark.read.parquet(store(smallest(large), f"{folder}/round={r}/low", once=True))
        e = small_star(large, low)


def component_labels(spark: SparkSession, declared: DataFrame, edges: DataFrame,
                     work_dir: str) -> DataFrame:
    """``id, label``: every vertex (declared or linked) with the smallest declared id of its component."""
    settled = contract(spark, keyed_edges(edges, declared), work_dir)
    roots = settled.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a.id").alias("id"), F.least("a", "m").getField("id").alias("label"))
    vertices = (declared.select("id")
                .unionByName(edges.select(F.col("src").alias("id")))
                .unionByName(edges.select(F.col("dst").alias("id"))).distinct())
    return vertices.join(roots, "id", "left").select(
        "id", F.coalesce("label", "id").alias("label"))


__all__ = ["component_labels", "contract", "keyed_edges", "large_star",
           "neighbourhoods", "small_star", "smallest"]
