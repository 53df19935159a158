"""Triangles of an undirected graph, counted for each vertex.

Every edge is directed from its end with fewer neighbours to the one with
more (then by id). No vertex then has more than about the square root of
twice the edges ahead of it, so a hub, which nearly all its neighbours point
to, never pairs them up. A pair of vertices ahead of a third one closes a
triangle if it is an edge itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.storage import stored


def neighbours(edges: DataFrame) -> DataFrame:
    """``a, b`` with ``a < b`` for every two ids that an edge ``src, dst`` joins either way."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def ahead(pairs: DataFrame) -> DataFrame:
    """``u, v, degree``: each pair directed to its end with more neighbours, and how many those are."""
    degrees = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id")
                     .agg(F.count(F.lit(1)).alias("degree")), "degrees")
    both = (pairs.join(degrees.select(F.col("id").alias("a"), F.struct("degree", "id").alias("x")), "a")
            .join(degrees.select(F.col("id").alias("b"), F.struct("degree", "id").alias("y")), "b"))
    low, high = F.least("x", "y"), F.greatest("x", "y")
    return both.select(low["id"].alias("u"), high["id"].alias("v"), high["degree"].alias("degree"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id, triangles`` for every vertex in at least one triangle of ``edges`` (``src, dst``)."""
    directed = stored(ahead(stored(neighbours(edges), "neighbours")), "directed-edges")
    first, second = directed.select("u", "v", "degree"), directed.select("u", F.col("v").alias("w"), F.col("degree").alias("d"))
    open_pairs = first.join(second, "u").where(F.struct("degree", "v") < F.struct("d", "w")).select("u", "v", "w")
    closed = open_pairs.join(directed.select(F.col("u").alias("v"), F.col("v").alias("w")), ["v", "w"])
    return (closed.select(F.explode(F.array("u", "v", "w")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
