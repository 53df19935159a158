"""Page rank, to a proven relative error.

A vertex without links spreads its rank evenly, as the random jump does, so
leaving that rank out scales all ranks alike: a vertex has weight 1 and what
its sources pass on, 0.85 of their own weight split over their links. Ranks
are the weights divided by their total.

A round sends what is still missing (``gap``) along the links once and
corrects the weights. Passing on the gap as it is shrinks its sum by 0.85 a
round. Conjugate residuals combine it with the last correction instead, which
needs about half of the rounds where most links go both ways. A combined
step counts only while the gap's sum keeps up with the plain one, so rounds end
on every graph.

The error follows from the gap. Weights come from 1 for each vertex, so a gap
of at most ``e`` everywhere leaves a relative error of at most ``e``. At a
vertex of weight ``w``, whatever its gap ``g`` still sends takes the paths that
``w`` takes too, returns included at most ``1 / 0.15`` times: it adds at most
``g / w / 0.15``. Larger gaps, as at hubs, are counted that way.

Every round's state is a table of its own in the shared folder. Both sides
of the join are plain tables, so Spark can split a vertex with many links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.storage import stored

DAMPING = 0.85
SLACK = 10  # how far the gap's sum may lag behind plain rounds


def _corrected(step: float, keep: float) -> dict[str, Column]:
    """The state after a step along the gap less ``keep`` times the last direction."""
    way, effect = F.col("gap") - keep * F.col("way"), F.col("lost") - keep * F.col("effect")
    return {"weight": F.col("weight") + step * way, "gap": F.col("gap") - step * effect, "way": way, "effect": effect}


def page_rank(vertices: DataFrame, edges: DataFrame, error: float = 0.001) -> DataFrame:
    """``id, rank`` of all ``vertices`` (``id``), over distinct ``edges`` (``src, dst``) between them.

    Each rank lies within the relative ``error`` of the exact solution.
    """
    degrees = edges.groupBy(F.col("src").alias("id")).agg((1 / F.count(F.lit(1))).alias("share"))
    none = F.lit(0.0)
    state = stored(vertices.join(degrees, "id", "left").select(
        "id", F.coalesce("share", F.lit(1.0)).alias("share"), none.alias("weight"), F.lit(1.0).alias("gap"),
        none.alias("way"), none.alias("effect")), "rank-rounds")
    allowed = SLACK * state.count()
    if not allowed:
        return state.select("id", F.col("weight").alias("rank"))
    while True:
        passed = state.select(F.col("id").alias("src"), (DAMPING * F.col("share") * F.col("gap")).alias("part"))
        arrived = passed.join(edges, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("part").alias("part"))
        # What a step along the gap takes from the gap.
        lost = (F.col("gap") - F.coalesce("part", none)).alias("lost")
        state = stored(state.join(arrived, "id", "left").select(*state.columns, lost), "rank-rounds")
        pairs = [("gap", "lost"), ("gap", "effect"), ("lost", "lost"), ("lost", "effect"), ("effect", "effect")]
        # Measured beside the weights, so that hubs do not rule the step.
        scale = F.greatest("weight", F.lit(1.0))
        gl, ge, ll, le, ee = state.agg(*[F.sum(F.col(a) * F.col(b) / scale) for a, b in pairs]).first()
        keep = le / ee if ee else 0.0
        size = ll - keep * le
        allowed *= DAMPING
        for step, kept in ([((gl - keep * ge) / size, keep)] if size > 0 else []) + [(1.0, 0.0)]:
            after = state.select("id", "share", *[c.alias(n) for n, c in _corrected(step, kept).items()])
            gap = F.abs("gap")
            left, far, whole = after.agg(
                F.sum(gap), F.sum(F.when(gap > 0.4 * error, gap / F.greatest("weight", F.lit(1e-9))).otherwise(0.0)),
                F.sum("weight")).first()
            if left <= allowed:
                break
        state = after
        # A rank and the total may be off in opposite ways, each by half of the error.
        if far / (1 - DAMPING) <= 0.07 * error:
            return state.select("id", (F.col("weight") / whole).alias("rank"))
