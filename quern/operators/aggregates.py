"""Grouped aggregates: means, exact and approximate quantiles, a line fit.

All of them aggregate partially before the shuffle (Spark's map-side
combine), so a key holding a large share of the rows never arrives whole
at one task. The exact quantile is the one operator without a mergeable
partial state; it ranks values through a global range sort instead of a
per-key window (see ``lower_quantile``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quern.storage import stored

def group_mean(df: DataFrame, key: str, value: str, *, count_col: str | None = None,
               sum_col: str | None = None, mean_col: str = "mean") -> DataFrame:
    """Mean of ``value`` per ``key`` (sum over count), with optional count and sum."""
    aggs = [F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__s")]
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)]
    if count_col:
        cols.append(F.col("__n").alias(count_col))
    if sum_col:
        cols.append(F.col("__s").alias(sum_col))
    cols.append((F.col("__s") / F.col("__n")).alias(mean_col))
    return out.select(*cols)


def _local_running_counts(keys: list[str]):
    """Per-partition running count of ``c`` within runs of equal keys.

    The partition is already sorted by keys then value, so a key's run is
    contiguous; the running total carries across Arrow batches.
    """

    def run(batches):
        carry_key = None
        carry = 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(local_cum=pd.Series([], dtype="int64"))
                continue
            key_frame = pdf[keys]
            change = (key_frame != key_frame.shift()).any(axis=1)
            if carry_key is not None:
                change.iloc[0] = tuple(key_frame.iloc[0]) != carry_key
            run_id = change.cumsum()
            cum = pdf["c"].groupby(run_id).cumsum()
            if carry_key is not None and not change.iloc[0]:
                cum = cum.where(run_id != run_id.iloc[0], cum + carry)
            last = tuple(key_frame.iloc[-1])
            carry = int(cum.iloc[-1])
            carry_key = last
            yield pdf.assign(local_cum=cum.astype("int64"))

    return run


def lower_quantile(df: DataFrame, keys: list[str], value: str, q: float,
                   count_col: str = "count", out_col: str = "quantile") -> DataFrame:
    """Exact lower quantile per group: the k-th smallest value, k = ceil(q * n).

    For q = 0.5 this is the lower median. The plan never gathers a group
    into one task, so a key with a third of all rows is as cheap as any:

    1. Count equal ``(keys, value)`` pairs (partial aggregation shrinks
       repeated values before the shuffle).
    2. Range-partition and sort those pairs by ``(keys, value)``; a hot key's
       values spread over many partitions.
    3. In each partition, a running count per key (Arrow batches, no shuffle).
       The result is stored with its partition number: sampled range bounds
       may differ from run to run, and both readers below must see the same.
    4. A summary of one row per (partition, key) gives, per key, the count
       in earlier partitions; it has at most partitions + keys rows.
    5. The row whose cumulative range covers rank k is the answer.
    """
    k = F.col("__k")
    pairs = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("c"))
    nparts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (pairs.repartitionByRange(nparts, *keys, value)
               .sortWithinPartitions(*keys, value)
               .withColumn("pid", F.spark_partition_id()))
    schema = T.StructType(list(ordered.schema.fields) + [T.StructField("local_cum", T.LongType())])
    local = stored(ordered.mapInPandas(_local_running_counts(keys), schema), "quantile-ranks")
    summary = local.groupBy("pid", *keys).agg(F.sum("c").alias("part_n"))
    earlier = Window.partitionBy(*keys).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    summary = summary.select(
        "pid", *keys,
        F.coalesce(F.sum("part_n").over(earlier), F.lit(0)).alias("before"),
        F.sum("part_n").over(whole).alias("__n"))
    ranked = local.join(summary, ["pid", *keys])
    ranked = ranked.withColumn("__k", F.ceil(F.col("__n") * F.lit(q)).cast("bigint"))
    cum = F.col("before") + F.col("local_cum")
    hit = (cum >= F.greatest(k, F.lit(1))) & (cum - F.col("c") < F.greatest(k, F.lit(1)))
    return ranked.where(hit).select(*keys, F.col("__n").alias(count_col),
                                    F.col(value).alias(out_col))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float],
                     rank_error: float = 0.01, count_col: str = "count") -> DataFrame:
    """Approximate quantiles per group with rank error ``rank_error * n``.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per key
    (partial aggregation, so skew is harmless) and returns values that occur
    in the data. Its accuracy parameter bounds the relative rank error by
    ``1 / accuracy``; ten times the needed accuracy leaves a safety margin.
    """
    accuracy = int(10 / rank_error)
    probs = list(qs.values())
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col),
        F.percentile_approx(value, probs, accuracy).alias("__qs"))
    return out.select(*keys, count_col,
                      *[F.col("__qs")[i].alias(name) for i, name in enumerate(qs)])


def approx_distinct(df: DataFrame, column: str, rel_error: float = 0.05,
                    count_col: str = "rows", distinct_col: str = "distinct") -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct values of ``column``.

    ``approx_count_distinct`` takes the standard deviation of the relative
    error; for at most ``rel_error`` with probability 0.99 (about 2.6
    standard deviations) it is given ``rel_error / 2.6``, rounded down.
    """
    rsd = max(0.004, round(rel_error / 2.6 - 0.0005, 3))
    return df.agg(F.count(F.lit(1)).alias(count_col),
                  F.approx_count_distinct(column, rsd).alias(distinct_col))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` over all rows.

    ``regr_slope``/``regr_intercept`` merge running moments, so the fit is
    one partial aggregation and a single-row final step.
    """
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.regr_intercept(y, x).alias("intercept"),
                  F.regr_slope(y, x).alias("slope"))
