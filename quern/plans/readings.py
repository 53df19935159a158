"""Keyed readings jobs: per-key mean, quantiles, distinct keys.

Key 1 alone holds about a tenth of the readings (and may hold far more),
so every per-key aggregate here is either combined map-side (count, sum,
sketches) or ranked through a global sort (exact medians); none gathers a
key's readings into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.render import java_double
from quern.operators.aggregates import (
    approx_distinct, approx_quantiles, group_mean, lower_quantile,
)
from quern.session import line_table, run_dir
from quern.sinks.text import kv_line, write_lines
from quern.sources.lines import read_line_table
from quern.sources.policy import require_accepted
from quern.sources.readings import classify_readings
from quern.sources.readings import keyed_values as parse_values
from quern.sources.readings import reading_rejects
from quern.storage import store, stored

TABLE = "pair_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, line_table(data_dir, TABLE))


def keyed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings: ``path, line_no, key, value``."""
    return parse_values(_lines(spark, data_dir))


def keyed_value_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected non-blank lines: ``path, line_no, line``."""
    return reading_rejects(_lines(spark, data_dir))


def keyed_value_means_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, mean_value`` over all accepted readings."""
    return group_mean(keyed_values(spark, data_dir), "key", "value", mean_col="mean_value")


def text_lines(means: DataFrame) -> DataFrame:
    """``key, line`` with line = ``key TAB mean`` in Java's double format."""
    return means.select("key", kv_line("key", java_double("mean_value")).alias("line"))


def keyed_means_job(spark: SparkSession, lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """The keyed-average job over any reading line table (stored, or raw text).

    Writes rejected lines (``rejects/``), the means (``means/``) and the
    ``key TAB mean`` text in key order (``text/``); returns ``key, mean_value``.
    With ``strict``, a rejected line stops the job before it writes anything.
    """
    if strict:
        require_accepted(classify_readings(lines))
    store(reading_rejects(lines), f"{out_dir}/rejects")
    store(group_mean(parse_values(lines), "key", "value", mean_col="mean_value"), f"{out_dir}/means")
    means = spark.read.parquet(f"{out_dir}/means")
    write_lines(text_lines(means), f"{out_dir}/text", order_by=["key"])
    return means


def keyed_value_means(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      strict: bool = False) -> DataFrame:
    """The whole keyed-average job over the readings of ``data_dir`` (see ``keyed_means_job``)."""
    out_dir = out_dir or run_dir(spark, "keyed_value_means")
    return keyed_means_job(spark, _lines(spark, data_dir), out_dir, strict)


def keyed_value_means_text(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """``key, line`` rows; also written as text files in key order."""
    out_dir = out_dir or run_dir(spark, "keyed_value_means_text")
    rows = spark.read.parquet(store(text_lines(keyed_value_means_rows(spark, data_dir)), f"{out_dir}/lines"))
    write_lines(rows, f"{out_dir}/text", order_by=["key"])
    return rows


def keyed_value_means_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean per file and key, to spot a source that drifts: ``path, key, count, mean_value``."""
    return keyed_values(spark, data_dir).groupBy("path", "key").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean_value"))


def keyed_value_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median per key: ``key, count, median_value``."""
    return lower_quantile(keyed_values(spark, data_dir), ["key"], "value", 0.5,
                          count_col="count", out_col="median_value")


def outliers(values: DataFrame, limit: float = 3.5) -> DataFrame:
    """Readings far outside their key's usual range, with ``median_value`` and ``score``.

    The usual range is told by medians, which a few wrong readings cannot
    move: a score is the distance from the key's median over the median of
    these distances, scaled so that it counts standard deviations where
    values are normally distributed. Keys whose readings are mostly equal
    have no range and give no rows.
    """
    # Readings pass by a hash table of the keys unsorted, so a key's readings take no memory there.
    medians = stored(lower_quantile(values, ["key"], "value", 0.5, out_col="median_value")
                     .select("key", "median_value"), "medians")
    distance = F.abs(F.col("value") - F.col("median_value"))
    # Stored, or all distances of a key would be counted in the task that joined them.
    apart = stored(values.select("key", "value").join(medians.hint("shuffle_hash"), "key")
                   .select("key", distance.alias("distance")), "distances")
    spreads = lower_quantile(apart, ["key"], "distance", 0.5, out_col="spread").where("spread > 0").select("key", "spread")
    usual = stored(medians.join(spreads, "key"), "usual-ranges")
    scored = values.join(usual.hint("shuffle_hash"), "key").withColumn("score", 0.6745 * distance / F.col("spread"))
    return scored.where(F.col("score") > limit).drop("spread")


def keyed_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings to check before they distort the means: ``path, line_no, key, value, median_value, score``."""
    return outliers(keyed_values(spark, data_dir)).select("path", "line_no", "key", "value", "median_value", "score")


def keyed_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 and p90 per key with rank error within 1%: ``key, count, p50, p90``."""
    return approx_quantiles(keyed_values(spark, data_dir), ["key"], "value",
                            {"p50": 0.5, "p90": 0.9}, rank_error=0.01, count_col="count")


def keyed_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """``readings, distinct_keys``: exact reading count, estimated distinct keys (5%, p=0.99)."""
    return approx_distinct(keyed_values(spark, data_dir), "key", 0.05,
                           count_col="readings", distinct_col="distinct_keys")


# Reference SQL (DuckDB) over the line table ``pair_lines``, used by the tests.
_READINGS_PARSE_SQL = r"""
WITH f AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS fs
  FROM pair_lines
  WHERE regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''),
p AS (
  SELECT path, line_no, line, len(fs) AS n,
         CASE WHEN regexp_matches(trim(fs[1]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(fs[1]) AS INTEGER) END AS key,
         CASE WHEN regexp_matches(trim(fs[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(fs[2]) AS DOUBLE) END AS v0
  FROM f),
c AS (SELECT *, CASE WHEN isfinite(v0) THEN v0 END AS value FROM p),
acc AS (SELECT * FROM c WHERE n >= 2 AND key IS NOT NULL AND value IS NOT NULL)
"""

KEYED_VALUES_SQL = _READINGS_PARSE_SQL + "SELECT path, line_no, key, value FROM acc"

KEYED_VALUE_REJECTS_SQL = _READINGS_PARSE_SQL + """
SELECT path, line_no, line FROM c WHERE NOT (n >= 2 AND key IS NOT NULL AND value IS NOT NULL)"""

KEYED_VALUE_MEANS_SQL = _READINGS_PARSE_SQL + """
SELECT key, avg(value) AS mean_value FROM acc GROUP BY key"""

KEYED_VALUE_MEANS_STREAM_SQL = _READINGS_PARSE_SQL + """
SELECT key, count(*) AS count, avg(value) AS mean_value FROM acc GROUP BY key"""

KEYED_VALUE_STATE_UPSERT_SQL = _READINGS_PARSE_SQL + """
SELECT key, count(*) AS count, sum(value) AS value_sum, avg(value) AS mean_value
FROM acc GROUP BY key"""

KEYED_VALUE_MEANS_BY_FILE_SQL = _READINGS_PARSE_SQL + """
SELECT path, key, count(*) AS count, avg(value) AS mean_value FROM acc GROUP BY path, key"""

KEYED_VALUE_MEDIANS_SQL = _READINGS_PARSE_SQL + """,
r AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY key) AS count FROM acc)
SELECT key, count, value AS median_value FROM r WHERE rn = CAST(ceil(count / 2.0) AS BIGINT)"""


KEYED_VALUE_OUTLIERS_SQL = _READINGS_PARSE_SQL + """,
m AS (SELECT key, quantile_disc(value, 0.5) AS median_value FROM acc GROUP BY key),
d AS (SELECT acc.*, median_value, abs(value - median_value) AS distance FROM acc JOIN m USING (key)),
s AS (SELECT key, quantile_disc(distance, 0.5) AS spread FROM d GROUP BY key)
SELECT path, line_no, key, value, median_value, 0.6745 * distance / spread AS score
FROM d JOIN s USING (key) WHERE spread > 0 AND 0.6745 * distance / spread > 3.5"""


def keyed_value_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of readings per key: ``key, count, min_value, max_value, stddev_value``.

    ``stddev_value`` is the sample standard deviation (NULL for a single
    reading). Every statistic merges partial states, so the hot key is
    combined before the shuffle.
    """
    return keyed_values(spark, data_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.stddev_samp("value").alias("stddev_value"))


KEYED_VALUE_SPREAD_SQL = _READINGS_PARSE_SQL + """
SELECT key, count(*) AS count, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS stddev_value
FROM acc GROUP BY key"""
