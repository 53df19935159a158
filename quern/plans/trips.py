"""Taxi trip jobs: mean total amount per rounded distance, and its variants.

The core plan is scan, parse, range filter, partial average, one shuffle
by bucket, final average. There are at most 200 buckets, so every result
here is small however many trips are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.functions.render import java_double
from quern.operators.aggregates import approx_quantiles, linear_fit, lower_quantile
from quern.session import line_table, run_dir
from quern.sinks.text import kv_line, write_lines
from quern.sources.lines import read_line_table
from quern.sources.policy import require_accepted
from quern.sources.records import TRIP_FIELDS, classify_records
from quern.sources.trips import classify_trips, trip_rejects, with_bucket
from quern.storage import store

TABLE = "trip_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, line_table(data_dir, TABLE))


def accepted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, trip_distance, total_amount`` for every accepted data line."""
    return (classify_trips(_lines(spark, data_dir)).where(F.col("kind") == "accepted")
            .select("path", "line_no", "trip_distance", "total_amount"))


def trip_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted trips as typed rows (no range or sign filter)."""
    return accepted_trips(spark, data_dir)


def trip_rejects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected data lines with the first reason."""
    return trip_rejects(_lines(spark, data_dir))


def trip_distance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted trip in a kept bucket: ``path, line_no, bucket, total_amount``."""
    return with_bucket(accepted_trips(spark, data_dir)).select(
        "path", "line_no", "bucket", "total_amount")


def bucket_means(trips: DataFrame, positive_only: bool) -> DataFrame:
    """``bucket, trips, mean_total`` over bucketed trips; optionally only means above 0."""
    out = trips.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total"))
    if positive_only:
        out = out.where(F.col("mean_total") > 0)
    return out


def trip_fare_means_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total and trip count per kept bucket, whatever the mean's sign."""
    return bucket_means(with_bucket(accepted_trips(spark, data_dir)), positive_only=False)


def trip_fare_means_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bucket, mean_total`` for buckets whose mean total is above zero."""
    return bucket_means(with_bucket(accepted_trips(spark, data_dir)), True).select(
        "bucket", "mean_total")


def text_lines(means: DataFrame) -> DataFrame:
    """``bucket, line`` with line = ``bucket TAB mean`` in Java's double format."""
    return means.select("bucket", kv_line("bucket", java_double("mean_total")).alias("line"))


def trip_means_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                   positive_only: bool = True, strict: bool = False) -> DataFrame:
    """The trip job over any trip line table (stored, or read from raw text).

    Writes the rejected data lines (``rejects/``), the means (``means/``)
    and the ``bucket TAB mean`` text lines in bucket order (``text/``), and
    returns ``bucket, mean_total``. With ``strict``, a rejected line stops the
    job before it writes anything.
    """
    if strict:
        require_accepted(classify_trips(lines))
    store(trip_rejects(lines), f"{out_dir}/rejects")
    accepted = classify_trips(lines).where(F.col("kind") == "accepted")
    store(bucket_means(with_bucket(accepted), positive_only).select("bucket", "mean_total"), f"{out_dir}/means")
    means = spark.read.parquet(f"{out_dir}/means")
    write_lines(text_lines(means), f"{out_dir}/text", order_by=["bucket"])
    return means


def trip_fare_means(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    strict: bool = False) -> DataFrame:
    """The whole trip job over the trip table of ``data_dir`` (see ``trip_means_job``)."""
    out_dir = out_dir or run_dir(spark, "trip_fare_means")
    return trip_means_job(spark, _lines(spark, data_dir), out_dir, strict=strict)


def trip_fare_means_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``bucket, line`` text rows; also written as text files in bucket order."""
    out_dir = out_dir or run_dir(spark, "trip_fare_means_text")
    rows = spark.read.parquet(store(text_lines(trip_fare_means_rows(spark, data_dir)), f"{out_dir}/lines"))
    write_lines(rows, f"{out_dir}/text", order_by=["bucket"])
    return rows


def trip_fare_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of the total per kept bucket: ``bucket, trips, median_total``."""
    trips = with_bucket(accepted_trips(spark, data_dir))
    return lower_quantile(trips, ["bucket"], "total_amount", 0.5,
                          count_col="trips", out_col="median_total")


def trip_fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 and p90 of the total per kept bucket, rank error within 1%."""
    trips = with_bucket(accepted_trips(spark, data_dir))
    return approx_quantiles(trips, ["bucket"], "total_amount", {"p50": 0.5, "p90": 0.9},
                            rank_error=0.01, count_col="trips")


def trip_fare_means_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total per pickup month and bucket; late lines go to their pickup month."""
    classified = classify_trips(_lines(spark, data_dir), with_pickup=True)
    trips = with_bucket(classified.where(F.col("kind") == "accepted"))
    return (trips.groupBy(F.col("pickup_month").alias("month"), "bucket")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total")))


def trip_fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line ``total = intercept + slope * distance`` over kept trips."""
    trips = with_bucket(accepted_trips(spark, data_dir))
    return linear_fit(trips, "trip_distance", "total_amount").select(
        F.col("n").alias("trips"), "intercept", "slope")


def trip_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the trip files into one typed table of distinct trips, stored by pickup month.

    Lines equal in all 19 values are one trip, in whatever files they stand,
    so loading a file twice changes nothing. Rejected lines are stored beside
    the table (``rejects/``, ``trips/``).
    """
    out_dir = out_dir or run_dir(spark, "trip_records")
    classified = classify_records(_lines(spark, data_dir))
    store(classified.where(F.col("kind") == "rejected").select("path", "line_no", "line"), f"{out_dir}/rejects")
    names = list(TRIP_FIELDS)
    trips = classified.where(F.col("kind") == "accepted").select(*names).distinct()
    month = F.date_format("tpep_pickup_datetime", "yyyy-MM").alias("pickup_month")
    store(trips.select("*", month), f"{out_dir}/trips", partition_by=("pickup_month",))
    return spark.read.schema(trips.schema).parquet(f"{out_dir}/trips").select(*names)


def trip_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up before their file's month: ``file_month, days_late, lines``."""
    trips = classify_trips(_lines(spark, data_dir), with_pickup=True).where(F.col("kind") == "accepted")
    month = F.regexp_extract("path", "(?:^|/)yellow/([0-9]{4}-[0-9]{2})/", 1)
    late = (trips.select(month.alias("file_month"), F.to_date("pickup").alias("day")).where("file_month <> ''")
            .select("file_month", F.date_diff(F.to_date(F.concat("file_month", F.lit("-01"))), "day").alias("days_late")))
    return late.where("days_late > 0").groupBy("file_month", "days_late").agg(F.count(F.lit(1)).alias("lines"))


def fleet_peaks(trips: DataFrame) -> DataFrame:
    """How many trips are under way at once in each hour: ``hour, pickups, peak, peak_at``.

    ``trips`` has ``pickup`` and ``dropoff`` (timestamp_ntz, whole seconds). A
    trip counts from its pickup until just before its dropoff; one that ends
    before it begins, or more than a day later, is left out as a clock error.

    A trip enters every hour that it touches, so hours are worked out apart.
    Changes are added up by second before they are put in order: no hour has
    more than 3,600 of them, however many trips it has.
    """
    hour = F.expr("pickup - make_dt_interval(0, 0, minute(pickup), second(pickup))")
    sound = trips.where("dropoff > pickup AND dropoff <= pickup + INTERVAL '24' HOUR")
    touched = (sound.select("pickup", "dropoff", hour.alias("first"), F.explode(F.sequence(F.lit(0), F.lit(24))).alias("k"))
               .withColumn("hour", F.expr("first + make_dt_interval(0, k)")).where("hour < dropoff"))
    changes = touched.select("hour", F.inline(F.expr("""array(
        struct(greatest(pickup, hour) AS second, 1 AS change, int(k = 0) AS picked),
        struct(dropoff AS second, -1 AS change, 0 AS picked))"""))).where("second < hour + INTERVAL '1' HOUR")
    seconds = changes.groupBy("hour", "second").agg(F.sum("change").alias("change"), F.sum("picked").alias("picked"))
    under_way = seconds.withColumn("n", F.sum("change").over(Window.partitionBy("hour").orderBy("second")))
    # The greatest number; of equal ones, the earliest second.
    peaks = under_way.groupBy("hour").agg(F.sum("picked").alias("pickups"), F.max("n").alias("peak"),
                                          F.min_by("second", F.struct(-F.col("n"), F.col("second"))).alias("peak_at"))
    return peaks.where("pickups > 0")


def trip_fleet_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most taxis busy at one moment of each hour, over the distinct trips of ``data_dir``."""
    trips = trip_records(spark, data_dir)
    return fleet_peaks(trips.select(F.col("tpep_pickup_datetime").alias("pickup"), F.col("tpep_dropoff_datetime").alias("dropoff")))


# Reference SQL (DuckDB) over the line table ``trip_lines``, used by the tests.
_TRIP_PARSE_SQL = r"""
WITH t AS (
  SELECT path, line_no, line,
         regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS txt
  FROM trip_lines),
f AS (
  SELECT *, string_split(regexp_replace(txt, ',+$', ''), ',') AS fs FROM t
  WHERE txt <> '' AND regexp_matches(line, '^[0-9]')),
p AS (
  SELECT path, line_no, line, len(fs) AS n,
         CASE WHEN regexp_matches(trim(fs[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(fs[5]) AS DOUBLE) END AS d0,
         CASE WHEN regexp_matches(trim(fs[-1]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(fs[-1]) AS DOUBLE) END AS a0,
         trim(fs[2]) AS pickup
  FROM f),
c AS (
  SELECT *, CASE WHEN isfinite(d0) THEN d0 END AS trip_distance,
            CASE WHEN isfinite(a0) THEN a0 END AS total_amount FROM p),
acc AS (
  SELECT * FROM c WHERE n >= 5 AND trip_distance IS NOT NULL AND total_amount IS NOT NULL),
b AS (
  SELECT *, CAST(floor(trip_distance) AS BIGINT)
            + CASE WHEN trip_distance - floor(trip_distance) >= 0.5 THEN 1 ELSE 0 END AS bucket
  FROM acc WHERE trip_distance >= -0.5 AND trip_distance < 199.5)
"""

TRIP_AMOUNTS_SQL = _TRIP_PARSE_SQL + "SELECT path, line_no, trip_distance, total_amount FROM acc"

TRIP_REJECTS_SQL = _TRIP_PARSE_SQL + """
SELECT path, line_no, line,
       CASE WHEN n < 5 THEN 'too_few_fields' WHEN trip_distance IS NULL THEN 'bad_distance'
            ELSE 'bad_total' END AS reason
FROM c WHERE NOT (n >= 5 AND trip_distance IS NOT NULL AND total_amount IS NOT NULL)"""

TRIP_DISTANCE_BUCKETS_SQL = _TRIP_PARSE_SQL + "SELECT path, line_no, bucket, total_amount FROM b"

TRIP_FARE_MEANS_ALL_SQL = _TRIP_PARSE_SQL + """
SELECT bucket, count(*) AS trips, avg(total_amount) AS mean_total FROM b GROUP BY bucket"""

TRIP_FARE_MEANS_SQL = _TRIP_PARSE_SQL + """
SELECT bucket, avg(total_amount) AS mean_total FROM b GROUP BY bucket HAVING avg(total_amount) > 0"""

TRIP_FARE_MEDIANS_SQL = _TRIP_PARSE_SQL + """,
r AS (SELECT bucket, total_amount,
             row_number() OVER (PARTITION BY bucket ORDER BY total_amount) AS rn,
             count(*) OVER (PARTITION BY bucket) AS trips FROM b)
SELECT bucket, trips, total_amount AS median_total FROM r WHERE rn = CAST(ceil(trips / 2.0) AS BIGINT)"""

TRIP_FARE_MEANS_BY_MONTH_SQL = _TRIP_PARSE_SQL + """
SELECT substr(pickup, 1, 7) AS month, bucket, count(*) AS trips, avg(total_amount) AS mean_total
FROM b WHERE regexp_matches(pickup, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(pickup, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2"""

TRIP_FARE_REGRESSION_SQL = _TRIP_PARSE_SQL + """
SELECT count(*) AS trips, regr_intercept(total_amount, trip_distance) AS intercept,
       regr_slope(total_amount, trip_distance) AS slope FROM b"""

TRIP_BUCKET_STATE_UPSERT_SQL = _TRIP_PARSE_SQL + """
SELECT bucket, count(*) AS trips, sum(total_amount) AS total_sum, avg(total_amount) AS mean_total
FROM b GROUP BY bucket"""


def trip_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected data lines per trip file and reason: ``path, reason, lines``.

    A per-file view of feed quality; the counts combine map-side, so one
    row per file and reason comes out of the shuffle.
    """
    return (trip_rejects(_lines(spark, data_dir)).groupBy("path", "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


TRIP_REJECT_COUNTS_SQL = _TRIP_PARSE_SQL + """
SELECT path,
       CASE WHEN n < 5 THEN 'too_few_fields' WHEN trip_distance IS NULL THEN 'bad_distance'
            ELSE 'bad_total' END AS reason,
       count(*) AS lines
FROM c WHERE NOT (n >= 5 AND trip_distance IS NOT NULL AND total_amount IS NOT NULL)
GROUP BY 1, 2"""

_PICKED_UP = """FROM acc WHERE regexp_matches(pickup, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(pickup, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

TRIP_HOURLY_TOTALS_SQL = _TRIP_PARSE_SQL + f"""
SELECT date_trunc('hour', strptime(pickup, '%Y-%m-%d %H:%M:%S')) AS hour, count(*) AS trips,
       sum(total_amount) AS total_sum {_PICKED_UP} GROUP BY 1"""

TRIP_LATE_LINES_SQL = _TRIP_PARSE_SQL + f""",
d AS (SELECT regexp_extract(path, 'yellow/([0-9]{{4}}-[0-9]{{2}})/', 1) AS file_month, pickup {_PICKED_UP}),
l AS (SELECT file_month, CAST(date_diff('day', CAST(strptime(pickup, '%Y-%m-%d %H:%M:%S') AS DATE),
                                        CAST(file_month || '-01' AS DATE)) AS INTEGER) AS days_late
      FROM d WHERE file_month <> '')
SELECT file_month, days_late, count(*) AS lines FROM l WHERE days_late > 0 GROUP BY 1, 2"""


def _records_sql() -> str:
    """Every field by position, read as its kind asks."""
    decimal = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    reads = {
        "int": "CASE WHEN regexp_matches({0}, '^[+-]?[0-9]+$') THEN TRY_CAST({0} AS INTEGER) END",
        "time": "CASE WHEN regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
                "THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END",
        "text": "{1}",
        "decimal": "CASE WHEN regexp_matches({0}, '" + decimal.replace("{", "{{").replace("}", "}}") + "') "
                   "AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN CAST({0} AS DOUBLE) END",
    }
    names = [f'"{name}"' for name in TRIP_FIELDS]
    columns = ", ".join(f"{reads[how].format(f'trim(fs[{i + 1}])', f'fs[{i + 1}]')} AS {name}"
                        for i, (name, how) in enumerate(zip(names, TRIP_FIELDS.values())))
    full = " AND ".join(f"{name} IS NOT NULL" for name in names)
    return (_TRIP_PARSE_SQL + f", r AS (SELECT {columns} FROM f WHERE len(fs) = {len(names)})\n"
            f"SELECT DISTINCT {', '.join(names)} FROM r WHERE {full}")


TRIP_RECORDS_SQL = _records_sql()

# The number under way can only rise at a pickup, so it is counted there and at the start of each hour.
TRIP_FLEET_PEAKS_SQL = f"""
WITH trips AS ({TRIP_RECORDS_SQL}),
busy AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM trips
         WHERE tpep_dropoff_datetime > tpep_pickup_datetime
           AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR),
hours AS (SELECT date_trunc('hour', p) AS hour, count(*) AS pickups FROM busy GROUP BY 1),
moments AS (SELECT hour, hour AS moment FROM hours UNION SELECT date_trunc('hour', p), p FROM busy),
loads AS (SELECT hour, moment, count(*) AS n FROM moments JOIN busy ON p <= moment AND d > moment GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, moment) AS place FROM loads)
SELECT hour, pickups, n AS peak, moment AS peak_at FROM ranked JOIN hours USING (hour) WHERE place = 1"""
