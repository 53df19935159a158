"""Taxi trip CSV lines: distance (field 5) and total amount (last field).

Fields are bound by position, never by header name. A data line's raw text
starts with a digit; anything else that is not blank is a header (files may repeat
the header in the middle). The total is the *last* field after trailing
empty fields are dropped, so a line cut short reads whatever field is last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.parse import field, fields, finite, parse_decimal, settle, trim_spaces
from quern.functions.rounding import bucket_bounds, round_half_up

PICKUP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Buckets kept by the trip job: rounded distances 0 to 199.
BUCKET_LO, BUCKET_HI = 0, 200


def calendar_time(c: str) -> F.Column:
    """A trimmed ``YYYY-MM-DD HH:MM:SS`` text as a time without zone, else NULL."""
    return F.when(F.col(c).rlike(PICKUP_PATTERN), F.col(c).try_cast("timestamp_ntz"))


def classify_trips(lines: DataFrame, with_pickup: bool = False) -> DataFrame:
    """Classify every trip line.

    Adds ``kind`` ('blank', 'header', 'accepted' or 'rejected'), ``reason``
    (for rejects: 'too_few_fields', 'bad_distance', 'bad_total', and with
    ``with_pickup`` also 'bad_pickup'), and the parsed ``trip_distance`` and
    ``total_amount`` (plus ``pickup``, a time without zone, and
    ``pickup_month`` with ``with_pickup``).
    """
    base = ["path", "line_no", "line"]
    s1 = lines.select(*base, trim_spaces("line").alias("__t"))
    s2 = s1.select(*base, "__t", fields("__t").alias("__f"))
    picked = [F.size("__f").alias("__n"), field("__f", 5).alias("__dt"),
              field("__f", -1).alias("__tt")]
    if with_pickup:
        picked.append(field("__f", 2).alias("__pt"))
    s3 = s2.select(*base, "__t", *picked)
    extra = ["__pt"] if with_pickup else []
    s4 = s3.select(*base, "__t", "__n", *extra, parse_decimal("__dt").alias("__d"),
                   parse_decimal("__tt").alias("__a"))
    s5 = s4.select(*base, "__t", "__n", *extra, finite("__d").alias("trip_distance"),
                   finite("__a").alias("total_amount"))
    reason = (F.when(F.col("__n") < 5, F.lit("too_few_fields"))
              .when(F.col("trip_distance").isNull(), F.lit("bad_distance"))
              .when(F.col("total_amount").isNull(), F.lit("bad_total")))
    cols = []
    if with_pickup:
        pickup = calendar_time("__pt")
        good_pickup = pickup.isNotNull()
        reason = reason.when(~good_pickup, F.lit("bad_pickup"))
        cols += [pickup.alias("pickup"), F.when(good_pickup, F.substring("__pt", 1, 7)).alias("pickup_month")]
    t = F.col("__t")
    s6 = s5.select(*base, *cols, "trip_distance", "total_amount",
                   F.when(t == F.lit(""), F.lit("blank"))
                   .when(~F.col("line").rlike("^[0-9]"), F.lit("header")).alias("__skip"),
                   reason.alias("__why"))
    kind = (F.when(F.col("__skip").isNotNull(), F.col("__skip"))
            .when(F.col("__why").isNull(), F.lit("accepted"))
            .otherwise(F.lit("rejected")))
    return settle(s6, base, [*[F.col(c) for c in ["pickup", "pickup_month"] if with_pickup],
                             kind.alias("kind"),
                             F.when(F.col("__skip").isNull(), F.col("__why")).alias("reason"),
                             F.col("trip_distance"), F.col("total_amount")])


def trip_amounts(lines: DataFrame) -> DataFrame:
    """Accepted trips: ``path, line_no, trip_distance, total_amount``."""
    return (classify_trips(lines).where(F.col("kind") == "accepted")
            .select("path", "line_no", "trip_distance", "total_amount"))


def trip_rejects(lines: DataFrame) -> DataFrame:
    """Rejected data lines with the first reason: ``path, line_no, line, reason``."""
    return (classify_trips(lines).where(F.col("kind") == "rejected")
            .select("path", "line_no", "line", "reason"))


def with_bucket(trips: DataFrame, distance: str = "trip_distance",
                lo: int = BUCKET_LO, hi: int = BUCKET_HI) -> DataFrame:
    """Add ``bucket`` (distance rounded half up) and keep buckets in ``[lo, hi)``.

    The range test is on the distance itself (``[lo - 0.5, hi - 0.5)``), so
    it is a plain comparison the optimizer can push down, and the rounding
    never sees a distance too large for a BIGINT.
    """
    x = F.col(distance)
    low, high = bucket_bounds(lo, hi)
    kept = trips.where((x >= F.lit(low)) & (x < F.lit(high)))
    return kept.withColumn("bucket", round_half_up(x))
