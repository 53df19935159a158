"""Taxi trips as typed records: all 19 fields of a trip line, in the order and with the names of the files' header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.parse import fields, finite, int32, parse_decimal, settle, trim_spaces
from quern.sources.trips import calendar_time

# How each field reads: a 32-bit integer, a time, a text as written, or a finite decimal.
TRIP_FIELDS = {
    "VendorID": "int", "tpep_pickup_datetime": "time", "tpep_dropoff_datetime": "time", "passenger_count": "int",
    "trip_distance": "decimal", "pickup_longitude": "decimal", "pickup_latitude": "decimal", "RateCodeID": "int",
    "store_and_fwd_flag": "text", "dropoff_longitude": "decimal", "dropoff_latitude": "decimal", "payment_type": "int",
    "fare_amount": "decimal", "extra": "decimal", "mta_tax": "decimal", "tip_amount": "decimal",
    "tolls_amount": "decimal", "improvement_surcharge": "decimal", "total_amount": "decimal",
}


def classify_records(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('skipped', 'accepted' or 'rejected') and the 19 typed fields to every trip line.

    Lines whose raw text does not start with a digit are skipped. A record
    has exactly 19 fields, trailing empty ones not counted, and all must read.
    """
    base = ["path", "line_no", "line"]
    read = {"int": int32, "time": calendar_time, "text": F.col, "decimal": parse_decimal}
    s1 = lines.select(*base, fields(trim_spaces("line")).alias("__f"))
    s2 = s1.select(*base, F.size("__f").alias("__n"), *[
        (F.try_element_at("__f", F.lit(i + 1)) if how == "text" else trim_spaces(F.try_element_at("__f", F.lit(i + 1))))
        .alias(name) for i, (name, how) in enumerate(TRIP_FIELDS.items())])
    s3 = s2.select(*base, "__n", *[read[how](name).alias(name) for name, how in TRIP_FIELDS.items()])
    s4 = s3.select(*base, "__n", *[finite(name).alias(name) if how == "decimal" else F.col(name)
                                   for name, how in TRIP_FIELDS.items()])
    good = F.col("__n") == len(TRIP_FIELDS)
    for name in TRIP_FIELDS:
        good &= F.col(name).isNotNull()
    kind = F.when(~F.col("line").rlike("^[0-9]"), "skipped").when(good, "accepted").otherwise("rejected")
    return settle(s4, base, [kind.alias("kind"), *[F.col(name) for name in TRIP_FIELDS]])
