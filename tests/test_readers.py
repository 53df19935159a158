"""Reader semantics on small hand-written lines, including odd ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from line_tables import lines_df
from quern.functions import finite_double, int32, round_half_up
from quern.sources.adjacency import classify_adjacency
from quern.sources.matrices import classify_cells
from quern.sources.readings import classify_readings
from quern.sources.staff import classify_departments, classify_employees
from quern.sources.trips import classify_trips, with_bucket

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "pickup_longitude,pickup_latitude,RateCodeID,store_and_fwd_flag,dropoff_longitude,"
          "dropoff_latitude,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,"
          "improvement_surcharge,total_amount")


def by_line(df, *cols):
    return {r["line_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_round_half_up_matches_halves_toward_infinity(spark):
    xs = [-0.5, 0.49999999999999994, 0.5, 1.5, 2.5, 199.49, -1.5, 3.4999]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_up("x")).collect()]
    assert got == [0, 0, 1, 2, 3, 199, -1, 3]


def test_bucket_range_drops_outside_and_keeps_edges(spark):
    xs = [-0.51, -0.5, 0.49999999999999994, 0.5, 2.5, 199.49, 199.5, 1e300]
    df = spark.createDataFrame([(x,) for x in xs], "trip_distance double")
    got = sorted(r["bucket"] for r in with_bucket(df).collect())
    assert got == [0, 0, 1, 3, 199]


def test_number_parsing_accepts_plain_decimals_only(spark):
    texts = [".5", " 4.2e2 ", "1.", "-3", "NaN", "inf", "Infinity", "1.5d", "0x1p3", "1.2.3",
             "", "ERR", "1e400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(finite_double("t")).collect()]
    assert got == [0.5, 420.0, 1.0, -3.0, None, None, None, None, None, None, None, None, None]
    ints = spark.createDataFrame([(t,) for t in ["12", " 7 ", "2147483648", "1.0", "x"]], "t string")
    assert [r[0] for r in ints.select(int32(F.trim("t"))).collect()] == [12, 7, None, None, None]


def test_trip_lines_kinds_and_reasons(spark):
    rows = [
        HEADER,
        "",
        "1,2015-01-01 00:00:00,2015-01-01 00:10:00,1,2.0,0,0,1,N,0,0,1,6,0,0.5,0,0,0.3,7.5,",
        "1,a,b,1,.5,0,0,1,N,0,0,1,6,0,0.5,0,0,0.3,ERR\r",
        "2,2015-01-01 00:00:00,2015-01-01 00:10:00,1,NaN,0,0,1,N,0,0,1,6,0,0.5,0,0,0.3,7",
        "2,2015-01-01",
        "1,2015-01-01 00:00:00,2015-01-01 00:10:00,1,3.25,-73.9,40.7,1,N,-73.9,40.75",
        HEADER + "\r",
        "   ",
    ]
    got = by_line(classify_trips(lines_df(spark, rows)), "kind", "reason", "trip_distance",
                  "total_amount")
    assert got[1][0] == "header" and got[8][0] == "header"
    assert got[2][0] == "blank" and got[9][0] == "blank"
    # A trailing empty field is dropped, so the total is the field before it.
    assert got[3] == ("accepted", None, 2.0, 7.5)
    assert got[4][:2] == ("rejected", "bad_total")
    assert got[5][:2] == ("rejected", "bad_distance")
    assert got[6][:2] == ("rejected", "too_few_fields")
    # A line cut short reads its last field as the total.
    assert got[7] == ("accepted", None, 3.25, 40.75)


def test_trip_pickup_month_and_bad_pickup(spark):
    rows = ["1,2014-12-31 23:59:59,x,1,2.0,0,0,1,N,0,0,1,6,0,0.5,0,0,0.3,7.5",
            "1,2015-13-01 00:00:00,x,1,2.0,0,0,1,N,0,0,1,6,0,0.5,0,0,0.3,7.5"]
    got = by_line(classify_trips(lines_df(spark, rows), with_pickup=True), "kind", "reason",
                  "pickup_month")
    assert got[1] == ("accepted", None, "2014-12")
    assert got[2] == ("rejected", "bad_pickup", None)


def test_readings(spark):
    rows = ["1,2.5", " 3,.5,src=unit-1", "7,", "1,x", "12;4", "9,1.2.3", "abc,1.0", "",
            "2,4.213e2", "3,n/a", "4,-1.5"]
    got = by_line(classify_readings(lines_df(spark, rows)), "kind", "key", "value")
    assert got[1] == ("accepted", 1, 2.5)
    assert got[2] == ("accepted", 3, 0.5)
    assert [got[i][0] for i in (3, 4, 5, 6, 7, 10)] == ["rejected"] * 6
    assert got[8][0] == "blank"
    assert got[9] == ("accepted", 2, 421.3)
    assert got[11] == ("accepted", 4, -1.5)


def test_employees_and_departments(spark):
    emps = ["Ana Ruiz ,1,12 Elm St, Apt 4", "Bo,2,9 Oak Rd", "Cy, 3 ,1 Pine Ave", "Di,,4 Ash Ct",
            "Ed", "Fa,n/a,3 Way", "", "Gus,4"]
    got = by_line(classify_employees(lines_df(spark, emps)), "kind", "name", "dno", "address")
    assert got[1] == ("accepted", "Ana Ruiz ", 1, "12 Elm St")
    assert got[3] == ("accepted", "Cy", 3, "1 Pine Ave")
    assert [got[i][0] for i in (4, 5, 6, 8)] == ["rejected"] * 4
    assert got[7][0] == "blank"
    depts = [" Sales , 12 ", "Ops,x", "Lab"]
    got = by_line(classify_departments(lines_df(spark, depts)), "kind", "name", "dno")
    assert got[1] == ("accepted", " Sales ", 12)
    assert got[2][0] == "rejected" and got[3][0] == "rejected"


def test_matrix_cells_reasons(spark):
    rows = ["0,0,9", "1,2,.5,", "-1,0,1", "3,4", "5,x,1", "", "2,2,1e400"]
    df = lines_df(spark, rows, path="m/part-0.txt")
    got = by_line(classify_cells(df), "matrix", "kind", "reason", "v")
    assert got[1] == ("M", "accepted", None, 9.0)
    assert got[2] == ("M", "accepted", None, 0.5)
    assert got[3][1:3] == ("rejected", "negative_index")
    assert got[4][1:3] == ("rejected", "too_few_fields")
    assert got[5][1:3] == ("rejected", "bad_number")
    assert got[6][1:3] == ("blank", None)
    assert got[7][1:3] == ("rejected", "bad_number")
    other = lines_df(spark, ["0,0,1"], path="x/part-0.txt")
    assert classify_cells(other).count() == 0


def test_adjacency_tokens(spark):
    rows = ["4,,6,", "5", ",,", "7, 8 ,x339", "", "9,9,9"]
    got = by_line(classify_adjacency(lines_df(spark, rows)), "kind", "id", "links")
    assert got[1] == ("accepted", 4, [6])
    assert got[2] == ("accepted", 5, [])
    assert got[3][0] == "empty"
    assert got[4][0] == "rejected"
    assert got[5][0] == "blank"
    assert got[6] == ("accepted", 9, [9, 9])


def test_on_error_policy(spark):
    import pytest
    from quern.sources.policy import RejectedLines, accepted_rows
    # Made-up readings with one unreadable line.
    classified = classify_readings(lines_df(spark, ["1,2.0", "1,x", ""]))
    assert accepted_rows(classified).count() == 1
    assert accepted_rows(classified, "drop").count() == 1
    with pytest.raises(RejectedLines, match="f.txt:2"):
        accepted_rows(classified, "fail")
    clean = classify_readings(lines_df(spark, ["1,2.0", ""]))
    assert accepted_rows(clean, "fail").count() == 1


def test_paths_below_a_relative_root(spark, tmp_path):
    from quern.sources import read_text_lines
    folder = tmp_path / "team" / "m"
    folder.mkdir(parents=True)
    (folder / "part.txt").write_text("1,2\n")
    assert read_text_lines(spark, os.path.relpath(folder)).first()["path"] == "part.txt"
