"""Column expressions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crashlake.functions import (
    argmax,
    clock_text,
    coordinate_key,
    day_of_week,
    duration_seconds,
    flag_to_int,
    id_number_divisible,
    is_datetime_text,
    second_of_day,
    strip_zip_suffix,
    text_flag,
    to_int,
)
from crashlake.operators.cleaning import highway_flag


def test_strip_zip_suffix(spark):
    df = spark.createDataFrame([("43068-3402",), ("02134",), (None,), ("-12",)], "z string")
    assert [r[0] for r in df.select(strip_zip_suffix("z")).collect()] == ["43068", "02134", None, ""]


def test_highway_keywords_are_plain_substrings(spark):
    streets = ["I-70 E", "Houston St", "Hoffman Ave", "Wilkes-Barre Blvd", "Main St", "Santa Ana Freeway",
               "Augusta Rd", "i-85 s", "LAKE PKWY", None]
    df = spark.createDataFrame([(s,) for s in streets], "street string")
    got = [r[0] for r in df.select(highway_flag("street")).collect()]
    assert got == ["Y", "Y", "Y", "Y", "N", "N", "Y", "Y", "Y", "N"]


def test_coordinate_key_prints_shortest_decimal(spark):
    df = spark.createDataFrame([(39.865147, -84.0), (33.781266, -84.402915), (0.0005, 12345678.5), (None, 1.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(coordinate_key("a", "b")).collect()]
    assert got == ["39.865147:-84.0", "33.781266:-84.402915", "0.0005:12345678.5", None]


def test_time_text_validation(spark):
    texts = ["2019-02-14 08:00:00", "2019-02-14 08:00:00.000", "2019-02-31 08:00:00", "02/14/2019 08:00",
             "2019-02-14 24:00:00", "2019-02-14T08:00:00", " 2019-02-14 08:00:00", "2019-02-14 08:00:00\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_datetime_text("t")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_time_parts_are_zoneless(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 1, 1, 5, 46), dt.datetime(2024, 1, 7, 23, 59, 59)),
             (dt.datetime(2019, 3, 10, 1, 30), dt.datetime(2019, 3, 10, 3, 30)),
             (dt.datetime(2019, 3, 10, 3, 30), dt.datetime(2019, 3, 10, 3, 29))],
            "s timestamp_ntz, e timestamp_ntz",
        )
        rows = df.select(second_of_day("s"), day_of_week("s"), second_of_day("e"), day_of_week("e"),
                         duration_seconds("s", "e"), clock_text("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(rows[0])[:4] == (20760, 0, 86399, 6)
    assert rows[1][4] == 7200.0
    assert rows[2][4] == -60.0
    assert rows[0][5] == "05:46:00"


def test_flags_and_casts(spark):
    df = spark.createDataFrame([("True", "Night", True, "2.0", 2.7), ("False", "Day", False, "x", -2.7),
                                ("TRUE", "night", None, None, None)],
                               "t string, c string, b boolean, s string, d double")
    rows = df.select(flag_to_int("t", False), text_flag("c", "Night", "Day"), flag_to_int("b", True),
                     to_int("s"), to_int("d")).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, 2, 2), (0, 0, 0, None, -2), (None, None, None, None, None)]


def test_argmax_takes_first_largest(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.1, 0.1],), ([0.0, 0.2, 0.9, 0.9],), ([0.1, 0.0, 0.0, 0.3],)],
                               "p array<double>")
    assert [r[0] for r in df.select(argmax("p")).collect()] == [0, 2, 3]


def test_id_divisibility_uses_the_whole_number(spark):
    ids = ["A-4", "A-7", "A-100", "A-1000000000000000000000002", "A-13", "B-4", None]
    df = spark.createDataFrame([(i,) for i in ids], "i string")
    assert [r[0] for r in df.select(id_number_divisible("i", 4)).collect()] == [True, False, True, False, False, None, None]
    assert [r[0] for r in df.select(id_number_divisible(F.col("i"), 3)).collect()][:5] == [False, False, False, True, False]
