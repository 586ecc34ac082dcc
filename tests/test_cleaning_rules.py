"""Cleaning rules on small report tables built here (made-up reports, odd rows included)."""

from __future__ import annotations

import datetime as dt

from crashlake.operators.cleaning import clean_reports, join_locations
from crashlake.plans.cleaning import quarantine_rows
from crashlake.schema import RAW_SCHEMA, RAW_NAMES
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE = {
    "report_id": "A-1", "source": "feed", "tmc": None, "severity": 2.0, "start_time": "2019-05-01 08:00:00",
    "end_time": "2019-05-01 09:00:00", "start_lat": 39.865147, "start_lng": -84.0, "end_lat": None,
    "end_lng": None, "distance_mi": 0.1, "description": "made up", "number": None, "street": "Main St",
    "side": "R", "city": "Dayton", "county": "Montgomery", "state": "OH", "zipcode": "45402-1234",
    "country": "US", "timezone": "US/Eastern", "airport_code": "KDAY", "temperature_f": 50.0,
    "wind_chill_f": None, "humidity_pct": 60.0, "pressure_in": 30.0, "visibility_mi": 10.0,
    "wind_direction": "Calm", "wind_speed_mph": 3.0, "precipitation_in": None, "weather_condition": "Clear",
    "amenity": False, "bump": False, "crossing": False, "junction": False, "railway": False,
    "roundabout": False, "station": False, "stop": False, "traffic_signal": False,
    "sunrise_sunset": "Day", "civil_twilight": "Day",
}
SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("reported_at", T.TimestampNTZType())])


def reports(spark, rows):
    out = []
    for i, r in enumerate(rows):
        d = {**BASE, "reported_at": dt.datetime(2019, 5, 1, 9) + dt.timedelta(minutes=i), **r}
        out.append(tuple(d[n] for n in [*RAW_NAMES, "reported_at"]))
    return spark.createDataFrame(out, SCHEMA)


def test_duplicates_keep_lowest_id_and_severities_stay_apart(spark):
    df = reports(spark, [
        {"report_id": "A-2"}, {"report_id": "A-10"},                       # same key: A-10 < A-2 in byte order
        {"report_id": "A-3", "severity": 4.0},                              # differs in severity: kept
        {"report_id": "A-4", "city": None},                                 # incomplete: dropped
        {"report_id": "A-5", "start_time": "2019-02-31 08:00:00"},          # impossible date: dropped
        {"report_id": "A-6", "precipitation_in": None, "start_lat": 40.0},  # precipitation filled
    ])
    c = clean_reports(df)
    facts = {r["accident_id"]: r for r in c.facts.collect()}
    assert set(facts) == {"A-10", "A-3", "A-6"}
    assert facts["A-6"]["precipitation"] == 0.0
    assert facts["A-10"]["coordinates"] == "39.865147:-84.0"
    assert facts["A-10"]["start_time"] == dt.datetime(2019, 5, 1, 8)
    most = {r["accident_id"] for r in clean_reports(df, most_severe=True).facts.collect()}
    assert most == {"A-3", "A-6"}


def test_latest_version_wins_before_other_rules(spark):
    df = reports(spark, [
        {"report_id": "A-1", "severity": 2.0},
        {"report_id": "A-1", "severity": 3.0},           # later revision
        {"report_id": "A-9", "street": "x"},
        {"report_id": "A-9", "street": None},            # later revision drops the report
    ])
    facts = clean_reports(df).facts.collect()
    assert [(r["accident_id"], r["severity"]) for r in facts] == [("A-1", 3)]


def test_location_comes_from_most_severe_fact(spark):
    df = reports(spark, [
        {"report_id": "A-1", "severity": 2.0, "street": "Main St", "start_time": "2019-05-01 08:00:00"},
        {"report_id": "A-2", "severity": 4.0, "street": "I-70 E", "start_time": "2019-05-01 10:00:00",
         "zipcode": "43068-3402", "timezone": "US/Central"},
    ])
    c = clean_reports(df)
    locs = c.locations.collect()
    assert len(locs) == 1
    assert (locs[0]["street"], locs[0]["highway"], locs[0]["zipcode"]) == ("I-70 E", "Y", "43068")
    joined = join_locations(c.facts, c.locations).collect()
    assert {(r["accident_id"], r["timezone"], r["highway"]) for r in joined} == {
        ("A-1", "US/Central", "Y"), ("A-2", "US/Central", "Y")}


def test_complete_duplicate_beats_incomplete_one(spark):
    df = reports(spark, [{"report_id": "A-1", "side": None}, {"report_id": "A-2"}])
    assert [r["accident_id"] for r in clean_reports(df).facts.collect()] == ["A-2"]


def test_quarantine_names_failures_in_order(spark):
    df = reports(spark, [
        {"report_id": "A-1", "city": None, "street": None, "end_time": "02/14/2019 08:00"},
        {"report_id": "A-1", "city": None, "street": None, "end_time": "02/14/2019 08:00"},
        {"report_id": "A-2", "precipitation_in": None},
        {"report_id": "A-3", "temperature_f": float("nan")},
    ])
    # exact copies share report_id and arrival time
    df = df.withColumn("reported_at", F.lit(dt.datetime(2019, 5, 2)))
    rows = {r["report_id"]: r for r in quarantine_rows(df).collect()}
    assert set(rows) == {"A-1", "A-3"}
    assert rows["A-1"]["failures"] == ["missing_required", "bad_time"]
    assert rows["A-1"]["missing"] == ["street", "city"]
    assert rows["A-3"]["missing"] == ["temperature_f"]
