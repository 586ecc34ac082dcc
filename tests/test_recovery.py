"""Reports of one accident by several feeds, and borrowed weather readings, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from crashlake.operators import nearby
from crashlake.operators.nearby import EARTH_METRES, angle_apart
from crashlake.operators.readings import fill_readings, near_lacking
from crashlake.plans.recovery import match_reports

BEGIN = dt.datetime(2019, 3, 1)
PLACES = "report_id string, source string, start timestamp_ntz, start_lat double, start_lng double"
READINGS = "report_id string, airport_code string, start timestamp_ntz, wind double, sky string"


def test_matched_reports_equal_comparing_all(spark, tmp_path):
    draw = np.random.default_rng(4)
    middles = [(34.05, -84.0), (34.05, -84.0), (0.0, 180.0), (89.9995, 10.0), (-45.0, 0.0)]  # busy, across the date line, near a pole
    rows = []
    for i in range(900):
        lat, lng = middles[i % 5]
        off = draw.normal(0, 0.0015, 2).tolist() if i % 5 else (0, 0)
        lat, lng = min(90.0, lat + off[0]), (lng + off[1] * (900 if lat > 80 else 1) + 180) % 360 - 180
        feed = "ab"[int(draw.integers(0, 2))] if i % 3 else "a"
        rows.append((f"A-{i}", feed, BEGIN + dt.timedelta(minutes=int(draw.integers(0, 1500))), lat, lng))
    rows += [("N-1", None, BEGIN, 34.05, -84.0), ("N-2", "a", BEGIN, None, -84.0)]
    low = {x[0]: x[0] for x in rows}

    def top(x):
        while low[x] != x:
            x = low[x]
        return x

    for i, a in enumerate(rows[:900]):
        for b in rows[:i]:
            if a[1] != b[1] and abs(a[2] - b[2]) <= dt.timedelta(minutes=10) and angle_apart(a[3:], b[3:]) * EARTH_METRES <= 250:
                first, second = sorted((top(a[0]), top(b[0])))
                low[second] = first
    want = {x[0]: top(x[0]) for x in rows}
    found = match_reports(spark.createDataFrame(rows, PLACES).repartition(6), str(tmp_path / "all")).collect()
    assert len(set(want.values())) < 800 and {x.report_id: x.accident_id for x in found} == want
    feeds = {x[0]: x[1] for x in rows}
    for x in found:
        members = [i for i, accident in want.items() if accident == x.accident_id]
        assert (x.reports, x.sources) == (len(members), len({feeds[i] for i in members} - {None}))
    assert match_reports(spark.createDataFrame([], PLACES), str(tmp_path / "none")).count() == 0


def test_readings_come_from_the_nearest_time_of_the_station(spark):
    draw = np.random.default_rng(6)
    rows = []
    for i in range(500):
        start = BEGIN + dt.timedelta(minutes=int(draw.integers(0, 4000)))
        wind, sky = (None if draw.random() < 0.6 else float(i)), (None if draw.random() < 0.6 else f"sky {i}")
        rows.append((f"A-{i}", "KATL" if i % 3 else "KLAX", start, wind, sky))
    rows += [("N-1", None, BEGIN, None, "clear"), ("N-2", "KATL", None, None, None), ("N-3", "KATL", None, 1.0, None)]

    def near(row, column):
        if row[column] is not None or row[1] is None or row[2] is None:
            return row[column]
        known = [x for x in rows if x[1] == row[1] and x[2] and x[column] is not None and abs(x[2] - row[2]) <= dt.timedelta(hours=1)]
        return min(known, key=lambda x: (abs(x[2] - row[2]), x[2], x[0]))[column] if known else None

    want = set()
    for row in rows:
        filled = near(row, 3), near(row, 4)
        want.add((*row[:3], *filled, sum(a is None and b is not None for a, b in zip(row[3:], filled))))
    found = fill_readings(spark.createDataFrame(rows, READINGS).repartition(4), ["wind", "sky"]).collect()
    assert len(found) == len(rows) and {tuple(x) for x in found} == want


def test_only_cells_with_several_feeds_are_searched(spark, monkeypatch):
    monkeypatch.setattr(nearby, "_match", lambda batches, *_: (nearby._pairs([(x, x) for x in batch.column(4).to_pylist()]) for batch in batches))
    rows = [("A-1", "a", BEGIN, 34.05, -84.0), ("A-2", "a", BEGIN, 34.05, -84.0), ("A-3", "a", BEGIN, 10.0, 10.0), ("A-4", "b", BEGIN, 10.0, 10.0)]
    assert {x.a for x in nearby.link_feeds(spark.createDataFrame(rows, PLACES)).collect()} == {"A-3", "A-4"}


def test_only_times_near_missing_readings_are_searched(spark):
    hours = [(f"A-{i}", "KATL", BEGIN + dt.timedelta(hours=i), None if i == 5 else 1.0, "clear") for i in range(10)]
    reports = spark.createDataFrame([*hours, ("B-5", "KLAX", hours[5][2], 1.0, "clear")], READINGS)
    assert {x.report_id for x in near_lacking(reports, F.col("wind").isNull(), 60, "airport_code").collect()} == {"A-4", "A-5", "A-6"}
