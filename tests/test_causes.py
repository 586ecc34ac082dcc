"""Secondary accidents, rules and significance tests against plain versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.operators.cleaning import clean_reports
from crashlake.operators.nearby import link_to_earlier, miles_apart
from crashlake.operators.rules import frequent_conditions
from crashlake.operators.significance import chi_square_tests, variance_tests
from crashlake.plans.ingest import backfill_files
from crashlake.sources.tables import read_reports, read_table


def test_secondary_accidents_match_comparing_all(spark):
    draw = np.random.default_rng(8)
    begin, facts = dt.datetime(2019, 3, 1), []
    middles = [(34.05, -84.0), (34.05, -84.0), (0.0, 180.0), (89.995, 10.0), (-45.0, 0.0)]  # busy, across the date line, near a pole
    for i in range(700):
        lat, lng = middles[i % 5]
        near = draw.normal(0, 0.012, 2).tolist() if i % 5 else (0, 0)
        lat, lng = min(90.0, lat + near[0]), (lng + near[1] * (50 if lat > 80 else 1) + 180) % 360 - 180
        start = begin + dt.timedelta(minutes=int(draw.integers(0, 3000)))
        end = start + dt.timedelta(minutes=int(draw.choice([-5, 0, 30, 45, 400, 3000, 200000])))
        facts.append((f"A-{i}", start, end, lat, lng))
    rows = spark.createDataFrame(facts, "accident_id string, start_time timestamp_ntz, end_time timestamp_ntz, start_lat double, start_lng double")
    want = set()
    for name, start, _, *place in facts:
        earlier = [(a[1], a[0], miles_apart(a[3:], place)) for a in facts if a[1] < start <= a[2]]
        earlier = sorted((x for x in earlier if x[2] <= 1), key=lambda x: (-x[0].timestamp(), x[1]))
        if earlier:
            want.add((name, earlier[0][1], (start - earlier[0][0]).total_seconds()))
    found = link_to_earlier(rows.repartition(6)).collect()
    assert len(want) > 300 and {tuple(x)[:3] for x in found} == want and len(found) == len(want)
    assert link_to_earlier(rows.limit(0)).count() == 0


def test_rules_count_only_frequent_sets(spark):
    rows = [(["a", "b", "c"], True)] * 3 + [(["a", "b"], False)] * 3 + [(["d"], None)] * 4 + [([], True)]
    rows = spark.createDataFrame(rows, "conditions array<string>, severe boolean")
    found = {tuple(x.rule): (x.facts, x.hits) for x in frequent_conditions(rows, "conditions", "severe", least_percent=30).collect()}
    assert found == {("a",): (6, 3), ("b",): (6, 3), ("a", "b"): (6, 3), ("d",): (4, 0)}


def test_significance_of_made_up_features(spark):
    rows = [(1, "x", 1.0, 5.0), (1, "x", 2.0, 5.0), (1, "y", 3.0, None), (2, "y", 5.0, 5.0), (2, "y", 6.0, 5.0), (2, None, 7.0, 5.0)]
    rows = spark.createDataFrame(rows, "severity int, side string, speed double, same double")
    side, same = chi_square_tests(rows, ["side", "same"], "severity").collect()
    # Counts x: 2, 0 and y: 1, 2 give 5 * (2 * 2 - 0 * 1)**2 / (2 * 3 * 3 * 2) = 20 / 9, with one degree of freedom.
    assert (side.facts, side.dof, side.dof_within) == (5, 1, None) and side.statistic == pytest.approx(20 / 9)
    assert side.p_value == pytest.approx(math.erfc(math.sqrt(10 / 9))) and not side.significant
    assert (same.facts, same.statistic, same.p_value) == (5, 0, 1)
    speed, same = variance_tests(rows, ["speed", "same"], "severity").collect()
    # Between groups 24, within 4: F = 24 / (4 / 4). With 1 and 4 degrees of freedom that is the square of Student's t = sqrt(24).
    t = math.sqrt(24)
    assert (speed.dof, speed.dof_within) == (1, 4) and speed.statistic == pytest.approx(24)
    assert speed.p_value == pytest.approx(1 - t * (t * t + 6) / (t * t + 4) ** 1.5) and speed.significant
    assert (same.statistic, same.p_value) == (0, 1)


def test_backfill_again_adds_nothing(spark, data_root, tmp_path):
    lines = read_table(spark, os.path.join(data_root, "odd"), "archive_lines")
    facts, places = f"{tmp_path}/facts", f"{tmp_path}/places"
    none = clean_reports(read_reports(spark, os.path.join(data_root, "odd")).limit(0))
    none.facts.write.parquet(facts)
    none.locations.write.parquet(places)
    first = backfill_files(spark, lines, facts, places, f"{tmp_path}/first").count()
    stored = spark.read.parquet(facts), spark.read.parquet(places)
    assert first > 0 and stored[0].count() == first
    assert stored[0].join(stored[1], "coordinates").count() == first
    # After a stop in which the last step was lost, a rerun adds what is missing; the next one adds nothing.
    half = stored[0].where(F.hash("accident_id") % 2 == 0)
    half.write.parquet(f"{tmp_path}/half")
    missing = first - half.count()
    assert backfill_files(spark, lines, f"{tmp_path}/half", places, f"{tmp_path}/second").count() == missing > 0
    assert backfill_files(spark, lines, f"{tmp_path}/half", places, f"{tmp_path}/third").count() == 0
    assert spark.read.parquet(places).count() == spark.read.parquet(places).select("coordinates").distinct().count()
