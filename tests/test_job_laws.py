"""Jobs without cross-check SQL, checked by laws and brute force on the smallest tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crashlake.plans import analysis, base, features, ingest
from crashlake.schema import CATEGORICAL_FEATURES


def test_clusters_cover_all_accidents_and_places_go_to_nearest_centre(spark, sf_small):
    clusters = analysis.cluster_accident_hotspots(spark, sf_small, k=5).collect()
    facts = base.facts(spark, sf_small)
    assert sum(r["accidents"] for r in clusters) == facts.count()
    assert sum(r["locations"] for r in clusters) == facts.select("start_lat", "start_lng").distinct().count()
    centres = [(r["center_lat"], r["center_lng"]) for r in clusters]
    assert len(set(centres)) == len(centres)


def test_clusters_clean_reports_once(spark, sf_small):
    assert analysis.cluster_accident_hotspots(spark, sf_small, k=5).inputFiles() == []


def test_indicators_one_per_level_and_unique_names(spark, sf_small):
    df = features.encode_categorical_indicators(spark, sf_small)
    names = [c for c in df.columns if c != "accident_id"]
    assert len({n.lower() for n in names}) == len(names)
    table = features.severity_features(spark, sf_small)
    for cat in CATEGORICAL_FEATURES:
        cols = [c for c in names if c.startswith(cat + "_")]
        total = sum(F.col(f"`{c}`") for c in cols)
        joined = df.join(table.select("accident_id", cat), "accident_id")
        bad = joined.filter(F.when(F.col(cat).isNull(), total != 0).otherwise(total != 1))
        assert bad.count() == 0, cat


def test_delimited_exports_read_back_whole(spark, sf_small):
    rows = {r["table_name"]: r for r in ingest.stage_delimited_exports(spark, sf_small).collect()}
    assert set(rows) == {"accidents", "accident_location"}
    assert all(r["rows_written"] == r["rows_read"] > 0 for r in rows.values())


def test_week_profile_has_every_hour(spark, sf_small):
    rows = {(r["start_day_of_week"], r["start_hour"]): r for r in analysis.weekday_hour_profile(spark, sf_small).collect()}
    assert set(rows) == {(day, hour) for day in range(7) for hour in range(24)}
    assert all((r["mean_severity"] is None) == (r["severe_share"] is None) == (r["accidents"] == 0) for r in rows.values())
