"""Shape of the physical plans: what must hold for the jobs to scale."""

from __future__ import annotations

import os

from crashlake.plans import analysis, base, evaluation, features


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_steps_limit_groups_before_the_shuffle(spark, sf_small):
    c = base.cleaned(spark, sf_small)
    text = plan_text(c.locations)
    # versioning, duplicate rule and location winner: each cut to one row per key map-side
    assert text.count("WindowGroupLimit") >= 6
    assert "Partial" in text and "Final" in text


def test_core_jobs_run_without_python_evaluation(spark, sf_small):
    jobs = [
        analysis.severity_by_highway_weather, analysis.accident_hotspot_cells, analysis.top_streets_by_state,
        features.derive_time_features, evaluation.severity_classification_report,
    ]
    for job in jobs:
        text = plan_text(job(spark, sf_small))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = analysis.duration_stats_by_severity(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ("description", "airport_code", "wind_chill_f", "sunrise_sunset", "source"):
        assert unused not in schema


def test_lookup_is_broadcast_by_its_size(spark, sf_small):
    assert "BroadcastHashJoin" in plan_text(analysis.severity_by_highway_weather(spark, sf_small))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert "SortMergeJoin" in plan_text(analysis.severity_by_highway_weather(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_joined_jobs_write_no_unused_raw_column(spark, sf_small):
    from crashlake.plans.base import written_kept

    assert not {"description", "tmc", "number", "airport_code", "source"} & set(written_kept(spark, sf_small).columns)


def test_hot_place_still_yields_one_location(spark, sf_small, tmp_path):
    # a third of all reports moved onto one place
    from pyspark.sql import functions as F

    raw = spark.read.parquet(os.path.join(sf_small, "accident_reports.parquet"))
    hot = raw.withColumn("start_lat", F.when(F.xxhash64("report_id") % 3 == 0, F.lit(33.781266)).otherwise(F.col("start_lat"))) \
             .withColumn("start_lng", F.when(F.xxhash64("report_id") % 3 == 0, F.lit(-84.402915)).otherwise(F.col("start_lng")))
    from crashlake.operators.cleaning import clean_reports

    c = clean_reports(hot)
    locs = c.locations
    assert locs.count() == locs.select("coordinates").distinct().count()
    assert c.facts.select("coordinates").distinct().count() == locs.count()
    assert locs.filter(F.col("coordinates") == "33.781266:-84.402915").count() == 1
