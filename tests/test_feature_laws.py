"""Laws of the split, the scaler and the oversampler, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from crashlake.operators.split import oversample, in_test_side


def test_split_is_stable_and_near_target(spark):
    ids = spark.range(20000).select(F.concat(F.lit("A-"), F.col("id").cast("string")).alias("k"))
    a = ids.select("k", in_test_side("k").alias("t"))
    b = ids.repartition(7).select("k", in_test_side("k").alias("t"))
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert abs(share - 0.25) <= 0.01
    sub = ids.filter(F.col("k").endswith("7")).select("k", in_test_side("k").alias("t"))
    assert sub.exceptAll(a).count() == 0


def test_oversample_grows_every_class_to_the_largest(spark):
    rows = [(f"id{i:03d}", c) for i, c in enumerate([1] * 1 + [2] * 12 + [3] * 6 + [4] * 2)]
    df = spark.createDataFrame(rows, "accident_id string, severity int")
    out = oversample(df, "severity", "accident_id", seed=78, buckets=4)
    sizes = {r[0]: r[1] for r in out.groupBy("severity").count().collect()}
    assert sizes == {1: 12, 2: 12, 3: 12, 4: 12}
    assert out.filter("copy = 0").select("accident_id", "severity").exceptAll(df).count() == 0
    assert out.filter("copy = 0").count() == len(rows)
    extra = out.filter("copy > 0").join(df.withColumnRenamed("severity", "orig"), "accident_id")
    assert extra.filter("orig <> severity").count() == 0
    # the same draw under another partitioning
    again = oversample(df.repartition(5), "severity", "accident_id", seed=78, buckets=4)
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0
    # copies of one original are numbered 1..k without gaps
    gaps = out.filter("copy > 0").groupBy("accident_id").agg(F.max("copy").alias("m"), F.count("*").alias("n"))
    assert gaps.filter("m <> n").count() == 0


def test_oversampling_weights_count_the_copies(spark):
    rows = [(f"A-{i}", 2 if i < 60 else 3 if i < 90 else 4 if i < 95 else None, i) for i in range(97)]
    df = spark.createDataFrame(rows, "accident_id string, severity int, x int")
    grown = oversample(df, "severity", "accident_id", seed=78, buckets=4).groupBy(*df.columns).agg(F.count("*").cast("int").alias("times"))
    weighted = oversample(df, "severity", "accident_id", seed=78, buckets=4, weight="times")
    assert weighted.count() == 97 and sorted(map(str, weighted.collect())) == sorted(map(str, grown.collect()))
