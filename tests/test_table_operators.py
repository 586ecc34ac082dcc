"""General table operators on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlake.operators import tables as t


def test_drop_checks_names_and_sparse_columns_go(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None), (3, 1.0, "c")], "k int, sparse double, s string")
    with pytest.raises(ValueError):
        t.drop_columns(df, ["nope"])
    assert t.drop_sparse_columns(df, 0.5).columns == ["k", "s"]
    assert t.key_first(df, "s").columns == ["s", "k", "sparse"]
    assert t.lowercase_columns(df.toDF("K", "Sparse", "S")).columns == ["k", "sparse", "s"]


def test_range_filter_and_append_keep_boundaries(spark):
    keys = spark.range(1, 21).withColumnRenamed("id", "k")
    out = t.append_rows(t.filter_range(keys, "k", 0, 10), t.filter_range(keys, "k", 10, 20))
    assert out.count() == 21
    assert out.filter("k = 10").count() == 2


def test_split_fact_dimension_orders_before_projecting(spark):
    df = spark.createDataFrame([("p", 2, "Main St", "A-1"), ("p", 4, "I-70 E", "A-2")],
                               "place string, severity int, street string, id string")
    facts, dims = t.split_fact_dimension(df, "place", ["id", "place"], ["place", "street"],
                                         [F.col("severity").desc(), F.col("id").asc()])
    assert facts.count() == 2
    assert [tuple(r) for r in dims.collect()] == [("p", "I-70 E")]
    flagged = t.flag_where(dims, F.col("street").contains("-"), "highway")
    assert flagged.first()["highway"] == "Y"


def test_profile_of_an_empty_table(spark):
    from crashlake.operators.profile import profile, sparse_columns

    empty = spark.createDataFrame([], "a string, b double")
    rows = {r["column_name"]: r for r in profile(empty).collect()}
    assert rows["a"]["nulls"] == 0 and rows["a"]["null_fraction"] == 0.0 and rows["b"]["distinct_values"] == 0
    assert {r["column_name"] for r in sparse_columns(empty, 0.6).filter("keep").collect()} == {"a", "b"}
