"""Profiling jobs: the checks that decide which raw columns to fill, drop, keep or encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.config import run_folder
from crashlake.operators import profile as pr
from crashlake.operators.cleaning import highway_flag
from crashlake.plans.base import FACT_CTES, HIGHWAY_SQL, joined_facts, with_ctes
from crashlake.schema import RAW_COLUMNS
from crashlake.sources.files import write_ordered_csv
from crashlake.sources.tables import read_reports


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) of every raw column, repeats included."""
    return pr.null_counts(read_reports(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each text and flag column of the joined facts, and its encoding."""
    j = joined_facts(spark, data_dir)
    names = [
        f.name for f in j.schema.fields
        if isinstance(f.dataType, (T.StringType, T.BooleanType)) and f.name not in ("accident_id", "coordinates")
    ]
    return pr.distinct_counts(j, names).withColumn(
        "encoding", F.when(F.col("distinct_values") <= 2, "binary").otherwise("indicator")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing values, share missing and distinct values of every raw column."""
    return pr.profile(read_reports(spark, data_dir))


def select_sparse_columns(spark: SparkSession, data_dir: str, max_null_fraction: float = 0.6) -> DataFrame:
    """Whether each raw column is complete enough to keep, by its share of missing values."""
    return pr.sparse_columns(read_reports(spark, data_dir), max_null_fraction)


def export_weather_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per weather label, most frequent first, also written as one CSV for people
    to assign categories (header ``unique_values,counts``)."""
    counts = pr.value_counts(joined_facts(spark, data_dir), "weather_condition")
    path = f"{run_folder(spark, 'weather_labels')}/weather_condition"
    write_ordered_csv(counts.select("unique_values", "counts"), path, [F.col("counts").desc(), F.col("unique_values").asc()])
    return counts


def flag_highway_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct street text with its highway flag and number of raw reports."""
    raw = read_reports(spark, data_dir).filter(F.col("street").isNotNull())
    return raw.groupBy("street").agg(F.count(F.lit(1)).alias("reports")).select(
        "street", highway_flag("street").alias("highway"), "reports"
    )


# ------------------------------------------------------------------------------ cross-check SQL

def _missing_sql(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.DoubleType):
        return f"count(*) FILTER (WHERE {name} IS NULL OR isnan({name}))"
    return f"count(*) FILTER (WHERE {name} IS NULL)"


_RAW = RAW_COLUMNS + [("reported_at", T.TimestampNTZType())]

COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, {i + 1} AS column_position, {_missing_sql(n, t)} AS nulls, count(*) AS row_count FROM accident_reports"
    for i, (n, t) in enumerate(_RAW)
)

_TYPE_NAMES = {T.StringType: "string", T.DoubleType: "double", T.BooleanType: "boolean", T.TimestampNTZType: "timestamp"}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, '{_TYPE_NAMES[type(t)]}' AS data_type, {_missing_sql(n, t)} AS nulls, "
    f"{_missing_sql(n, t)} / count(*) AS null_fraction, count(DISTINCT {n}) AS distinct_values FROM accident_reports"
    for n, t in _RAW
)

SELECT_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, {_missing_sql(n, t)} / count(*) AS null_fraction, "
    f"{_missing_sql(n, t)} / count(*) <= 0.6 AS keep FROM accident_reports"
    for n, t in _RAW
)

_CARDINALITY_COLUMNS = [
    "side", "wind_direction", "weather_condition", "amenity", "crossing", "junction", "railway",
    "station", "stop", "traffic_signal", "civil_twilight", "highway", "timezone",
]

COLUMN_CARDINALITY_SQL = with_ctes(
    FACT_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
        f"CASE WHEN count(DISTINCT {c}) <= 2 THEN 'binary' ELSE 'indicator' END AS encoding FROM joined"
        for c in _CARDINALITY_COLUMNS
    ),
)

EXPORT_WEATHER_LABEL_COUNTS_SQL = with_ctes(
    FACT_CTES,
    """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, weather_condition) - 1 AS INTEGER) AS rank_no,
       weather_condition AS unique_values, count(*) AS counts
FROM joined WHERE weather_condition IS NOT NULL GROUP BY weather_condition""",
)

FLAG_HIGHWAY_STREETS_SQL = f"""
SELECT street, {HIGHWAY_SQL} AS highway, count(*) AS reports
FROM accident_reports WHERE street IS NOT NULL GROUP BY street"""
