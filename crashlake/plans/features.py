"""Feature jobs: weather categories, time and flag features, the model table, indicators,
the shared split, standardization and oversampling of the training rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.functions import id_number_divisible
from crashlake.operators.encoding import IndicatorEncoder
from crashlake.operators.features import any_null, attach_weather_category, flag_features, model_table, time_features
from crashlake.operators.scaling import PopulationStandardScaler
from crashlake.operators.split import oversample, in_test_side
from crashlake.plans.base import FACT_CTES, facts, joined_facts, weather_lookup, with_ctes
from crashlake.schema import CATEGORICAL_FEATURES, MODEL_SEED, NUMERIC_FEATURES
from crashlake.sources.files import write_parquet, write_report


def attach_weather_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with the hand-made weather category of its exact label (null if absent).

    The number of facts left without a category is counted while the result is written and
    saved as ``report.json`` beside it.
    """
    out = attach_weather_category(joined_facts(spark, data_dir), weather_lookup(spark, data_dir)).select(
        "accident_id", "weather_condition", "weather_category"
    )
    obs = Observation("weather_categories")
    observed = out.observe(obs, F.count(F.when(F.col("weather_category").isNull(), 1)).alias("uncategorized"))
    folder = run_folder(spark, "weather_categories")
    path = write_parquet(observed, f"{folder}/categorized")
    write_report(spark, f"{folder}/report.json", {"uncategorized": int(obs.get["uncategorized"])})
    return spark.read.parquet(path)


def derive_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of day, dates, clock texts, weekdays and duration of every fact."""
    f = facts(spark, data_dir)
    t = time_features(f)
    return f.select("accident_id", *[e.alias(n) for n, e in t.items()])


def encode_binary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven road flags, twilight and highway of every joined fact as 0/1 integers."""
    j = joined_facts(spark, data_dir)
    return j.select("accident_id", *[e.alias(n) for n, e in flag_features(j).items()])


def severity_features(spark: SparkSession, data_dir: str, stored: tuple[str, str] | None = None) -> DataFrame:
    """The model table, lazily: target, 21 numeric features and 4 categoricals per fact."""
    return model_table(joined_facts(spark, data_dir, stored), weather_lookup(spark, data_dir))


def build_severity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table, written once for all model jobs; rows with a null feature are
    kept, and their number is saved as ``report.json`` beside the table."""
    obs = Observation("model_table")
    table = severity_features(spark, data_dir).observe(
        obs, F.count(F.when(any_null(NUMERIC_FEATURES), 1)).alias("rows_with_null_feature")
    )
    folder = run_folder(spark, "features")
    path = write_parquet(table, f"{folder}/model_table")
    write_report(spark, f"{folder}/report.json", {"rows_with_null_feature": int(obs.get["rows_with_null_feature"])})
    return spark.read.parquet(path)


def encode_categorical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side, wind direction, timezone and start weekday as one 0/1 column per level seen."""
    table = severity_features(spark, data_dir).select("accident_id", *CATEGORICAL_FEATURES)
    return IndicatorEncoder(inputCols=CATEGORICAL_FEATURES).fit(table).transform(table)


def weekend_commute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend flag, commute-hour flag and a cyclic encoding of the start time of day.

    Commute hours are 08:00-09:59 and 16:00-17:59 on weekdays. The cyclic pair places
    23:59 next to 00:00, which seconds since midnight cannot.
    """
    f = facts(spark, data_dir)
    t = time_features(f)
    weekday = t["start_day_of_week"]
    hour = F.hour("start_time")
    angle = F.lit(2 * math.pi) * t["time_in_second"] / F.lit(86400.0)
    return f.select(
        "accident_id",
        (weekday >= 5).cast("int").alias("is_weekend"),
        ((weekday < 5) & hour.isin(8, 9, 16, 17)).cast("int").alias("is_commute"),
        F.sin(angle).alias("time_sin"),
        F.cos(angle).alias("time_cos"),
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared, repeatable 75/25 split of the model table, by a seeded hash of the ID."""
    return facts(spark, data_dir).select(
        "accident_id", in_test_side("accident_id", 0.25, MODEL_SEED).alias("is_test")
    )


def standardize_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 numeric features scaled by train-row moments; test rows are IDs divisible by 4.

    The fitted moments are saved next to the output for scoring new data.
    """
    table = severity_features(spark, data_dir).withColumn(
        "is_test", F.coalesce(id_number_divisible("accident_id", 4), F.lit(False))
    )
    scaler = PopulationStandardScaler(inputCols=NUMERIC_FEATURES).fit(table.filter(~F.col("is_test")))
    scaler.write().save(f"{run_folder(spark, 'scaler')}/model")
    return scaler.transform(table.select("accident_id", "is_test", *NUMERIC_FEATURES))


def _training_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID and severity of the training rows, written once because oversampling reads them several times."""
    train = facts(spark, data_dir).filter(~id_number_divisible("accident_id", 4)).select("accident_id", "severity")
    return spark.read.parquet(write_parquet(train, f"{run_folder(spark, 'training_severities')}/rows"))


def oversample_severity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows (IDs not divisible by 4) with every severity grown to the largest class."""
    train = _training_severities(spark, data_dir)
    return oversample(train, "severity", "accident_id", seed=MODEL_SEED)


def severity_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per severity among training rows, before and after oversampling."""
    train = _training_severities(spark, data_dir)
    over = oversample(train, "severity", "accident_id", seed=MODEL_SEED)
    before = train.groupBy("severity").agg(F.count(F.lit(1)).alias("row_count")).withColumn("stage", F.lit("train"))
    after = over.groupBy("severity").agg(F.count(F.lit(1)).alias("row_count")).withColumn("stage", F.lit("oversampled"))
    return before.unionByName(after).select("stage", "severity", "row_count")


# ------------------------------------------------------------------------------ cross-check SQL

_DURATION = "CAST(epoch_us(end_time) - epoch_us(start_time) AS DOUBLE) / 1e6"

ATTACH_WEATHER_CATEGORIES_SQL = with_ctes(
    FACT_CTES,
    """
SELECT j.accident_id, j.weather_condition, CAST(w.category AS INTEGER) AS weather_category
FROM joined j LEFT JOIN weather_categories w ON j.weather_condition = w.weather_condition""",
)

DERIVE_TIME_FEATURES_SQL = with_ctes(
    FACT_CTES,
    f"""
SELECT accident_id,
  CAST(hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS INTEGER) AS time_in_second,
  CAST(start_time AS DATE) AS start_date, CAST(end_time AS DATE) AS end_date,
  strftime(start_time, '%H:%M:%S') AS start_clock, strftime(end_time, '%H:%M:%S') AS end_clock,
  CAST(isodow(start_time) - 1 AS INTEGER) AS start_day_of_week,
  CAST(isodow(end_time) - 1 AS INTEGER) AS end_day_of_week,
  {_DURATION} AS duration_seconds
FROM facts""",
)

_FLAGS_SQL = """
  CAST(amenity AS INTEGER) AS amenity, CAST(crossing AS INTEGER) AS crossing,
  CAST(junction AS INTEGER) AS junction, CAST(railway AS INTEGER) AS railway,
  CAST(station AS INTEGER) AS station, CAST(stop AS INTEGER) AS stop,
  CAST(traffic_signal AS INTEGER) AS traffic_signal,
  CASE civil_twilight WHEN 'Night' THEN 1 WHEN 'Day' THEN 0 END AS civil_twilight,
  CASE highway WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS highway"""

ENCODE_BINARY_FLAGS_SQL = with_ctes(FACT_CTES, f"SELECT accident_id, {_FLAGS_SQL} FROM joined")

MODEL_TABLE_CTES = FACT_CTES + f""",
model_table AS (
  SELECT j.accident_id, j.severity, j.start_lat, j.start_lng, j.distance, j.temperature,
    j.humidity, j.pressure, j.visibility, j.wind_speed, j.precipitation, {_FLAGS_SQL.replace('CAST(', 'CAST(j.').replace('CASE ', 'CASE j.')},
    CAST(hour(j.start_time) * 3600 + minute(j.start_time) * 60 + second(j.start_time) AS INTEGER) AS time_in_second,
    CAST(epoch_us(j.end_time) - epoch_us(j.start_time) AS DOUBLE) / 1e6 AS duration_seconds,
    CAST(w.category AS INTEGER) AS weather_category,
    j.side, j.wind_direction, j.timezone, CAST(isodow(j.start_time) - 1 AS INTEGER) AS start_day_of_week
  FROM joined j LEFT JOIN weather_categories w ON j.weather_condition = w.weather_condition
)"""

BUILD_SEVERITY_FEATURES_SQL = with_ctes(MODEL_TABLE_CTES, "SELECT * FROM model_table")

SPLIT_TRAIN_TEST_SQL = with_ctes(
    MODEL_TABLE_CTES,
    f"""
SELECT accident_id,
  CAST(('0x' || substr(md5('{MODEL_SEED}:split:' || accident_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 < 0.25 AS is_test
FROM model_table""",
)

_STAND_IN_TEST = "CAST(substr(accident_id, 3) AS HUGEINT) % 4 = 0"

STANDARDIZE_FEATURE_COLUMNS_SQL = with_ctes(
    MODEL_TABLE_CTES + ",\nmoments AS (SELECT "
    + ", ".join(
        f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
        for c in NUMERIC_FEATURES
    )
    + f" FROM model_table WHERE NOT ({_STAND_IN_TEST}))",
    "SELECT accident_id, " + _STAND_IN_TEST + " AS is_test, "
    + ", ".join(f"(CAST({c} AS DOUBLE) - m_{c}) / s_{c} AS {c}" for c in NUMERIC_FEATURES)
    + " FROM model_table, moments",
)

SEVERITY_CLASS_COUNTS_SQL = with_ctes(
    MODEL_TABLE_CTES + f""",
train AS (SELECT severity, count(*) AS n FROM model_table WHERE NOT ({_STAND_IN_TEST}) GROUP BY severity)""",
    """
SELECT 'train' AS stage, severity, n AS row_count FROM train
UNION ALL SELECT 'oversampled', severity, (SELECT max(n) FROM train) FROM train""",
)

WEEKEND_COMMUTE_FEATURES_SQL = with_ctes(
    FACT_CTES,
    """
SELECT accident_id,
  CAST(isodow(start_time) >= 6 AS INTEGER) AS is_weekend,
  CAST(isodow(start_time) <= 5 AND hour(start_time) IN (8, 9, 16, 17) AS INTEGER) AS is_commute,
  sin(2 * pi() * (hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time)) / 86400.0) AS time_sin,
  cos(2 * pi() * (hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time)) / 86400.0) AS time_cos
FROM facts""",
)
