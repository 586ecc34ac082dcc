"""Feature derivation: time columns, 0/1 flags, weather categories and the model table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.functions import (
    clock_text,
    day_of_week,
    duration_seconds,
    flag_to_int,
    second_of_day,
    text_flag,
)
from crashlake.operators.joins import attach_lookup
from crashlake.schema import CATEGORICAL_FEATURES, FLAG_COLUMNS, NUMERIC_FEATURES


def time_features(df: DataFrame) -> dict[str, F.Column]:
    """Time-derived columns of a fact row, as named expressions."""
    return {
        "time_in_second": second_of_day("start_time"),
        "start_date": F.col("start_time").cast("date"),
        "end_date": F.col("end_time").cast("date"),
        "start_clock": clock_text("start_time"),
        "end_clock": clock_text("end_time"),
        "start_day_of_week": day_of_week("start_time"),
        "end_day_of_week": day_of_week("end_time"),
        "duration_seconds": duration_seconds("start_time", "end_time"),
    }


def flag_features(df: DataFrame) -> dict[str, F.Column]:
    """The two-valued fact columns as 0/1 integers (null for unknown text)."""
    out = {}
    for name in FLAG_COLUMNS:
        out[name] = flag_to_int(name, isinstance(df.schema[name].dataType, T.BooleanType))
    out["civil_twilight"] = text_flag("civil_twilight", "Night", "Day")
    out["highway"] = text_flag("highway", "Y", "N")
    return out


def attach_weather_category(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``weather_category`` by exact label match; unmatched labels stay null."""
    return attach_lookup(
        df, lookup.select("weather_condition", F.col("category").cast("int").alias("category")),
        on="weather_condition", value="category", out="weather_category",
    )


def model_table(joined: DataFrame, lookup: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Target, 21 numeric features and 4 categoricals per fact, keyed by accident ID; ``extra`` columns follow."""
    with_weather = attach_weather_category(joined, lookup)
    t = time_features(with_weather)
    flags = flag_features(with_weather)
    numeric = {
        "start_lat": F.col("start_lat"), "start_lng": F.col("start_lng"),
        "distance": F.col("distance"), "temperature": F.col("temperature"),
        "humidity": F.col("humidity"), "pressure": F.col("pressure"),
        "visibility": F.col("visibility"),
        "wind_speed": F.col("wind_speed").cast("double"),
        "precipitation": F.col("precipitation").cast("double"),
        **flags,
        "time_in_second": t["time_in_second"],
        "duration_seconds": t["duration_seconds"],
        "weather_category": F.col("weather_category"),
    }
    categorical = {
        "side": F.col("side"), "wind_direction": F.col("wind_direction"),
        "timezone": F.col("timezone"), "start_day_of_week": t["start_day_of_week"],
    }
    return with_weather.select(
        "accident_id", F.col("severity").cast("int").alias("severity"),
        *[numeric[n].alias(n) for n in NUMERIC_FEATURES],
        *[categorical[n].alias(n) for n in CATEGORICAL_FEATURES], *extra,
    )


def any_null(columns: list[str]) -> F.Column:
    """True when any of the columns is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
