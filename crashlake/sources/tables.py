"""Readers of the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.schema import RAW_NAMES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(table_path(base_dir, name))


def read_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw accident reports with their arrival time, columns in stored order."""
    return read_table(spark, base_dir, "accident_reports").select(*RAW_NAMES, "reported_at")


def read_weather_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hand-made weather label to category lookup."""
    return read_table(spark, base_dir, "weather_categories").select(
        "weather_condition", "category"
    )
