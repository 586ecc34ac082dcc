"""Column profiling: missing values, distinct values and types of every column.

All per-column measures come from a single ``agg`` over the table (one pass, partial
aggregation), and are then turned into one row per column with ``unpivot``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.operators.aggregates import number_rows


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, column_position (1-based), nulls (null or NaN) and row_count."""
    names = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_missing(df, n)).alias(f"n{i}") for i, n in enumerate(names)],
    )
    stacked = wide.select(
        "__rows",
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.lit(i + 1).alias("column_position"), F.col(f"n{i}").alias("nulls"))
            for i, n in enumerate(names)
        ])).alias("c"),
    )
    return stacked.select("c.column_name", F.col("c.column_position").cast("int").alias("column_position"),
                          F.col("c.nulls").cast("long").alias("nulls"), F.col("__rows").alias("row_count"))


def distinct_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """column_name and the exact number of distinct non-null values.

    Columns of one type are unpivoted into narrow (column, value) pairs, deduplicated map-side
    and then across one shuffle, and counted per column; one such pass runs per column type.
    Columns with no values at all count 0.
    """
    by_type: dict[str, list[str]] = {}
    for n in names:
        by_type.setdefault(df.schema[n].dataType.simpleString(), []).append(n)
    parts = None
    for cols in by_type.values():
        long = df.select(*[F.col(f"`{c}`") for c in cols]).unpivot([], cols, "column_name", "v")
        counts = long.filter(F.col("v").isNotNull()).distinct().groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct_values")
        )
        parts = counts if parts is None else parts.unionByName(counts)
    all_names = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return all_names.join(parts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")
    )


def column_types(df: DataFrame) -> DataFrame:
    """column_name and the engine's type name ('string', 'double', 'boolean', 'timestamp')."""
    # Zoned and zoneless timestamps are both reported as 'timestamp'.
    rows = [(f.name, f.dataType.simpleString().replace("timestamp_ntz", "timestamp")) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


def profile(df: DataFrame) -> DataFrame:
    """Type, missing values, share missing and distinct values of every column."""
    nulls = null_counts(df)
    distinct = distinct_counts(df, df.columns)
    return (
        column_types(df).join(nulls, "column_name").join(distinct, "column_name")
        .select(
            "column_name", "data_type", "nulls",
            F.coalesce(F.try_divide("nulls", "row_count"), F.lit(0.0)).alias("null_fraction"), "distinct_values",
        )
    )


def sparse_columns(df: DataFrame, max_null_fraction: float) -> DataFrame:
    """column_name, null_fraction and keep = null_fraction <= max_null_fraction."""
    n = null_counts(df)
    frac = F.when(F.col("row_count") == 0, F.lit(0.0)).otherwise(F.col("nulls") / F.col("row_count"))
    return n.select("column_name", frac.alias("null_fraction")).withColumn(
        "keep", F.col("null_fraction") <= F.lit(max_null_fraction)
    )


def value_counts(df: DataFrame, column: str, value_name: str = "unique_values", count_name: str = "counts") -> DataFrame:
    """Rows per non-null value, with a 0-based rank by count descending then value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias(value_name)).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    ranked = number_rows(counts, [F.col(count_name).desc(), F.col(value_name).asc()])
    return ranked.select((F.col("rank_no") - 1).cast("int").alias("rank_no"), value_name, count_name)
