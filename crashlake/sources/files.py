"""File sinks: Parquet tables, pipe-delimited exports and single-file CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a table; by default refuses to replace anything already at ``path``."""
    df.write.mode(mode).parquet(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = "|", key: str | None = None) -> str:
    """Write text files with a header row, ``key`` as the first column.

    Timestamps are written as 'YYYY-MM-DD HH:MM:SS', spaces are kept, and quoting applies only
    to fields containing the separator or a quote, with a doubled quote inside.
    """
    cols = df.columns if key is None else [key, *[c for c in df.columns if c != key]]
    (
        df.select(*cols).write.mode("errorifexists")
        .option("header", True).option("sep", sep)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
    return path


def write_ordered_csv(df: DataFrame, path: str, order_by: list) -> str:
    """Write a small aggregate as one CSV file with a header, rows in the given order.

    Meant for bounded report tables (one row per label, per class), which one task can sort.
    """
    (
        df.coalesce(1).sortWithinPartitions(*order_by).write.mode("errorifexists")
        .option("header", True).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    return path


def read_delimited(spark: SparkSession, path: str, schema, sep: str = "|") -> DataFrame:
    """Read files written by ``write_delimited`` back with an explicit schema."""
    return (
        spark.read.schema(schema).option("header", True).option("sep", sep)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("nullValue", None)
        .csv(path)
    )


def read_lookup_csv(spark: SparkSession, path: str, label: str = "unique_values", value: str = "category") -> DataFrame:
    """A hand-made label lookup saved as CSV with a header, with or without a leading index
    column (whose header may be blank): returns ``weather_condition`` and an integer ``category``."""
    df = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    return df.select(F.col(f"`{label}`").alias("weather_condition"), F.col(f"`{value}`").cast("int").alias("category"))


def write_report(spark: SparkSession, path: str, values: dict) -> str:
    """Write a small JSON report (counts of a run) next to the tables it describes."""
    import json

    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True)
    out.write(bytearray(json.dumps(values, sort_keys=True).encode("utf-8")))
    out.close()
    return path
