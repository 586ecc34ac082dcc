"""Tables that an operator writes between its stages.

They lie in the shared checkpoint folder, so a stage that is repeated after a lost executor reads
them again instead of computing its whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def store(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table below a run's folder and return it as read from there."""
    path = f"{folder}/{name}"
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def discard(spark: SparkSession, folder: str, *names: str) -> None:
    """Delete tables that this run stored and no longer needs."""
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
