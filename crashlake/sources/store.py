"""A file-based table store where each table becomes visible whole or not at all.

Every load writes a complete new version of a table into its own folder, then publishes it
with a new one-line pointer file (written under a temporary name, then renamed, which is
atomic on HDFS and local file systems); readers follow the newest pointer. Readers follow the pointer, so they see either the
previous version or the new one, never a partial write. Rerunning a load, or restarting it
after a stop, publishes the same rows again: no row twice, none missing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def current_version(self, table: str) -> str | None:
        """The version named by the newest pointer file of ``table`` (None before any load)."""
        folder = self._Path(f"{self.root}/{table}")
        fs = self._fs(folder)
        if not fs.exists(folder):
            return None
        names = [st.getPath().getName() for st in fs.listStatus(folder)]
        pointers = sorted(n for n in names if n.startswith("_CURRENT.") and not n.endswith(".tmp"))
        if not pointers:
            return None
        stream = fs.open(self._Path(f"{self.root}/{table}/{pointers[-1]}"))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def load(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new version of ``table`` and publish it atomically.

        The version folder is written completely first; then a new pointer file, named after
        the load time so that it sorts last, is created under a temporary name and renamed
        into place. Nothing is deleted; older versions stay readable by name.
        """
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{table}/{version}")
        tmp = self._Path(f"{self.root}/{table}/_CURRENT.{version}.tmp")
        fs = self._fs(tmp)
        out = fs.create(tmp, False)
        out.write(bytearray(version.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, self._Path(f"{self.root}/{table}/_CURRENT.{version}")):
            raise OSError(f"could not publish {table} version {version}")
        return version

    def read(self, table: str) -> DataFrame:
        version = self.current_version(table)
        if version is None:
            raise FileNotFoundError(f"table {table!r} has no published version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{table}/{version}")


def load_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batchsize: int = 10_000) -> None:
    """Replace a database table's rows with ``df`` so the change is visible all at once.

    Rows go to ``<table>_staging`` with Spark's parallel JDBC writer (one connection per
    partition, batched inserts), then one transaction on the driver's connection swaps them
    into ``table``. A rerun repeats the same swap, so rows are never doubled.
    """
    staging = f"{table}_staging"
    df.write.mode("overwrite").option("batchsize", batchsize).jdbc(url, staging, properties=properties)
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        cols = ", ".join(df.columns)
        stmt.executeUpdate(f"DELETE FROM {table}")
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_jdbc_ranges(spark: SparkSession, url: str, query: str, column: str, lower: int, upper: int,
                     partitions: int, properties: dict[str, str]) -> DataFrame:
    """Read a table or subquery in ``partitions`` parallel ranges of a numeric column."""
    return spark.read.jdbc(url, f"({query}) AS q", column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
