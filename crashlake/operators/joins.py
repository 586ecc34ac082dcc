"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_lookup(df: DataFrame, lookup: DataFrame, on: str, value: str, out: str) -> DataFrame:
    """Left join a lookup on exact equality of ``on``; unmatched rows get a null ``out``.

    Spark broadcasts the lookup while its size in bytes is below the session's threshold.
    """
    small = lookup.select(F.col(on).alias("__key"), F.col(value).alias(out))
    return df.join(small, df[on] == small["__key"], "left").drop("__key")
