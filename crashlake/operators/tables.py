"""General table operators used around cleaning: column selection and naming, range filters,
conditional flags, appends and ordered output. They work on any schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.cleaning import keep_first
from crashlake.operators.profile import sparse_columns


def _check(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    _check(df, cols)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns; unlike ``DataFrame.drop`` an unknown name is an error."""
    _check(df, cols)
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    _check(df, list(mapping))
    return df.withColumnsRenamed(mapping)


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def key_first(df: DataFrame, key: str) -> DataFrame:
    """Move ``key`` to the first position (uniqueness is not checked)."""
    _check(df, [key])
    return df.select(key, *[c for c in df.columns if c != key])


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``, both ends inclusive."""
    return df.filter(F.col(col).between(lo, hi))


def flag_where(df: DataFrame, predicate: Column, out: str, yes: str = "Y", no: str = "N") -> DataFrame:
    """``out`` is ``yes`` where the predicate holds and ``no`` elsewhere (also where it is null)."""
    return df.withColumn(out, F.when(predicate, F.lit(yes)).otherwise(F.lit(no)))


def drop_sparse_columns(df: DataFrame, max_null_fraction: float) -> DataFrame:
    """Remove columns whose share of missing values exceeds ``max_null_fraction``.

    One aggregate over the table decides; only the per-column verdicts reach the driver.
    """
    keep = {r["column_name"] for r in sparse_columns(df, max_null_fraction).filter("keep").collect()}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in keep])


def append_rows(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sort_rows(df: DataFrame, by: str, descending: bool = True, tie_break: Sequence[str] = ()) -> DataFrame:
    """Total order by ``by`` then the tie-break columns, so the result is repeatable."""
    first = F.col(by).desc() if descending else F.col(by).asc()
    return df.orderBy(first, *[F.col(c).asc() for c in tie_break])


def split_fact_dimension(df: DataFrame, key: str, fact_cols: Sequence[str], dim_cols: Sequence[str],
                         order_by: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """All rows as facts, and one dimension row per key: the first by ``order_by``, which is
    applied before the dimension columns are projected (so it may use any column of ``df``)."""
    facts = df.select(*fact_cols)
    dims = keep_first(df, [key], order_by).select(key, *[c for c in dim_cols if c != key])
    return facts, dims
