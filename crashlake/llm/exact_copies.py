"""Groups of documents with the same text, found by progressive refinement.

Texts can only be equal if their lengths are, and then their beginnings. So documents are first
grouped by length, those that share one by a hash of their first characters, and only texts that
share both are hashed in full. The first two steps work on one narrow row per document. Which
lengths and beginnings occur more than once is kept in a count-min sketch of bounded size, which
may let a few single texts pass, but never misses a repeated one.

Of a group, the row with the largest ID stays. Groups that hold more than a thousandth of all rows, at
most a thousand, are joined to their rows by broadcast, so a huge group is never gathered in one task.

Defined results for odd rows: a null text counts as empty. A row without an ID takes part and
stays only if no row of its group has one. Of rows that repeat both text and ID, one stays.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.llm.repeats import FrequentHashes, frequent_hashes
from crashlake.llm.storage import discard, store

PREFIX = 64
LARGE_GROUPS = 1000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _occurs_again(repeated: FrequentHashes, spark) -> Callable[[Column], Column]:
    known = spark.sparkContext.broadcast(repeated)

    @F.pandas_udf("boolean")
    def check(hashes: pd.Series) -> pd.Series:
        return pd.Series(known.value(hashes.to_numpy().astype(np.int64).view(np.uint64)))

    return check


def group_exact_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", prefix: int = PREFIX, digest_all: bool = False) -> DataFrame:
    """Tell for every document whether it stays as the only one with its text; A-Z and a-z count as equal.

    Returns one row per row of ``documents``: the key, ``keep_id`` (the key of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``, the digest of the lower-cased text. The digest is null where the text needed
    no full comparison, unless ``digest_all`` is set.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "exact-copies")
    content = F.coalesce(F.col(text), F.lit(""))
    length = F.xxhash64(F.octet_length(content))
    beginning = F.xxhash64(F.octet_length(content), lower_ascii(F.substring(content, 1, prefix)))

    keys = store(documents.select(length.alias("length"), beginning.alias("beginning")), folder, "keys")
    same_length = _occurs_again(frequent_hashes(keys.select(F.array("length").alias("hash")), "hash"), spark)
    among = keys.where(same_length("length")).select(F.array("beginning").alias("hash"))
    same_beginning = _occurs_again(frequent_hashes(among, "hash"), spark)
    discard(spark, folder, "keys")

    rows = documents.select(F.col(key).alias("id"), content.alias("content"), length.alias("length"), beginning.alias("beginning"))
    rows = rows.withColumn("compared", same_length("length") & same_beginning("beginning"))
    digest = F.sha2(lower_ascii(F.col("content")), 256)
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"), "id", "compared", (digest if digest_all else F.when(F.col("compared"), digest)).alias("text_sha256"),
    )
    rows = store(rows, folder, "digests")
    compared = rows.where("compared")
    groups = compared.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("stays"))
    groups = store(groups.where("group_size > 1"), folder, "groups")
    is_large = F.col("group_size") > rows.count() / LARGE_GROUPS
    large = F.broadcast(groups.where(is_large))
    others = compared.join(large.select("text_sha256"), "text_sha256", "left_anti").join(groups.where(~is_large), "text_sha256", "left")
    every = compared.join(large, "text_sha256").unionByName(others).unionByName(rows.where("not compared"), allowMissingColumns=True)
    alone = F.col("stays").isNull()
    return every.select(
        F.col("id").alias(key), F.when(alone, F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (alone | (F.col("stays.row") == F.col("row"))).alias("kept"), "text_sha256",
    )
