"""Exact top-k search by inner product, with MaxScore.

Each dimension is a term: a vector's posting holds its component, and a query weighs the dimension with
its own. From the largest and smallest component of a dimension follows how much that term can add
at most. Terms whose bounds together stay below the score to beat are non-essential: all
vectors are scored on the essential terms, and only those still in reach are looked up in
the others.

Queries and candidates are dealt to fixed-size blocks. Each pair of blocks is one group, which keeps ``k`` results
per query; the results of all groups are then merged. So no group grows with the data, and every
query meets every candidate.

Components are multiplied by ``scale`` and rounded down, which makes scores exact integers as long as they stay
below 2**53 in absolute value.

Defined results for odd rows: vectors that are null, or hold null or non-finite components, take no part, nor do
rows without an ID. Shorter vectors count as if filled up with zeros. Rows that repeat an ID count once, with
the smallest of their vectors. Ties go to the smaller ID.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.llm.storage import store

K = 5
SCALE = 256
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 1024
STEP = 256  # candidates scored between two updates of the score to beat


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    filled = np.zeros((len(vectors), width))
    for row, vector in zip(filled, vectors):
        row[: len(vector)] = vector
    return filled


def max_score(
    query: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """IDs and scores of the ``k`` best vectors but the query's own, best first.

    ``low`` and ``high`` bound the components of every dimension.
    """
    bound = np.maximum(query * low, query * high)
    terms = np.argsort(bound, kind="stable")
    reach = np.concatenate([[0.0], np.cumsum(bound[terms])])  # what the first terms can add together
    best_ids, best = ids[:0], np.empty(0)
    for start in range(0, len(ids), STEP):
        part, names = vectors[start : start + STEP], ids[start : start + STEP]
        beat = best[-1] if len(best) == k else -np.inf
        split = max(0, int(np.searchsorted(np.maximum.accumulate(reach), beat)) - 1)
        scores = part[:, terms[split:]] @ query[terms[split:]]
        near = np.flatnonzero((scores + reach[split] >= beat) & (names != query_id))
        scores = scores[near] + part[near][:, terms[:split]] @ query[terms[:split]]
        best_ids, best = np.concatenate([best_ids, names[near]]), np.concatenate([best, scores])
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best


def top_vectors(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = K, scale: int = SCALE,
    query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Find each query's ``k`` best rows other than itself.

    ``is_query`` picks the rows that are queries. Returns ``query_id``, ``rank`` from 1, the key and ``score``.
    """
    usable = F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))
    )
    rows = vectors.where(usable).select(
        F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = store(rows, run_folder(vectors.sparkSession, "top-vectors"), "vectors")
    candidates, queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = -(-max(1, candidates) // candidate_block), -(-max(1, queries) // query_block)

    def blocks(own: str, number: int, other: str, others: int) -> DataFrame:
        return (
            rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(number)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).select("down", "across", "id", "vector", "asks")
        )

    def search(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(asking) and len(found):
            width = max(asking["vector"].map(len).max(), found["vector"].map(len).max())
            ids, matrix = found["id"].to_numpy(), _matrix(found["vector"], width)
            low, high = matrix.min(axis=0), matrix.max(axis=0)
            for query_id, query in zip(asking["id"], _matrix(asking["vector"], width)):
                best_ids, best = max_score(query, query_id, ids, matrix, low, high, k)
                results.append(pd.DataFrame({"query_id": query_id, "id": best_ids, "score": best.astype(np.int64)}))
        return pd.concat(results) if results else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)

    asking = blocks("down", down, "across", across).where("asks").groupBy("down", "across")
    found = blocks("across", across, "down", down).groupBy("down", "across")
    best = asking.cogroup(found).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
