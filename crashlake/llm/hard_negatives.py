"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

An anchor's positives are its best rows of the same label by inner product. Its hard negatives for
a positive are the best rows of other labels whose score lies in a window just below the positive's.

Candidates are searched by a vertical scan. A batch of them is stored by dimension, and
an anchor reads the dimensions in descending order of its own components. After every few dimensions the
smallest and largest value of the others bound what a candidate can still gain. Candidates
that can no longer be among the best, or in a window, are dropped, so late dimensions are read for few of
them. The scores of those that remain are exact.

Anchors are sent to the candidates in parts of a fixed size, so candidates are never copied. Each task keeps only the
best rows per anchor, and the results of all tasks are merged.

Components are multiplied by ``scale`` and rounded down; scores are exact as long as they stay below
2**53 in absolute value.

Defined results for odd rows: rows without an ID, label or vector, or with null or non-finite components,
take no part. Shorter vectors count as if filled up with zeros. Rows that repeat an ID count once, with the
smallest of their vectors. Ties go to the smaller ID.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.llm.storage import store
from crashlake.llm.vectors import all_finite, as_matrix

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score
SCALE = 256
ANCHOR_BYTES = 4 << 20  # of anchor components sent to the tasks at once
STEP = 8  # dimensions read between two looks at the candidates


class Best:
    """The best ``k`` candidates seen so far, ties to the smaller ID."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0)

    @property
    def beat(self) -> float:
        """A candidate below this score can't be among the best any more."""
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def vertical_scan(
    anchor: np.ndarray, ids: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray,
    windows: list[tuple[float, float, Best]],
) -> None:
    """Add to each window's best those of ``rows`` whose score lies in it.

    ``columns`` holds all candidates by dimension; ``low`` and ``high`` are a dimension's smallest and largest value.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.minimum(anchor * low, anchor * high)[order], np.maximum(anchor * low, anchor * high)[order]
    least, most = (np.concatenate([np.cumsum(x[::-1])[::-1], [0.0]]) for x in ends)  # of all dimensions from here on
    scores = np.zeros(len(rows))
    for start in range(0, len(order), STEP):
        read = order[start : start + STEP]
        scores += anchor[read] @ columns[np.ix_(read, rows)]
        worst, best = scores + least[start + len(read)], scores + most[start + len(read)]
        open_rows = np.zeros(len(rows), bool)
        for floor, ceiling, found in windows:
            inside = worst[(worst >= floor) & (best <= ceiling)]
            beat = max(floor, found.beat, _kth_largest(inside, found.k))
            open_rows |= (best >= beat) & (worst <= ceiling)
        rows, scores = rows[open_rows], scores[open_rows]
        if not len(rows):
            return
    for floor, ceiling, found in windows:
        inside = (scores >= floor) & (scores <= ceiling)
        found.add(ids[rows[inside]], scores[inside])


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT, scale: int = SCALE, anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Find the best ``negatives`` for each of an anchor's ``positives`` best rows of its own label.

    A negative scores at least ``least_percent`` percent of the positive and no more than it. ``label`` is a whole number.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard-negatives")
    rows = vectors.where(all_finite(vector) & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.struct(F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"), F.col(label).cast("long").alias("label")).alias("row"),
    ).groupBy("id").agg(F.min("row").alias("row"), F.max("asks").alias("asks")).select("id", "row.label", "row.vector", "asks")
    rows = store(rows, folder, "vectors")
    anchors, width = rows.agg(F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    parts = max(1, -(-anchors * width * 8 // anchor_bytes))

    def search(asking: pa.Table, same_label: bool, windows: dict[int, list[tuple[float, float, int]]], k: int) -> DataFrame:
        """The best ``k`` candidates for each window (floor, ceiling, name) of each anchor."""
        ids, labels, matrix = asking["id"].to_numpy(), asking["label"].to_numpy(), as_matrix(asking["vector"].combine_chunks(), width)
        sent = spark.sparkContext.broadcast((ids, labels, matrix, windows))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, labels, matrix, windows = sent.value
            best = [[(floor, ceiling, Best(k)) for floor, ceiling, _ in windows.get(i, ())] for i in ids.tolist()]
            for batch in batches:
                names, found_labels = (batch.column(i).to_numpy() for i in (0, 1))
                columns = np.ascontiguousarray(as_matrix(batch.column(2), width).T)
                low, high = columns.min(axis=1, initial=np.inf), columns.max(axis=1, initial=-np.inf)
                eligible = {x: np.flatnonzero((found_labels == x) == same_label) for x in np.unique(labels).tolist()}
                for own, own_label, anchor, wanted in zip(ids, labels.tolist(), matrix, best):
                    rows = eligible[own_label]
                    rows = rows[names[rows] != own]
                    if wanted and len(rows):
                        vertical_scan(anchor, names, columns, low, high, rows, wanted)
            results = [(own, name, x) for own, found in zip(ids.tolist(), best) for (_, _, name), (_, _, x) in zip(windows.get(own, ()), found)]
            sizes = [len(x.ids) for _, _, x in results]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array([own for own, _, _ in results], np.int64), sizes)),
                pa.array(np.repeat(np.array([name for _, name, _ in results], np.int64), sizes)),
                pa.array(np.concatenate([np.empty(0, np.int64), *(x.ids for _, _, x in results)])),
                pa.array(np.concatenate([np.empty(0), *(x.scores for _, _, x in results)]).astype(np.int64)),
            ], ["anchor", "window", "id", "score"])

        rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
        found = rows.select("id", "label", "vector").mapInArrow(scan, "anchor long, window long, id long, score long")
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    found = []
    for part in range(parts):
        asking = rows.where("asks").where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", "label", "vector").toArrow()
        everywhere = {own: [(-np.inf, np.inf, own)] for own in asking["id"].to_pylist()}
        windows: dict[int, list[tuple[float, float, int]]] = {}
        positive = store(search(asking, True, everywhere, positives).select("anchor", "id", "score"), folder, f"positives-{part}")
        for own, name, score in positive.collect():
            windows.setdefault(own, []).append((-(-least_percent * score // 100), score, name))
        negative = search(asking, False, windows, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        positive = positive.select("anchor", F.col("id").alias("window"), F.col("score").alias("positive_score"))
        found.append(store(negative.join(F.broadcast(positive), ["anchor", "window"]), folder, f"negatives-{part}"))
    every = spark.read.schema(found[0].schema).parquet(*(f"{folder}/negatives-{part}" for part in range(parts)))
    return every.select(
        F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), "rank", "negative_id", "positive_score", "negative_score",
    )
