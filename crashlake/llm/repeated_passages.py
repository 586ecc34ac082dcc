"""Removal of passages that already occur in an earlier document.

A window is a run of ``words`` consecutive words. A word is removed when a window that covers it
also occurs in a document with a smaller ID. The search takes two passes over the texts:

1. Every window is counted under its anchor, the smallest hash of the shorter word runs inside it.
   Equal windows have equal anchors, so the merged count-min sketch never estimates a
   window's count too low, while it holds only a few anchors for each hundred words.
2. Windows whose anchor may be repeated are grouped exactly by their own hash, which leaves the smallest ID of each.

Every document then gets the list of windows that it is the first to hold. Its other windows with a
repeated anchor occur in an earlier document, so the words they cover are removed. A passage that very many documents
share is thus reduced to one row per task before it moves, and no document learns of all its copies.

Defined results for odd rows: null and blank texts have no words and an empty result. Texts shorter
than a window are kept whole. Rows without an ID are kept whole and never count as earlier.
Rows that repeat an ID are one document, so they do not remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.llm.repeats import frequent_hashes
from crashlake.llm.storage import discard, store
from crashlake.llm.text import byte_texts, gram_hashes, long_lists, sliding_min, word_hashes

WINDOW = 50
ANCHOR = 16  # words in the runs of which the smallest hash stands for a window


def _anchors(hashes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Each window's anchor, by start."""
    runs = gram_hashes(hashes, anchor)
    return sliding_min(runs, window - anchor + 1) if len(hashes) >= window else runs[:0]


def remove_words(words: list[bytes], starts: np.ndarray, window: int) -> list[bytes]:
    """The words that no window from these starts covers."""
    if not len(starts):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def remove_repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, anchor: int = ANCHOR
) -> DataFrame:
    """Cut repeated passages out of each document.

    Returns one row per row of ``documents``: the key, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "repeated-passages")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = (word_hashes((x or b"").split()) for x in byte_texts(batch.column(0)))
            yield pa.RecordBatch.from_arrays([long_lists([np.unique(_anchors(x, window, anchor)) for x in hashes])], ["anchors"])

    anchors = store(documents.select(text).mapInArrow(anchored, "anchors array<long>"), folder, "anchors")
    repeated = spark.sparkContext.broadcast(frequent_hashes(anchors, "anchors"))
    discard(spark, folder, "anchors")

    def candidates(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows that may be repeated."""
        hashes = word_hashes(words)
        starts = np.flatnonzero(repeated.value(_anchors(hashes, window, anchor)))
        return starts, gram_hashes(hashes, window)[starts]

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            found = [candidates(x.split())[1] for x in byte_texts(batch.column(1))]
            owners = np.repeat(docs, [len(x) for x in found])
            order = np.argsort(owners, kind="stable")
            windows, first = np.unique(np.concatenate(found)[order], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(windows.view(np.int64)), pa.array(owners[order][first])], ["window", "doc"])

    rows = documents.select(F.col(key).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    windows = rows.where("doc is not null").mapInArrow(held, "window long, doc long").groupBy("window").agg(F.min("doc").alias("doc"))
    firsts = windows.groupBy("doc").agg(F.collect_list("window").alias("firsts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for doc, x, first in zip(batch.column(0), byte_texts(batch.column(1)), batch.column(2)):
                words = x.split()
                counts.append(len(words))
                if doc.is_valid:
                    starts, hashes = candidates(words)
                    own = first.values.to_numpy().view(np.uint64) if first.is_valid else hashes[:0]
                    words = remove_words(words, starts[~np.isin(hashes, own)], window)
                kept.append(words)
            removed = [n - len(x) for n, x in zip(counts, kept)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array([b" ".join(x) for x in kept], pa.binary()).cast(pa.string()),
            ], ["doc", "n_words", "n_removed", "kept"])

    return rows.join(firsts, "doc", "left").mapInArrow(cut, "doc long, n_words long, n_removed long, kept string").withColumnRenamed("doc", key)
