"""Documents that contain passages of a benchmark.

Texts are compared as lower-case word sequences without punctuation. A mask is laid over every run of
11 words; it hashes seven of them and ignores the other four, so a run still matches when a word
at an ignored place was replaced. Hashes that documents share with the benchmark are joined by
value. Equal hashes prove their seven words equal, and all proofs for one alignment of a
document with an item add up to the number of the item's words found in place. Items shorter than a mask, but of
five words or more, are matched whole.

A bit filter of the benchmark's hashes, whose size follows the benchmark and has a bound, thins out the
documents' hashes before the join.

Defined results for odd rows: null and empty texts match nothing. Benchmark items of fewer than five words are
too short to prove a copy and match nothing. Equal items count as the one with the
smallest ID. Rows without an ID are not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.repeats import frequent_hashes
from crashlake.llm.text import BASE, gram_hashes, long_lists, mix, word_hashes

# Places of a run that each mask compares.
MASKS = ((0, 1, 3, 4, 6, 9, 10), (0, 2, 3, 5, 6, 8, 10), (0, 1, 2, 5, 7, 9, 10))
SPAN = 11
LEAST_WORDS = 12
LEAST_PERCENT = 75  # of an item's words, where that is less than LEAST_WORDS
SHORTEST = 5
FILTER_SLOTS = 1024  # per benchmark hash, so about one foreign hash in a million passes

_WORD = re.compile(r"\w+")


def masked_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes under every mask, mask after mask and each by start."""
    runs = max(0, len(words) - SPAN + 1)
    found = np.zeros((len(MASKS), runs), np.uint64)
    for row, places in zip(found, MASKS):
        for place in places:
            row *= np.uint64(BASE)
            row += words[place : place + runs]
    return mix(found + np.arange(1, len(MASKS) + 1, dtype=np.uint64)[:, None]).ravel()


def _words(text: str | None) -> np.ndarray:
    return word_hashes(_WORD.findall((text or "").lower()))


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text", least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Find documents in which ``least_words`` words of a benchmark item stand in place, or three quarters if that is less.

    Returns one row per document and item: the keys, ``n_found`` and ``n_item_words``.
    """

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_words(x) for x in batch.column(1).to_pylist()]
            found = [gram_hashes(x, len(x)) if SHORTEST <= len(x) < SPAN else masked_hashes(x) for x in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in words], pa.int64()), long_lists(found)], ["item", "n_item_words", "hashes"]
            )

    item_rows = benchmark.select(F.col(item_key).cast("long"), item_text).where(F.col(item_key).isNotNull())
    items_ = item_rows.mapInArrow(items, "item long, n_item_words long, hashes array<long>").where("size(hashes) > 0")
    items_ = items_.groupBy("hashes", "n_item_words").agg(F.min("item").alias("item"))
    short = F.col("n_item_words") < SPAN
    lengths = [x[0] for x in items_.where(short).select("n_item_words").distinct().collect()]  # at most six
    known = documents.sparkSession.sparkContext.broadcast(frequent_hashes(items_, "hashes", 1, FILTER_SLOTS))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, places = [], []
            for x in batch.column(1).to_pylist():
                words = _words(x)
                found = np.concatenate([masked_hashes(words), *(gram_hashes(words, n) for n in lengths)])
                at = np.flatnonzero(known.value(found))
                hashes.append(found[at])
                places.append(at % max(1, len(words) - SPAN + 1))
            some = pa.array([len(x) > 0 for x in hashes])
            yield pa.RecordBatch.from_arrays([batch.column(0), long_lists(hashes), long_lists(places)], ["doc", "hash", "at"]).filter(some)

    doc_rows = documents.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull() & F.col(text).isNotNull())
    shared = doc_rows.mapInArrow(hits, "doc long, hash array<long>, at array<long>").select(
        "doc", F.explode(F.arrays_zip("hash", "at")).alias("hit")
    ).select("doc", F.col("hit.hash").alias("hash"), F.col("hit.at").alias("doc_at"))
    runs = f"greatest(1, n_item_words - {SPAN - 1})"
    seeds = items_.select("item", "n_item_words", F.posexplode("hashes").alias("place", "hash")).selectExpr(
        "item", "n_item_words", "hash", f"place % {runs} AS item_at", f"cast(place div {runs} AS int) AS mask"
    )
    masks = F.array(*(F.array(*map(F.lit, places)) for places in MASKS))
    needed = F.least(F.lit(least_words), F.ceil(F.col("n_item_words") * LEAST_PERCENT / 100))
    proven = F.when(short, F.sequence(F.lit(0), F.col("n_item_words").cast("int") - 1)).otherwise(F.get(masks, F.col("mask")))
    return (
        shared.join(seeds, "hash")
        .withColumn("word", F.explode(F.transform(proven, lambda place: place + F.col("item_at"))))
        .groupBy("doc", "item", "n_item_words", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(F.countDistinct("word").alias("n_found"))
        .groupBy("doc", "item", "n_item_words").agg(F.max("n_found").alias("n_found"))
        .where(F.col("n_found") >= needed)
        .select(F.col("doc").alias(key), F.col("item").alias(item_key), "n_found", "n_item_words")
    )
