"""A quality classifier that learns from overlapping rules instead of labels.

Several rules vote on each text: good, poor or no opinion. Expectation-maximisation over all documents'
votes estimates how often each rule is right, and from that every vote pattern's
probability of a good text. Patterns are few, so their counts over the whole table fit one small array.

The posteriors are the labels for a linear scorer over hashed runs of character classes, fitted on a bounded
sample. It scores every document, also where rules abstain or contradict each other.

Defined results for odd rows: null and blank texts score 0. They take no part in training. Without any
usable text all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.text import byte_texts

CELLS = 2048
TRAINING_ROWS = 5000
POOR, GOOD, ABSTAIN = 0, 1, 2

# Class of every byte: lower case and other letters, upper case, digits, white space, sentence marks, and a class for each other sign.
_CLASS = np.zeros(256, np.uint32)
_CLASS[65:91], _CLASS[48:58], _CLASS[[32, *range(9, 14)]] = 1, 2, 3
_CLASS[list(b".,;:?'\"()")] = 4
_signs = [x for x in range(33, 127) if not chr(x).isalnum() and not _CLASS[x]]
_CLASS[_signs] = range(5, 5 + len(_signs))
_SIGNS = bytes(x for x in range(33, 127) if not chr(x).isalnum())


@dataclass(frozen=True)
class Traits:
    """What the rules look at, as shares."""

    shouted: float  # of ASCII letters in upper case
    signs: float  # of bytes that are signs other than sentence marks
    distinct: float  # words, of all words
    bare: float  # words without letter or digit
    ended: float  # words that end a sentence
    words: int


def traits(text: bytes) -> Traits:
    counts = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=5)
    words = text.split()
    distinct = set(words)
    bare = {x for x in distinct if not x.strip(_SIGNS)}
    n = max(1, len(words))
    return Traits(
        counts[1] / max(1, counts[0] + counts[1]), counts[5:].sum() / max(1, len(text)), len(distinct) / n,
        sum(x in bare for x in words) / n if bare else 0.0, sum(x.endswith((b".", b"?", b"!")) for x in words) / n, len(words),
    )


def votes(x: Traits) -> tuple[int, ...]:
    """Each rule's opinion."""

    def between(value: float, good: float, poor: float) -> int:
        """Good up to one bound, poor from the other."""
        return GOOD if value <= good else POOR if value >= poor else ABSTAIN

    return (
        between(x.shouted, 0.1, 0.2),
        between(x.signs, 0.005, 0.03),
        between(-x.distinct, -0.5, -0.3) if x.words >= 30 else ABSTAIN,
        between(x.bare, 0.01, 0.1),
        (GOOD if 0.02 <= x.ended <= 0.3 else POOR) if x.words >= 30 else ABSTAIN,
    )


def cells(text: bytes) -> np.ndarray:
    """Hashed runs of four character classes."""
    kinds = _CLASS[np.frombuffer(b" " + text + b"   ", np.uint8)]
    runs = kinds[:-3] + kinds[1:-2] * np.uint32(37) + kinds[2:-1] * np.uint32(1369) + kinds[3:] * np.uint32(50653)
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(21)


def vote_posteriors(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a text with these votes is good.

    A rule's accuracy is estimated apart for good and poor texts. At the start rules rarely blame a good text and find
    fewer than half of the poor ones, since each looks for one fault only.
    """
    if not counts:
        return {}
    patterns, n = np.array(list(counts)), np.array(list(counts.values()), float)
    voted = np.stack([patterns == POOR, patterns == GOOD]).astype(float)  # [vote][pattern][rule]
    right = np.array([[0.4], [0.98]]).repeat(patterns.shape[1], axis=1)
    share = np.array([0.2, 0.8])
    for _ in range(steps):
        logs = np.stack([voted[k] @ np.log(right[k]) + voted[1 - k] @ np.log(1 - right[k]) for k in (POOR, GOOD)]) + np.log(share)[:, None]
        chance = np.exp(logs - logs.max(axis=0))
        chance /= chance.sum(axis=0)
        weight = chance * n
        right = np.stack([(weight[k] @ voted[k] + 1) / (weight[k] @ (voted[0] + voted[1]) + 2) for k in (POOR, GOOD)])
        share = (weight.sum(axis=1) + 1) / (n.sum() + 2)
    return {tuple(p): float(c) for p, c in zip(patterns.tolist(), chance[GOOD])}


@dataclass(frozen=True)
class QualityModel:
    """A weight for each cell; a text's score is the logistic function of its mean weight."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        if not text or not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.weights[cells(text)].mean() + self.bias, -30, 30))))


def fit_scorer(features: np.ndarray, labels: np.ndarray, copies: np.ndarray, steps: int = 400) -> QualityModel:
    """Logistic regression on probabilities as labels, with both classes weighted alike. A row counts as often as it has copies."""
    if not len(labels):
        return QualityModel(np.zeros(CELLS), -30.0)
    share = copies / copies.sum()
    centre = share @ features
    scale = 1 / (np.sqrt(share @ (features - centre) ** 2) + 1e-3)
    inputs = (features - centre) * scale
    balance = share * (labels / max(share @ labels, 1e-9) + (1 - labels) / max(share @ (1 - labels), 1e-9))
    balance /= balance.sum()
    weights, bias, rate = np.zeros(CELLS), 0.0, 1.0 / (1 + share @ (inputs**2).sum(axis=1) / 4)
    for _ in range(steps):
        error = balance * (1 / (1 + np.exp(-np.clip(inputs @ weights + bias, -30, 30))) - labels)
        weights -= rate * (error @ inputs + 1e-4 * weights)
        bias -= rate * error.sum()
    return QualityModel(weights * scale, float(bias - centre @ (weights * scale)))


def learn_quality(documents: DataFrame, text: str = "text", most_rows: int = TRAINING_ROWS) -> QualityModel:
    """Weigh the rules over all documents, then fit the scorer on those with the smallest hashes: at most
    ``most_rows`` different texts, each counted with its copies."""
    usable = documents.select(text).where(F.col(text).isNotNull() & (F.trim(text) != ""))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique([votes(traits(x)) for x in byte_texts(batch.column(0))], axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.int32())), pa.array(n)], ["votes", "n"])

    counts = usable.mapInArrow(count, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    good = vote_posteriors({tuple(row.votes): row.n for row in counts})
    share = min(1.0, most_rows / max(1, sum(row.n for row in counts)))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_texts(batch.column(0))
            shares = [(np.bincount(c := cells(x), minlength=CELLS) / len(c)).astype(np.float32).tobytes() for x in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shares, pa.binary()), pa.array([good[votes(traits(x))] for x in texts]), batch.column(1)], ["features", "good", "copies"]
            )

    place = F.shiftrightunsigned(F.xxhash64(text), 1)
    near = usable.withColumn("place", place).where(F.col("place") <= min(2**63 - 1, int(share * 1.2 * 2**63)))  # a few too many
    texts = near.groupBy("place").agg(F.first(text).alias("text"), F.count("*").alias("copies")).orderBy("place").limit(most_rows)
    picked = texts.select("text", "copies").mapInArrow(sample, "features binary, good double, copies long").collect()
    features = np.array([np.frombuffer(row.features, np.float32) for row in picked], float).reshape(-1, CELLS)
    return fit_scorer(features, np.array([row.good for row in picked]), np.array([row.copies for row in picked], float))


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Each text's probability of being good."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(x.encode("utf-8", "replace") if x else None) for x in texts], dtype=float)

    return score(text)
