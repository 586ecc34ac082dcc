"""Language identification that treats each document as a mixture of languages.

Training counts character trigrams per language over all labelled documents. For a new document,
expectation-maximisation estimates the share of each language from the likelihoods of its trigrams.
Languages join the mixture one at a time, by share, as long as each raises the likelihood by more
than its penalty, so a few foreign names do not turn a text into a bilingual one.

Trigrams are hashed into a fixed number of cells, which bounds the model at 512 KB per language.

Defined results for odd rows: a null text, or one without letters, is ``und`` with score 0, as is every
text if nothing was learned. Training skips rows without a text or a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
CELLS = 1 << 16
STEPS = 12
PENALTY = 3.0  # log-likelihood that a further language must gain, times the logarithm of the trigrams

RESULT_TYPE = "struct<lang:string,score:double,languages:array<string>,shares:array<double>>"


def trigram_cells(text: str) -> np.ndarray:
    """Cells of the trigrams, with case set aside and everything between letters taken as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (points >= 97) & (points <= 122) | (points >= 192) & (points != 215) & (points != 247) & ((points < 0x2000) | (points >= 0x2C00))
    points = np.where(letter, points, 32)
    points = np.concatenate([[32, 32], points[(points != 32) | (np.roll(points, 1) != 32)], [32]]).astype(np.uint32)
    hashed = (points[:-2] * np.uint32(0x9E3779B1)) ^ (points[1:-1] * np.uint32(0x85EBCA77)) ^ (points[2:] * np.uint32(0xC2B2AE3D))
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return hashed >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of every trigram cell (rows) in every language (columns)."""

    languages: list[str]
    log_likelihood: np.ndarray

    def shares(self, text: str | None) -> list[tuple[str, float]]:
        """The document's languages with their shares, largest first; empty if undetermined."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return []
        cells, counts = np.unique(np.append(trigram_cells(text), trigram_cells("")), return_counts=True)
        logs = self.log_likelihood[cells]
        peak = logs.max(axis=1)
        likelihood = np.exp(logs - peak[:, None])

        def mixture(columns: np.ndarray) -> tuple[np.ndarray, float]:
            part, share = likelihood[:, columns], np.full(len(columns), 1 / len(columns))
            for _ in range(STEPS if len(columns) > 1 else 0):
                share = share * (counts @ (part / np.maximum(part @ share, 1e-300)[:, None])) / counts.sum()
            return share, float(counts @ np.log(np.maximum(part @ share, 1e-300)))

        order = np.argsort(-mixture(np.arange(len(self.languages)))[0], kind="stable")
        share, best = mixture(order[:1])
        for size in range(2, len(order) + 1):
            wider, likely = mixture(order[:size])
            if likely - best <= PENALTY * np.log(counts.sum() + 1):
                break
            share, best = wider, likely
        ranked = sorted(zip((self.languages[i] for i in order), share.tolist()), key=lambda x: -x[1])
        return [(language, min(1.0, x)) for language, x in ranked]


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count trigrams over all labelled documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for x, name in zip(*(c.to_pylist() for c in batch.columns)):
                sums.setdefault(name, np.zeros(CELLS, np.int64))
                np.add.at(sums[name], trigram_cells(x), 1)
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["language", "cell", "n"])

    rows = labelled.select(text, language).where(F.col(text).isNotNull() & F.col(language).isNotNull())
    counts = rows.mapInArrow(count, "language string, cell long, n long").groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.full((CELLS, len(languages)), 0.5)
    table[counts["cell"].to_numpy(np.int64), np.searchsorted(languages, counts["language"].to_numpy(object)) if len(counts) else []] += counts["n"].to_numpy(float)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)) if languages else table)


def identify_language(spark, model: LanguageModel, text: Column) -> Column:
    """The main language, its share as ``score``, and all languages of the mixture with their shares."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT_TYPE)
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.shares(x) for x in texts]
        return pd.DataFrame({
            "lang": [x[0][0] if x else UNDETERMINED for x in found], "score": [x[0][1] if x else 0.0 for x in found],
            "languages": [[name for name, _ in x] for x in found], "shares": [[share for _, share in x] for x in found],
        })

    return identify(text)
