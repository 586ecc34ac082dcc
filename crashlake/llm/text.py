"""Words and 64-bit hashes of word sequences, for functions that run on Arrow batches.

A word is a run of bytes other than space and the control characters 9 to 13. That is how
``bytes.split`` cuts UTF-8 text; ``bytes.lower`` changes A-Z only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

CACHED_WORDS = 1 << 16  # about 10 MB in every Python worker
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class _WordHashes(dict):
    """Remembers hashes of recent words; emptied when full."""

    def __missing__(self, word):
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << n.bit_length()
        _powers, _inverses = (
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
            for base in (BASE, pow(BASE, -1, 1 << 64))
        )
    return _powers[:n], _inverses[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words, by start; empty if there are fewer words."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(words))
    sums = np.cumsum(words * powers, dtype=np.uint64)
    runs = sums[length - 1 :].copy()
    runs[1:] -= sums[: count - 1]
    return mix(runs * inverses[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, by start."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def byte_texts(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def long_lists(rows: list[np.ndarray]) -> pa.Array:
    """One list of 64-bit integers per array; unsigned values keep their bits."""
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(x) for x in rows], out=offsets[1:])
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))
