"""A count-min sketch that tells which hashes may occur in a given number of rows.

Every task counts its own rows in a sketch, which it emits as sparse pieces. The pieces are added
up by slot range, and one bit per slot says whether its count reached the number. Counts are never
too low, so a hash that occurs often enough always passes; a few others pass as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MULTIPLIERS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
PIECE = 1 << 16
SLOTS_PER_HASH = 4
MAX_SLOTS = 1 << 28  # two rows of 32 MB; a fuller sketch passes more rare hashes, and loses none
BATCH = 1 << 22


class FrequentHashes:
    """Answers for an array of hashes which of them may be frequent enough."""

    def __init__(self, bits: np.ndarray, shift: int):
        self.bits, self.shift = bits, shift

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row, multiplier in zip(self.bits, MULTIPLIERS):
            slot = (hashes * np.uint64(multiplier)) >> np.uint64(self.shift)
            found &= (row[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def frequent_hashes(rows: DataFrame, column: str, least: int = 2, slots_per_hash: int = SLOTS_PER_HASH) -> FrequentHashes:
    """Find the hashes that occur ``least`` times or more in an array column, over all rows.

    Values should be distinct within a row. ``least`` is at most 127.
    """
    total = rows.agg(F.sum(F.size(column).cast("long"))).first()[0] or 0
    slots = min(MAX_SLOTS, max(PIECE, 1 << int(total * slots_per_hash).bit_length()))
    shift, pieces = 65 - slots.bit_length(), slots // PIECE

    def sparse(hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        flat = np.concatenate(hashes)
        for row, multiplier in enumerate(MULTIPLIERS):
            slot, count = np.unique((flat * np.uint64(multiplier)) >> np.uint64(shift), return_counts=True)
            piece, start = np.unique(slot >> np.uint64(16), return_index=True)
            cuts = [*start.tolist(), len(slot)]
            low, count = slot.astype(np.uint16), np.minimum(count, least).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                pa.array(piece.astype(np.int32) + row * pieces),
                pa.array([low[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array([count[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            ], ["piece", "slots", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            held, size = [*held, flat], size + len(flat)
            if size >= BATCH:
                yield from sparse(held)
                held, size = [], 0
        if size:
            yield from sparse(held)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, slot, n in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(piece, np.zeros(PIECE, np.uint8))
                at = np.frombuffer(slot, np.uint16)
                total[at] = np.minimum(total[at] + np.frombuffer(n, np.uint8), least)
        bits = [np.packbits(x == least, bitorder="little").tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(bits, pa.binary())], ["piece", "bits"])

    merged = (
        rows.select(column).mapInArrow(count, "piece int, slots binary, counts binary")
        .repartition("piece").mapInArrow(add_up, "piece int, bits binary")
    )
    bits = np.zeros((len(MULTIPLIERS) * pieces, PIECE // 8), np.uint8)
    for piece, found in merged.collect():
        bits[piece] = np.frombuffer(found, np.uint8)
    return FrequentHashes(bits.reshape(len(MULTIPLIERS), -1), shift)
