"""Shards of nearly equal bytes that can be rebalanced without moving everything.

Records are hashed into a fixed number of virtual slots. Bytes are summed per slot, and a small map says
which shard holds each slot. The map is stored under a version number. Rebalancing edits it: only
slots of overfull shards move, and all other records stay where they are.

Defined results for odd rows: a null text counts one byte, like an empty one. A row without a key is
hashed by its text. Rows that repeat both share a slot. An empty table gives a map without bytes and no
records.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.config import run_folder

SLOTS = 4096
SHARDS = 8
TOLERANCE = 0.01  # by how much a shard may exceed the mean before rebalancing takes slots from it


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text and one for the record's end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(key: Column, text: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), text)), F.lit(slots)).cast("int")


def assign_slots(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None, tolerance: float = TOLERANCE) -> dict[int, int]:
    """Map every slot to a shard so that bytes are nearly equal.

    Without a current map, slots go one by one, largest first, to the shard with the fewest bytes. With
    one, only slots of removed shards and the smallest slots of overfull shards are dealt anew.
    """
    most = (1 + tolerance) * sum(slot_bytes.values()) / shards
    kept: dict[int, int] = {}
    held = dict.fromkeys(range(shards), 0)
    for slot in sorted(current or {}, key=lambda s: (-slot_bytes.get(s, 0), s)):
        shard = current[slot]
        if shard < shards and held[shard] + slot_bytes.get(slot, 0) <= most:
            kept[slot] = shard
            held[shard] += slot_bytes.get(slot, 0)
    heap = [(total, shard) for shard, total in held.items()]
    heapify(heap)
    for slot in sorted(slot_bytes.keys() - kept.keys(), key=lambda s: (-slot_bytes[s], s)):
        total, shard = heap[0]
        kept[slot] = shard
        heapreplace(heap, (total + slot_bytes[slot], shard))
    return kept


class SlotMap:
    """Versions of the slot-to-shard map, one Parquet folder for each, below ``path``."""

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("virtual_slot int, shard int").parquet(f"{self.path}/version={version}")

    def write(self, version: int, assigned: dict[int, int]) -> DataFrame:
        rows = self.spark.createDataFrame(sorted(assigned.items()), "virtual_slot int, shard int")
        rows.coalesce(1).write.parquet(f"{self.path}/version={version}")
        return self.read(version)

    def rebalance(self, version: int, slot_bytes: dict[int, int], shards: int) -> DataFrame:
        """Write the next version for new sizes or another number of shards."""
        current = {row.virtual_slot: row.shard for row in self.read(version).collect()}
        return self.write(version + 1, assign_slots(slot_bytes, shards, current))


def bytes_per_slot(records: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes of every slot, empty ones included; at most ``slots`` rows reach the driver."""
    return dict.fromkeys(range(slots), 0) | dict(records.groupBy("virtual_slot").agg(F.sum("size")).collect())


def place_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``map_version`` to every document, under a new slot map of version 1.

    Columns of these names are replaced. The texts are read twice and never shuffled.
    """
    spark = documents.sparkSession
    slot = F.coalesce(virtual_slot(F.col(key), F.col(text), slots), F.lit(0))
    slot_bytes = bytes_per_slot(documents.select(slot.alias("virtual_slot"), record_bytes(F.col(text)).alias("size")), slots)
    slot_map = SlotMap(spark, f"{run_folder(spark, 'shards')}/slot-map").write(1, assign_slots(slot_bytes, shards))
    documents = documents.drop("shard").withColumn("virtual_slot", slot)
    columns = [c for c in documents.columns if c not in ("virtual_slot", "map_version")]
    return documents.join(F.broadcast(slot_map), "virtual_slot").select(*columns, "virtual_slot", "shard", F.lit(1).alias("map_version"))


def number_in_shards(placed: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``, a row's place in its shard from 0 without gaps.

    Rows are numbered within virtual slots, so no task sorts a whole shard.
    """
    counts = placed.groupBy("shard", "virtual_slot").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (
        placed.withColumn("place", F.row_number().over(within)).join(starts, "virtual_slot")
        .withColumn("slot", (F.col("start") + F.col("place") - 1).cast("long")).drop("start", "place")
    )
