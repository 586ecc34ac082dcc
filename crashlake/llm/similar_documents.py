"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

Two documents link when they share at least ``percent`` percent of their joint shingles. The
result is exact: every group of documents that links connect gets one label.

1. Documents with equal sets count as one; their smallest ID stands for them.
2. Similar sets must share one of their rarest shingles (the prefix filter). Only prefix shingles
   that occur in several documents go into the inverted lists.
3. A few documents of every list are its pivots. Each is looked up among the others by a
   T-occurrence search, which merges short lists and probes long ones. Each document meets one
   pivot first; the others are looked up only if that left them in different groups.
4. Short lists whose documents then still lie in several groups are finished by comparing the documents
   outside the list's largest group with all others in it.
5. Documents of such long lists are described by how they differ from the shingles that most of their
   neighbours hold. Two that differ little are similar for certain. Others must share some of their differences, and
   few do. So variants of one text that are just too different to link are told apart without comparing them all.

Defined results for odd rows: a null, empty or blank text has no shingles and links with nothing.
Rows that repeat an ID each get a row. A row without an ID gets no component.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.config import run_folder
from crashlake.llm.repeats import frequent_hashes
from crashlake.llm.storage import discard, store
from crashlake.llm.text import byte_texts, gram_hashes, long_lists, word_hashes
from crashlake.operators.components import connected_components

WORDS = 5
PERCENT = 80
FREQUENT_SHINGLES = 1 << 18  # how many of the most frequent shingles sort last; any number gives the same groups
PIVOT_ORDERS = (0, 0x5DEECE66D5A5A, 0x2545F4914F6CD, 0x369DEA0F31A53)  # each finds another smallest ID
PROFILE_CELLS = 128  # a power of two
BLOCK = 256  # documents that one search looks at together
BROADCAST_PAIRS = 1 << 20  # about 100 MB in an executor; more pairs are joined to their texts by shuffling both
SHORT_LIST = 32  # documents; so the pairs of short lists grow no faster than the lists
NEIGHBOURS = 7  # whose common shingles the others are described by; any choice gives the same groups
PROBE_COST = 0.01  # weight of a binary search against a step of the merge


def shingle_set(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; of the whole sequence if it is shorter than one."""
    found = word_hashes((text or b"").lower().split())
    return np.unique(gram_hashes(found, min(words, len(found)))) if len(found) else np.empty(0, np.uint64)


def required_overlap(a: int, b: int, percent: int) -> int:
    """Shingles that sets of these sizes must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def t_occurrence(query: np.ndarray, others: list[np.ndarray], percent: int) -> list[int]:
    """Positions of the sets in ``others`` that are similar to ``query`` (DivideSkip).

    Each shingle of the query has a list of the sets that hold it. The longest lists are set
    aside, the short ones are merged with a heap, and a set that could still reach the
    required overlap is looked up in the long ones by binary search.
    """
    required = {
        i: required_overlap(len(query), len(x), percent)
        for i, x in enumerate(others) if 100 * min(len(query), len(x)) >= percent * max(len(query), len(x)) > 0
    }
    if not required:
        return []
    kept = list(required)
    shingles = np.concatenate([others[i] for i in kept])
    owners = np.repeat(np.array(kept), [len(others[i]) for i in kept])
    at = np.minimum(np.searchsorted(query, shingles), len(query) - 1)
    held = query[at] == shingles
    at, owners = at[held], owners[held]
    order = np.argsort(at, kind="stable")
    cuts = np.flatnonzero(np.diff(at[order])) + 1
    flat, bounds = owners[order].tolist(), [0, *cuts.tolist(), len(order)]
    lists = sorted((flat[a:b] for a, b in zip(bounds, bounds[1:])), key=len, reverse=True)
    least = min(required.values())
    aside = min(least - 1, int(least / (PROBE_COST * log2(len(lists[0]) + 1) + 1)))
    found = []
    for owner, run in groupby(heapq.merge(*lists[aside:])):
        count, missing = sum(1 for _ in run), required[owner]
        for left, long in zip(range(min(aside, len(lists)), 0, -1), lists):
            if count >= missing or count + left < missing:
                break
            spot = bisect_left(long, owner)
            count += spot < len(long) and long[spot] == owner
        if count >= missing:
            found.append(owner)
    return found


def _frequent_shingles(documents: DataFrame, text: str, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most documents hold, with their counts, sorted by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x, words) for x in byte_texts(batch.column(0))]
            shingle, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n > 1
            yield pa.RecordBatch.from_arrays([pa.array(shingle[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    top = (
        documents.select(text).where(F.col(text).isNotNull()).mapInArrow(count, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    )
    shingle, n = (top.column(i).to_numpy() for i in (0, 1))
    shingle = shingle.astype(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], n[order]


def _rare_first(found: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shingles by how many documents hold them, then in the given order."""
    if not len(common) or not len(found):
        return found
    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
    often = np.where(common[at] == found, counts[at], 0)
    return found[np.argsort(often, kind="stable")] if often.any() else found


def _shingled(documents: DataFrame, key: str, text: str, words: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Each document's set size, set fingerprint, prefix shingles and number of shingles per hash range.

    These numbers are counted in units, rounded up, so that one byte holds each. Only texts of many thousand words need a unit above 1.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = frequent.value
        for batch in batches:
            sets = [shingle_set(x, words) for x in byte_texts(batch.column(1))]
            prefixes, profiles, units = [], [], []
            for found in sets:
                size = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                prefixes.append(_rare_first(found, common, counts)[:size])
                cells = np.bincount((found >> np.uint64(65 - PROFILE_CELLS.bit_length())).astype(np.int64), minlength=PROFILE_CELLS)
                units.append(-(-int(cells.max()) // 127) or 1)
                profiles.append((-(-cells // units[-1])).astype(np.int8))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                long_lists(prefixes), pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * PROFILE_CELLS), pa.array(np.concatenate(profiles))),
                pa.array(units, pa.int32()),
            ], ["doc", "size", "fingerprint", "prefix", "profile", "unit"])

    return documents.select(F.col(key).cast("long"), text).mapInArrow(
        rows, "doc long, size long, fingerprint binary, prefix array<long>, profile array<tinyint>, unit int"
    )


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and counts per hash range leave room for the overlap that ``query`` and ``doc`` need."""
    most = F.expr("aggregate(zip_with(query_profile, profile, (x, y) -> least(x * query_unit, y * unit)), 0L, (sum, x) -> sum + x)")
    return (F.least("query_size", "size") * 100 >= F.greatest("query_size", "size") * percent) & (
        most * (100 + percent) >= (F.col("query_size") + F.col("size")) * percent
    )


def _texts(documents: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """The texts of all wanted documents. If these are many, a bit filter of their IDs, which passes a few others, spares the rest the shuffle."""
    rows = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    if wanted.count() <= BROADCAST_PAIRS:
        return rows.join(F.broadcast(wanted), "doc", "left_semi")
    known = documents.sparkSession.sparkContext.broadcast(frequent_hashes(wanted.select(F.array("doc").alias("doc")), "doc", 1, 16))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            yield batch.filter(pa.array(known.value(docs)))

    return rows.mapInArrow(keep, "doc long, text string")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that are similar. A query with many partners is searched in several blocks."""
    few = pairs.count() <= BROADCAST_PAIRS
    blocks = pairs.groupBy("query").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    pairs = pairs.join(blocks, "query").select("query", "doc", F.expr("pmod(xxhash64(doc), blocks)").alias("block"))
    queries = pairs.select("query", "block").distinct().select("query", F.col("query").alias("doc"), "block", F.lit(0).alias("role"))
    rows = queries.unionByName(pairs.withColumn("role", F.lit(1)))
    rows = (F.broadcast(rows) if few else rows).join(texts, "doc")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, query, docs, sets = None, np.empty(0, np.uint64), [], []

        def found() -> pa.RecordBatch:
            similar = [docs[i] for i in t_occurrence(query, sets, percent)]
            return pa.RecordBatch.from_arrays([pa.array([group[0]] * len(similar), pa.int64()), pa.array(similar, pa.int64())], ["a", "b"])

        for batch in batches:
            *keys, text = batch.columns
            for owner, block, role, doc, x in zip(*(c.to_pylist() for c in keys), byte_texts(text)):
                if group != (owner, block) or len(docs) == BLOCK:
                    if docs:
                        yield found()
                    docs, sets = [], []
                group = owner, block
                if role:
                    docs.append(doc)
                    sets.append(shingle_set(x, words))
                else:
                    query = shingle_set(x, words)
        if docs:
            yield found()

    return (
        rows.select("query", "block", "role", "doc", "text").repartition("query", "block")
        .sortWithinPartitions("query", "block", "role").mapInArrow(search, "a long, b long")
    )


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose documents lie in different groups so far."""
    for side in ("query", "doc"):
        pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group")), side, "left")
    return pairs.where(F.coalesce("query_group", "query") != F.coalesce("doc_group", "doc")).select("query", "doc")


def _linked_by_differences(documents: DataFrame, folder: str, frequent: Broadcast, words: int, percent: int) -> DataFrame:
    """Links that connect all similar documents of one ``area`` that have different groups (``own``) so far.

    Let D be the shingles in which a document differs from a reference set of its area, and
    ``excess`` = (100 + percent) * |D| - (100 - percent) * |set|. Two documents are similar exactly if the sum of
    their excesses is at most 2 * (100 + percent) times the number of differences they share. Up to a sum of 0 they
    always are, and then both are similar to the document with the least excess, too.
    """
    whole, rest = 100 + percent, 100 - percent

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], long_lists([shingle_set(x, words) for x in byte_texts(batch.column(3))])], ["doc", "own", "area", "shingles"]
            )

    sets = documents.select("doc", "own", "area", "text").mapInArrow(as_sets, "doc long, own long, area long, shingles array<long>")
    sets = store(sets, folder, "near-sets")
    some = sets.withColumn("place", F.row_number().over(Window.partitionBy("area").orderBy(F.xxhash64("doc"), "doc"))).where(F.col("place") <= NEIGHBOURS)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for some in batch.column(1):
                shingle, n = np.unique(some.values.flatten().to_numpy().view(np.uint64), return_counts=True)
                found.append(shingle[2 * n > len(some)])
            yield pa.RecordBatch.from_arrays([batch.column(0), long_lists(found)], ["area", "reference"])

    references = some.groupBy("area").agg(F.collect_list("shingles")).mapInArrow(common, "area long, reference array<long>")

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, least, found = [], [], []
            for pair in zip(batch.column(3), batch.column(4)):
                own, reference = (x.values.to_numpy().view(np.uint64) for x in pair)
                found.append(_rare_first(np.setxor1d(own, reference, assume_unique=True), *frequent.value))
                # No similar document has less excess than one of this size whose set is part of the reference, or holds it.
                size = min(max(len(reference), percent * len(own) // 100), -(-100 * len(own) // percent))
                sizes.append(len(own))
                least.append(whole * abs(size - len(reference)) - rest * size)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(least, pa.int64()), long_lists(found)], ["doc", "own", "area", "size", "least", "differences"]
            )

    rows = sets.join(references, "area").select("doc", "own", "area", "shingles", "reference")
    rows = rows.mapInArrow(differences, "doc long, own long, area long, size long, least long, differences array<long>")
    rows = store(rows.withColumn("excess", F.size("differences") * whole - F.col("size") * rest), folder, "differences")
    centres = rows.groupBy("area").agg(F.min_by("doc", "excess").alias("centre"), F.min("excess").alias("lowest"))
    placed = rows.join(centres, "area")
    certain = placed.where("excess + lowest <= 0").select(F.col("doc").alias("a"), F.col("centre").alias("b"))

    # The first shared difference lies so early in both that enough others can follow.
    needed = F.ceil((F.col("excess") + F.greatest("least", "lowest")) / (2 * whole))
    early = placed.select("doc", "own", "area", "size", "excess", F.size("differences").alias("n"), F.posexplode(
        F.slice("differences", F.lit(1), F.greatest(F.lit(0), F.size("differences") + 1 - F.greatest(F.lit(1), needed)).cast("int"))
    ).alias("place", "shingle"))
    largest = (
        early.groupBy("area", "shingle", "own").agg(F.count("*").alias("docs"))
        .groupBy("area", "shingle").agg(F.count("*").alias("groups"), F.max_by("own", "docs").alias("largest")).where("groups > 1").drop("groups")
    )
    early = store(early.join(largest, ["area", "shingle"]), folder, "shared-differences")
    outside = early.where("own <> largest").select("area", "shingle", *(F.col(x).alias(f"query_{x}") for x in ("doc", "own", "size", "excess", "n", "place")))
    both = F.col("excess") + F.col("query_excess")
    shared = F.ceil(both / (2 * whole))
    pairs = early.join(outside, ["area", "shingle"]).where(
        (F.col("own") != F.col("query_own")) & (both > 0) & (F.least("query_size", "size") * 100 >= F.greatest("query_size", "size") * percent)
        & (F.col("place") + shared <= F.col("n")) & (F.col("query_place") + shared <= F.col("query_n"))
    )
    pairs = store(pairs.select(F.least("query_doc", "doc").alias("a"), F.greatest("query_doc", "doc").alias("b")).distinct(), folder, "variant-pairs")
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("doc").alias(side), F.col("excess").alias(f"{side}_excess"), F.col("differences").alias(f"{side}_differences")), side)
    similar = F.size(F.array_intersect("a_differences", "b_differences")) * 2 * whole >= F.col("a_excess") + F.col("b_excess")
    return certain.union(pairs.where(similar).select("a", "b"))


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Label each document with the smallest ID in its group of similar documents.

    Returns one row per row of ``documents``: the key, ``n_shingles`` and ``component_id``.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "similar-documents")
    frequent = spark.sparkContext.broadcast(_frequent_shingles(documents, text, words))
    every = store(_shingled(documents, key, text, words, percent, frequent), folder, "prefixes")
    first = every.where("size > 0 and doc is not null").groupBy("fingerprint").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    copies = store(
        every.join(first.where("copies > 1"), "fingerprint").where("doc > first").select("doc", "first").distinct(), folder, "copies"
    )
    sets = every.where("size > 0 and doc is not null")
    repeated = spark.sparkContext.broadcast(frequent_hashes(sets, "prefix"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            kept = repeated.value(flat)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner[kept])), pa.array(flat[kept].view(np.int64))], ["doc", "shingle"])

    postings = sets.select("doc", "prefix").mapInArrow(shared, "doc long, shingle long").join(copies, "doc", "left_anti")
    postings = store(postings, folder, "postings")
    every = store(every.select("doc", "size", "profile", "unit"), folder, "sets")
    discard(spark, folder, "prefixes")
    profiles = every.where("size > 0 and doc is not null")
    as_query = profiles.select(F.col("doc").alias("query"), F.col("size").alias("query_size"), F.col("profile").alias("query_profile"), F.col("unit").alias("query_unit"))

    pivots = postings.groupBy("shingle").agg(
        F.count("*").alias("docs"), *(F.min(F.col("doc").bitwiseXOR(F.lit(x))).bitwiseXOR(F.lit(x)).alias(f"pivot{i}") for i, x in enumerate(PIVOT_ORDERS))
    ).where("docs > 1").select("shingle", "docs", F.array_distinct(F.array(*(f"pivot{i}" for i in range(len(PIVOT_ORDERS))))).alias("pivots"))
    pivots = store(pivots, folder, "pivots")
    pairs = postings.join(pivots, "shingle").select(F.explode("pivots").alias("query"), "doc").where("query <> doc")
    pairs = pairs.groupBy(F.least("query", "doc").alias("low"), F.greatest("query", "doc").alias("high")).agg(F.min("query").alias("query"))
    pairs = pairs.select("query", F.expr("if(query = low, high, low)").alias("doc"))
    pairs = pairs.join(as_query, "query").join(profiles, "doc").where(_may_be_similar(percent)).select("query", "doc")
    compared = store(pairs, folder, "pivot-pairs")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("query", "doc")).alias("doc")).distinct()
        return store(_verified(pairs, _texts(documents, key, text, wanted), words, percent), folder, f"{name}-links")

    def joined(groups: DataFrame, links: DataFrame, name: str) -> DataFrame:
        return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links), folder, name)

    nearest = store(compared.groupBy("doc").agg(F.min("query").alias("query")).select("query", "doc"), folder, "first-pairs")
    groups = connected_components(linked(nearest, "first"), folder, "first-groups")
    further = store(_apart(compared.join(nearest, ["query", "doc"], "left_anti"), groups), folder, "further-pairs")
    groups = joined(groups, linked(further, "further"), "pivot-groups")

    # In a list with at most one document that is no pivot, every pair has been compared.
    unfinished = postings.join(pivots.where("docs - size(pivots) > 1").select("shingle", "docs"), "shingle")
    placed = unfinished.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    placed = store(placed, folder, "placed")
    short = placed.where(F.col("docs") <= SHORT_LIST).drop("docs")
    largest = (
        short.groupBy("shingle", "component").agg(F.count("*").alias("docs"))
        .groupBy("shingle").agg(F.count("*").alias("groups"), F.max_by("component", "docs").alias("largest"))
        .where("groups > 1").select("shingle", "largest")
    )
    open_lists = store(short.join(largest, "shingle").join(profiles, "doc"), folder, "open-lists")
    outside = open_lists.where("component <> largest").select(
        "shingle", F.col("doc").alias("query"), F.col("component").alias("own"),
        F.col("size").alias("query_size"), F.col("profile").alias("query_profile"), F.col("unit").alias("query_unit"),
    )
    pairs = outside.join(open_lists, (outside["shingle"] == open_lists["shingle"]) & (F.col("component") != F.col("own")) & _may_be_similar(percent))
    pairs = pairs.select(F.least("query", "doc").alias("query"), F.greatest("query", "doc").alias("doc")).distinct()
    known = compared.select(F.least("query", "doc").alias("query"), F.greatest("query", "doc").alias("doc"))
    others = store(pairs.join(known, ["query", "doc"], "left_anti"), folder, "other-pairs")

    long = placed.where(F.col("docs") > SHORT_LIST)
    several = long.groupBy("shingle").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    near = store(long.join(several, "shingle").select("doc", "component", "first").distinct(), folder, "near")
    areas = connected_components(near.select(F.col("component").alias("a"), F.col("first").alias("b")), folder, "areas")
    near = near.select("doc", F.col("component").alias("node")).distinct().join(areas, "node", "left")
    near = store(near.select("doc", F.col("node").alias("own"), F.coalesce("component", "node").alias("area")), folder, "neighbours")
    sets = near.join(_texts(documents, key, text, near.select("doc")), "doc")
    links = linked(others, "other").union(_linked_by_differences(sets, folder, frequent, words, percent))
    groups = joined(groups, links, "groups")

    labels = every.select("doc", "size").join(copies, "doc", "left").withColumn("first", F.coalesce("first", "doc"))
    labels = labels.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )
    labels = store(labels, folder, "labels")
    discard(
        spark, folder, "sets", "postings", "pivots", "placed", "open-lists", "near", "neighbours", "near-sets", "differences", "shared-differences",
        "pivot-pairs", "first-pairs", "further-pairs", "other-pairs", "variant-pairs",
    )
    return labels
