"""Clusters, hard negatives and exact copies against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.llm.centroids import cluster_vectors, nearest_centroids
from crashlake.llm.exact_copies import group_exact_copies
from crashlake.llm.hard_negatives import mine_hard_negatives

ODD_VECTORS = [None, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4]


def whole(vectors: list, scale: int) -> np.ndarray:
    return np.floor(scale * np.array(vectors, np.float32).astype(float)).astype(int)


@pytest.mark.parametrize("spread", [1, 1000])
def test_search_finds_the_nearest_centroid(spread):
    draw = np.random.default_rng(3)
    vectors, centroids = (draw.integers(-spread, spread + 1, (n, 6)).astype(float) for n in (500, 40))
    centroids[7] = centroids[3]  # a tie
    apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = nearest_centroids(vectors, centroids)
    assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_match_plain_rounds(spark):
    draw = np.random.default_rng(4)
    vectors = [*draw.normal(size=(200, 4)).tolist(), *[[0.5] * 4] * 100]
    table = [*enumerate(vectors), *((900 + i, x) for i, x in enumerate([*ODD_VECTORS, [1.0] * 5, []]))]
    rows = spark.createDataFrame(table, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("?")).repartition(5)
    found, centroids = cluster_vectors(rows, width=4, clusters=6)

    numbers = whole(vectors, 64)
    first = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]
    want = numbers[first].copy()
    for _ in range(3):
        nearest = ((numbers[:, None] - want) ** 2).sum(axis=2).argmin(axis=1)
        for i in set(nearest.tolist()):
            want[i] = numbers[nearest == i].sum(axis=0) // (nearest == i).sum()
    apart = ((numbers[:, None] - want) ** 2).sum(axis=2)
    assert centroids == want.tolist()
    assert {tuple(x) for x in found.collect()} == {(i, int(x.argmin()), int(x.min())) for i, x in enumerate(apart)}


def test_clusters_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.5])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(rows, width=2, scale=2)
    assert len(centroids) == 1 and {x.vec_id for x in found.collect()} == {1, None}
    found, centroids = cluster_vectors(rows.limit(0), width=2)
    assert (found.count(), centroids) == (0, [])


@pytest.mark.parametrize("anchor_bytes", [1 << 20, 1 << 7])
def test_hard_negatives_match_scoring_all(spark, anchor_bytes):
    draw = np.random.default_rng(6)
    vectors = (draw.normal(size=(300, 12)) + 0.7).tolist()
    vectors[20:40] = [vectors[20]] * 20  # ties
    labels = draw.integers(0, 3, 300).tolist()
    table = [*zip(range(300), labels, vectors), (50, labels[50], vectors[50]), (901, None, vectors[1]), (None, 1, vectors[1])]
    table += [(910 + i, 1, x) for i, x in enumerate(ODD_VECTORS)]
    rows = spark.createDataFrame(table, "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("?")).repartition(3)
    found = mine_hard_negatives(rows, F.col("vec_id") % 25 == 0, anchor_bytes=anchor_bytes)

    numbers, want = whole(vectors, 256), set()
    for anchor in range(0, 300, 25):
        scores = numbers @ numbers[anchor]
        order = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            window = [i for i in order if labels[i] != labels[anchor] and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            want |= {(anchor, positive, rank, i, int(scores[positive]), int(scores[i])) for rank, i in enumerate(window[:5], 1)}
    assert want and {tuple(x) for x in found.collect()} == want


def test_hard_negatives_without_anchors(spark):
    rows = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(rows, F.lit(False)).count() == 0
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_exact_copies_match_plain_grouping(spark):
    start = "The same long beginning of a text, longer than the part that is compared first. "
    texts = [None, "", "a", "A", "b", "Ä", "ä", "straße", "STRAßE", f"{start}x", f"{start}y", f"{start}x".upper(), *["often"] * 50]
    table = [*enumerate(texts), (3, "A"), (None, "b"), (None, "alone")]
    rows = spark.createDataFrame(table, "doc_id long, text string").withColumn("length", F.lit("?")).repartition(4)
    found = [tuple(x) for x in group_exact_copies(rows, digest_all=True).collect()]

    groups: dict[bytes, list] = {}
    for key, text in table:
        groups.setdefault((text or "").encode().lower(), []).append(key)
    want = []
    for text, keys in groups.items():
        stays = max((x for x in keys if x is not None), default=None)
        rest = [x for x in keys]
        rest.remove(stays)
        digest = hashlib.sha256(text).hexdigest()
        want += [(stays, stays, len(keys), True, digest), *((x, stays, len(keys), False, digest) for x in rest)]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert group_exact_copies(rows.limit(0)).count() == 0
    needed = group_exact_copies(rows).where("text_sha256 is not null")
    assert needed.count() < len(table)
