"""Clusters of vectors around centroids, in exact integers.

Every round assigns each vector to its nearest centroid and moves the centroids to the rounded-down
mean of their vectors. The nearest centroid is found by an equal-average equal-variance search:
the centroids are sorted by the mean of their components and visited outward from the vector's own
mean. The squared distance is never below the part that the two means differ by, nor below that
part plus the difference of the two deviations. The first bound ends a vector's search, the second
skips a centroid. What remains is measured exactly.

Only the centroids and one sum per cluster and component pass through Spark's driver, however many vectors
there are. Vectors never move between tasks.

Defined results for odd rows: vectors that are null, of another length, or hold null or non-finite
components take no part. A row without an ID is assigned like others but is never a first
centroid. Rows that repeat an ID are vectors of their own. With fewer vectors than clusters each
vector is a centroid. Ties go to the centroid with the smaller number. Distances must stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.vectors import all_finite, as_matrix

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
WIDTH = 64
SLACK = 1e-6  # rounding error that bounds may have, as a share of the squared lengths


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and their squared distance; rows are vectors of whole numbers."""
    width = vectors.shape[1]

    def moments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total, squares = rows.sum(axis=1), (rows * rows).sum(axis=1)
        return total, np.sqrt(np.maximum(width * squares - total * total, 0)), squares

    (total, spread, squares), (c_total, c_spread, c_squares) = moments(vectors), moments(centroids)
    by_mean = np.argsort(c_total, kind="stable")
    outward = by_mean[np.argsort(np.abs(total[:, None] - c_total[by_mean]), axis=1, kind="stable")]
    cluster, distance = np.full(len(vectors), len(centroids)), np.full(len(vectors), np.inf)
    open_rows = np.arange(len(vectors))
    for step in range(len(centroids)):
        at = outward[open_rows, step]
        reach = distance[open_rows] + SLACK * (squares[open_rows] + c_squares[at])
        means_apart = (total[open_rows] - c_total[at]) ** 2 / width
        near = means_apart <= reach
        open_rows, at, reach, means_apart = open_rows[near], at[near], reach[near], means_apart[near]
        near = means_apart + (spread[open_rows] - c_spread[at]) ** 2 / width <= reach
        rows, at = open_rows[near], at[near]
        found = ((vectors[rows] - centroids[at]) ** 2).sum(axis=1)
        better = (found < distance[rows]) | ((found == distance[rows]) & (at < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = at[better], found[better]
    return cluster, distance


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = WIDTH, clusters: int = CLUSTERS,
    rounds: int = ROUNDS, scale: int = SCALE, seed: int = 1,
) -> tuple[DataFrame, list[list[int]]]:
    """Assign every vector of ``width`` components to one of ``clusters`` centroids.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors with the smallest
    SHA-256 of ``seed:ID``. Returns the key, ``cluster`` and ``distance`` (squared) of each vector, and the centroids.
    """
    rows = vectors.where(all_finite(vector) & (F.size(vector) == width)).select(F.col(key).alias("id"), F.col(vector).alias("vector"))

    def whole_numbers(column: pa.Array) -> np.ndarray:
        return np.floor(as_matrix(column, width) * scale)

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").orderBy(draw, "vector").limit(clusters).select("vector").toArrow()["vector"].combine_chunks()
    centroids = whole_numbers(first)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), width), np.int64)
        for batch in batches:
            numbers = whole_numbers(batch.column(0))
            cluster, _ = nearest_centroids(numbers, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(totals, cluster, numbers.astype(np.int64))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(totals[used].tolist(), pa.list_(pa.int64()))],
            ["cluster", "vectors", "totals"],
        )

    for _ in range(rounds if len(centroids) else 0):
        parts = rows.select("vector").mapInArrow(sums, "cluster int, vectors long, totals array<long>")
        merged = parts.select("cluster", "vectors", F.posexplode("totals").alias("at", "total")).groupBy("cluster", "at").agg(
            F.sum("vectors").alias("vectors"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        )
        centroids = centroids.copy()
        for cluster, at, count, total in merged.collect():
            centroids[cluster, at] = int(total) // count

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(whole_numbers(batch.column(1)), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance.astype(np.int64))], ["id", "cluster", "distance"]
            )

    id_type = rows.schema["id"].dataType.simpleString()
    assigned = rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
    return assigned.withColumnRenamed("id", key), centroids.astype(np.int64).tolist()
