"""Training of the severity network with a record of every pass.

Spark's own classifier gives back only the finished network. Here the optimizer (L-BFGS with a strong Wolfe line search,
as there) runs over one Spark job per evaluation: every task sums loss and gradient over its rows, batch by batch, and
only one number per weight reaches the driver. The network's quality after a pass comes from the same job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMORY = 10  # earlier passes from which the optimizer learns the curvature
MOST_TRIALS = 10
ENOUGH_DECREASE, ENOUGH_FLATTENING = 1e-4, 0.9


@dataclass
class Evaluation:
    weights: np.ndarray
    loss: float
    accuracy: float
    gradient: np.ndarray


def network_sums(weights: np.ndarray, layers: Sequence[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of rows, summed cross-entropy, rows classified right, and the summed gradient."""
    parts, start = [], 0
    for inputs, outputs in zip(layers, layers[1:]):
        end = start + inputs * outputs
        parts.append((weights[start:end].reshape(inputs, outputs), weights[end:end + outputs]))
        start = end + outputs
    values = [x]
    for matrix, bias in parts[:-1]:
        values.append(0.5 + 0.5 * np.tanh(0.5 * (values[-1] @ matrix + bias)))
    scores = values[-1] @ parts[-1][0] + parts[-1][1]
    scores -= scores.max(axis=1, keepdims=True)
    logs = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    rows = np.arange(len(y))
    error = np.exp(logs)
    right = (error.argmax(axis=1) == y).sum()
    error[rows, y] -= 1
    gradient = []
    for (matrix, _), value in zip(reversed(parts), reversed(values)):
        gradient += [error.sum(axis=0), (value.T @ error).ravel()]
        error = (error @ matrix.T) * value * (1 - value)
    return np.concatenate([[len(y), -logs[rows, y].sum(), right], *reversed(gradient)])


def evaluate(rows: DataFrame, layers: Sequence[int], weights: np.ndarray) -> Evaluation:
    """The network's mean loss, accuracy and gradient over all ``rows``: ``features`` as arrays and ``label``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 + len(weights))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, layers[0])
            total += network_sums(weights, layers, x, batch.column(1).to_numpy(zero_copy_only=False).astype(int))
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

    sums = rows.select("features", "label").mapInArrow(add_up, "sums array<double>").select(F.posexplode("sums"))
    found = sums.groupBy("pos").agg(F.sum("col").alias("total")).toPandas().sort_values("pos")["total"].to_numpy()
    count, loss, right = found[:3]
    return Evaluation(weights, loss / count, right / count, found[3:] / count)


def _direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Where the minimum lies by the gradient and the curvature that earlier steps showed."""
    way, shares = -gradient, []
    for step, change in reversed(steps):
        shares.append(step @ way / (step @ change))
        way = way - shares[-1] * change
    if steps:
        step, change = steps[-1]
        way = way * (step @ change) / (change @ change)
    for (step, change), share in zip(steps, reversed(shares)):
        way = way + (share - change @ way / (step @ change)) * step
    return way


def _line_search(measure: Callable[[np.ndarray], Evaluation], start: Evaluation, way: np.ndarray, length: float) -> Evaluation | None:
    """A point on the way where the loss is low and flat enough; none if the trials don't find one."""
    slope = start.gradient @ way

    def trial(t: float) -> tuple[float, float, float, Evaluation]:
        at = measure(start.weights + t * way)
        return t, at.loss, at.gradient @ way, at

    def too_high(t: float, loss: float) -> bool:
        return loss > start.loss + ENOUGH_DECREASE * t * slope

    low, high = (0.0, start.loss, slope, start), None
    for number in range(MOST_TRIALS):
        here = trial(length)
        if not np.isfinite(here[1]):
            length /= 2
        elif too_high(*here[:2]) or (number and here[1] >= low[1]):
            high = here
            break
        elif abs(here[2]) <= ENOUGH_FLATTENING * abs(slope):
            return here[3]
        elif here[2] >= 0:
            low, high = here, low
            break
        else:
            low, length = here, length * 1.5
    for _ in range(MOST_TRIALS if high else 0):
        (a, loss_a, slope_a, _), (b, loss_b, slope_b, _) = low, high
        bend = slope_a + slope_b - 3 * (loss_a - loss_b) / (a - b)
        root = np.copysign(np.sqrt(max(bend * bend - slope_a * slope_b, 0.0)), b - a)
        share = 1 - (slope_b + root - bend) / ((slope_b - slope_a + 2 * root) or 1.0)
        here = trial(a + min(max(share, 0.1), 0.9) * (b - a))  # the minimum of a cubic through both ends
        if too_high(*here[:2]) or here[1] >= low[1]:
            high = here
        elif abs(here[2]) <= ENOUGH_FLATTENING * abs(slope):
            return here[3]
        else:
            low, high = here, low if here[2] * (b - a) >= 0 else high
    return low[3] if low[3] is not start else None


def training_passes(measure: Callable[[np.ndarray], Evaluation], weights: np.ndarray, passes: int) -> Iterator[Evaluation]:
    """The network after each of ``passes`` passes. Where no pass can improve it further, it stays as it is."""
    now, steps = measure(weights), []
    for _ in range(passes):
        found = None
        while found is None and now.gradient.any():
            way = _direction(now.gradient, steps)
            found = _line_search(measure, now, way, 1.0 if steps else 1 / np.linalg.norm(way))
            if not steps:
                break
            steps = steps if found else []
        if found:
            step, change = found.weights - now.weights, found.gradient - now.gradient
            steps = [*steps, (step, change)][-MEMORY:] if step @ change > 0 else []
            now = found
        yield now


def starting_weights(network: MultilayerPerceptronClassifier, rows: DataFrame) -> np.ndarray:
    """The weights with which Spark would start to train ``network``."""
    return network.copy({network.maxIter: 0}).fit(rows.limit(1)).weights.toArray()


def with_weights(network: MultilayerPerceptronClassifier, rows: DataFrame, weights: np.ndarray) -> MultilayerPerceptronClassificationModel:
    """``network`` as a trained model with these weights."""
    return network.copy({network.maxIter: 0, network.initialWeights: Vectors.dense(weights)}).fit(rows.limit(1))
