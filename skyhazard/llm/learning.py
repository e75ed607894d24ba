"""Shared utilities for the linear classifiers: bounded training samples, sparse matrix products and L-BFGS."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.llm.texts import map_texts

# Number of feature hashing buckets, which bounds the size of a model and of each example.
NUM_BUCKETS = 2**20

# A text's sparse feature vector as (bucket indices, values).
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with one row per example and one column per non-empty bucket.

    ``columns`` and ``values`` store the entries in row-major order, and ``lengths`` holds each row's entry count.
    """

    buckets: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        return self._row_sums(weights[self.columns] * self.values)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product ``X.T @ row_weights``."""
        sums = np.zeros(len(self.buckets))
        np.add.at(sums, self.columns, row_weights.repeat(self.lengths) * self.values)
        return sums

    def only(self, col_mask: np.ndarray) -> "SparseRows":
        """Return the columns selected by a boolean mask."""
        mask = col_mask[self.columns]
        columns = (np.cumsum(col_mask, dtype=np.int32) - 1)[self.columns[mask]]
        return SparseRows(
            self.buckets[col_mask],
            self._row_sums(mask).astype(int),
            columns,
            self.values[mask],
        )

    def by_bucket(self, weights: np.ndarray) -> np.ndarray:
        """Expand per-column weights into a dense vector indexed by bucket."""
        dense = np.zeros(NUM_BUCKETS, np.float32)
        dense[self.buckets] = weights
        return dense

    def _row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            entries, (np.cumsum(self.lengths) - self.lengths)[non_empty]
        )
        return sums


def count_buckets(*hashes: np.ndarray) -> Features:
    """Map feature hashes to buckets and return the distinct buckets with their counts."""
    return np.unique(
        (np.concatenate(hashes) % NUM_BUCKETS).astype(np.int32), return_counts=True
    )


def sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by hash, so the result is deterministic regardless of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(limit)


def collect_examples(
    docs: DataFrame,
    sampled_labels: DataFrame,
    extract_features: Callable[[bytes], Features],
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and targets for a ``sample`` of ``(doc_id, target)``, deduplicated by id and text per target."""
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = (
        texts.groupBy("doc_id", "target")
        .agg(F.min("text").alias("text"))
        .select("target", "text")
        .distinct()
    )
    features = map_texts(
        F.col("text"),
        extract_features,
        "struct<buckets: array<int>, values: array<float>>",
    )
    examples = texts.select(
        "target",
        F.xxhash64("target", "text").alias("order"),
        features.alias("features"),
    )
    table = examples.select("target", "order", "features.*").toArrow().sort_by("order")
    buckets, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("buckets", "values")
    )
    used = np.zeros(NUM_BUCKETS, bool)
    used[buckets] = True
    columns = (np.cumsum(used, dtype=np.int32) - 1)[buckets]
    lengths = pc.list_value_length(table["buckets"]).to_numpy()
    return (
        SparseRows(np.flatnonzero(used), lengths, columns, values),
        table["target"].to_numpy(),
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a smooth objective that returns ``(value, gradient)``, using L-BFGS with backtracking line search."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        while (slope := step @ gradient) < -1e-9:
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * slope:
                break
            step = step / 4
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
