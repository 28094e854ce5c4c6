"""Whitening embeddings: decorrelated components of unit variance, the strongest first.

The covariance of two dimensions follows from three variances:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So one pass adds up squares only, of every dimension
and of every sum of two, in whole numbers close to the mean; the covariances are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scanyard.llm.texts import share
from scanyard.llm.vectors import add_up, matrix, usable_vectors, whole_numbers

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
ROWS_AT_ONCE = 2_000  # their squares take about 30 MB


@dataclass
class Whitening:
    count: int  # vectors that it was fitted on
    middle: np.ndarray  # the mean of every dimension, rounded
    rest: np.ndarray  # what the rounding left: sums of the vectors less their rounded mean
    axes: np.ndarray  # one unit eigenvector a column
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance
    identity_error: float = 0.0


def _numbers(column: pa.ListArray, size: int) -> np.ndarray:
    return whole_numbers(matrix(column, size), SCALE) + SHIFT


def squares(near: np.ndarray) -> np.ndarray:
    """Squares of every dimension and of every sum of two, added over all rows.  Dimension i takes place
    (i, i) and the sum of i and j place (i, j)."""
    size = near.shape[1]
    total = np.zeros((size, size), np.int64)
    for start in range(0, len(near), ROWS_AT_ONCE):
        some = near[start:start + ROWS_AT_ONCE]
        for i in range(size):
            pairs = some[:, i + 1:] + some[:, i:i + 1]
            total[i, i + 1:] += np.einsum("ij,ij->j", pairs, pairs)
        total[np.arange(size), np.arange(size)] += np.einsum("ij,ij->j", some, some)
    return total


def covariance(count: int, rest: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Exact covariances, rounded once at the end, from ``squares`` and sums of centred values."""
    size, sums = len(rest), [int(s) for s in rest]
    variance = [Fraction(count * int(total[i, i]) - sums[i] ** 2, count ** 2) for i in range(size)]
    result = np.diag([float(v) for v in variance])
    for i in range(size):
        for j in range(i + 1, size):
            both = Fraction(count * int(total[i, j]) - (sums[i] + sums[j]) ** 2, count ** 2)
            result[i, j] = result[j, i] = float((both - variance[i] - variance[j]) / 2)
    return result


def _whitened(model: Whitening, near: np.ndarray) -> np.ndarray:
    return (near - model.rest / model.count) @ (model.axes / np.sqrt(model.variances))


def _identity_error(vectors: DataFrame, model: Whitening, size: int) -> float:
    """The largest entry of the whitened vectors' covariance matrix less the identity."""
    shared, width = share(vectors.sparkSession, model), len(model.variances)

    def measure(batch):
        white = _whitened(shared(), _numbers(batch.column(1), size) - shared().middle)
        return np.append(white.T @ white, white.sum(axis=0))

    total = add_up(vectors, measure, width * width + width, float) / model.count
    means = total[width * width:]
    found = total[:width * width].reshape(width, width) - np.outer(means, means)
    return float(np.abs(found - np.eye(width)).max(initial=0))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS, size: int = 64, row_id: str = "vec_id",
                  column: str = "embedding") -> Whitening | None:
    """The strongest components of all usable vectors; None if there are none.

    Directions in which the vectors don't vary can't be whitened and are left out.
    """
    vectors = usable_vectors(rows, size, row_id, column)
    sums = add_up(vectors, lambda b: np.append(_numbers(b.column(1), size).sum(axis=0), b.num_rows), size + 1)
    count = int(sums[size])
    if not count:
        return None
    middle = (sums[:size] + count // 2) // count
    total = add_up(vectors, lambda b: squares(_numbers(b.column(1), size) - middle).ravel(), size * size)
    rest = sums[:size] - count * middle
    entries = covariance(count, rest, total.reshape(size, size))
    variances, axes = np.linalg.eigh(entries)
    strongest = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > 1e-12 * variances.max()]
    model = Whitening(count, middle, rest, axes[:, strongest], variances[strongest],
                      variances[strongest] / max(np.trace(entries), 1e-300))
    model.identity_error = _identity_error(vectors, model, size)
    return model


def whiten(rows: DataFrame, model: Whitening | None, size: int = 64, row_id: str = "vec_id",
           column: str = "embedding") -> DataFrame:
    """``row_id``, ``deviation`` and the ``whitened`` vector of every usable row.

    ``deviation`` is the squared distance from the mean, times the squared number of vectors: a whole
    number, null where it needs over 64 bits.  Rows with a null vector, or one with null, NaN or
    infinite entries or of another length, are left out; without a model there are none.
    """
    shared = share(rows.sparkSession, model)

    def run(batches):
        for batch in batches:
            known = shared()
            near = _numbers(batch.column(1), size) - known.middle
            n, rest = known.count, sum(int(r) ** 2 for r in known.rest)
            own, crossed = np.einsum("ij,ij->i", near, near).tolist(), (near @ known.rest).tolist()
            deviation = [n * n * a - 2 * n * b + rest for a, b in zip(own, crossed)]
            white = _whitened(known, near)
            ends = np.arange(0, white.size + 1, white.shape[1]) if white.size else np.zeros(len(white) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(white.ravel()))],
                [row_id, "deviation", "whitened"])

    return usable_vectors(rows, size, row_id, column).mapInArrow(
        run, f"`{row_id}` bigint, deviation bigint, whitened array<double>")
