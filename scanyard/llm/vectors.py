"""Embedding vectors inside Spark tasks, as exact whole numbers.

Scaled and rounded down, components are integers, whose sums and squares don't depend on the order in
which tasks add them up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Squared distances of integers up to this size still fit 64 bits, summed over 1,000 dimensions.
LARGEST = 1 << 25


def usable_vectors(rows: DataFrame, size: int, row_id: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``_id`` and ``_vector`` of the rows whose vector has ``size`` entries, none null, NaN or infinite."""
    vector = F.col(f"`{column}`").cast("array<double>")
    odd = F.exists("_vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.select(F.col(f"`{row_id}`").cast("bigint").alias("_id"), vector.alias("_vector")) \
        .where((F.size("_vector") == size) & ~odd)


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down.  Raises where exact sums would need over 64 bits."""
    scaled = np.floor(vectors * scale)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a vector component is larger than {LARGEST / scale:.0f}")
    return scaled.astype(np.int64)


def add_up(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], width: int, kind: type = np.int64) -> np.ndarray:
    """The sum over all rows of ``measure(batch)``, an array of ``width`` numbers; tasks send only sums."""
    def run(batches):
        total = np.zeros(width, kind)
        for batch in batches:
            if batch.num_rows:
                total += measure(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["place", "total"])

    number = "bigint" if kind is np.int64 else "double"
    summed = rows.mapInArrow(run, f"place bigint, total {number}").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(width, kind)
    result[summed["place"].to_numpy()] = summed["total"].to_numpy()
    return result
