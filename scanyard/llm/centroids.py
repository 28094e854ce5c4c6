"""Clustering vectors around centroids, with dictionaries of subvectors.

Vectors are stored in chunks.  In a chunk, every block of neighbouring dimensions has a dictionary of
its distinct subvectors, and a vector is one code per block; nothing is lost.  A round computes
the squared distance of every distinct subvector to the same part of all centroids once, and a vector's
distance is the sum over its codes.  Only the centroids and their sums pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.llm.texts import share
from scanyard.llm.vectors import add_up, matrix, usable_vectors, whole_numbers
from scanyard.session import materialize

SCALE = 256
BLOCK = 2  # dimensions in a subvector
CHUNK = 50_000  # vectors that share dictionaries, so that a code fits 16 bits


def _encoded(ids: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
    words, codes = [], []
    for start in range(0, vectors.shape[1], BLOCK):
        part = vectors[:, start:start + BLOCK]
        key = part @ (1 << 27 * np.arange(part.shape[1]))  # components are below 2**26, so keys differ
        _, first, code = np.unique(key, return_index=True, return_inverse=True)
        words.append(part[first].astype("<i4").tobytes())
        codes.append(code.astype("<u2").tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([words]), pa.array([codes])], ["ids", "words", "codes"])


def encode_vectors(rows: DataFrame, size: int = 64, row_id: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The usable vectors of ``rows`` as a stored table of chunks."""
    def run(batches):
        ids, vectors, held = [], [], 0
        for batch in batches:
            ids.append(batch.column(0))
            vectors.append(whole_numbers(matrix(batch.column(1), size), SCALE))
            held += batch.num_rows
            while held >= CHUNK:
                every, numbers = pa.concat_arrays(ids), np.concatenate(vectors)
                yield _encoded(every[:CHUNK], numbers[:CHUNK])
                ids, vectors, held = [every[CHUNK:]], [numbers[CHUNK:]], held - CHUNK
        if held:
            yield _encoded(pa.concat_arrays(ids), np.concatenate(vectors))

    usable = usable_vectors(rows, size, row_id, column)
    return materialize(usable.mapInArrow(run, "ids array<bigint>, words array<binary>, codes array<binary>"), "encoded-vectors")


def _chunks(batch: pa.RecordBatch):
    """For each chunk its ids, and for each block the distinct subvectors and the vectors' codes."""
    for chunk in batch.to_pylist():
        parts = []
        for words, codes in zip(chunk["words"], chunk["codes"]):
            codes = np.frombuffer(codes, "<u2")
            parts.append((np.frombuffer(words, "<i4").astype(np.int64).reshape(int(codes.max()) + 1, -1), codes))
        yield chunk["ids"], parts


def nearest(parts: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    total = np.zeros((len(parts[0][1]), len(centroids)), np.int64)
    start = 0
    for words, codes in parts:
        part = centroids[:, start:start + words.shape[1]]
        start += words.shape[1]
        total += ((words[:, None, :] - part) ** 2).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cluster)), cluster]


def first_centroids(rows: DataFrame, count: int, seed: str, size: int = 64, row_id: str = "vec_id",
                    column: str = "embedding") -> np.ndarray:
    """The ``count`` usable vectors whose ids come first when hashed after ``seed``; all if there are fewer."""
    name = F.concat(F.lit(seed), F.coalesce(F.col("_id").cast("string"), F.lit("")))
    drawn = usable_vectors(rows, size, row_id, column).orderBy(F.sha2(name, 256), "_vector").limit(count).collect()
    return whole_numbers(np.array([r["_vector"] for r in drawn]).reshape(-1, size), SCALE)


def move_centroids(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean, rounded down, of the vectors nearest to each centroid; centroids without any stay."""
    count, size = centroids.shape
    shared = share(encoded.sparkSession, centroids)

    def measure(batch):
        total = np.zeros((count, size + 1), np.int64)
        for _, parts in _chunks(batch):
            cluster, _ = nearest(parts, shared())
            vectors = np.concatenate([words[codes] for words, codes in parts], axis=1)
            order = np.argsort(cluster, kind="stable")
            held, first = np.unique(cluster[order], return_index=True)
            total[held, :size] += np.add.reduceat(vectors[order], first)
            total[:, size] += np.bincount(cluster, minlength=count)
        return total.ravel()

    sums = add_up(encoded, measure, count * (size + 1)).reshape(count, size + 1)
    held = sums[:, size:] > 0
    return np.where(held, sums[:, :size] // np.where(held, sums[:, size:], 1), centroids)


def fit_centroids(encoded: DataFrame, centroids: np.ndarray, rounds: int = 5) -> np.ndarray:
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(encoded, centroids)
    return centroids


def assign_clusters(encoded: DataFrame, centroids: np.ndarray, row_id: str = "vec_id") -> DataFrame:
    """``row_id``, ``cluster`` and the squared ``distance`` to its centroid, for every encoded vector.

    Rows with a null vector, or one with null, NaN or infinite entries or of another length, were left
    out when encoding.  Repeated rows are each returned.  Without vectors the result is empty.
    """
    shared = share(encoded.sparkSession, centroids)

    def run(batches):
        for batch in batches:
            for ids, parts in _chunks(batch):
                cluster, distance = nearest(parts, shared())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 [row_id, "cluster", "distance"])

    return encoded.mapInArrow(run, f"`{row_id}` bigint, cluster int, distance bigint")
