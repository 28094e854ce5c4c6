"""Clusters and whitening against plain versions over all vectors at once."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from scanyard.llm import centroids, jobs


def vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    usable = [r for r in rows if r.embedding and len(r.embedding) == 64 and None not in r.embedding
              and np.isfinite(r.embedding).all()]
    return [r.vec_id for r in usable], np.array([r.embedding for r in usable], np.float64)


def plain_clusters(ids, numbers, count, rounds):
    order = sorted(range(len(ids)), key=lambda i: (sha256(f"2:{'' if ids[i] is None else ids[i]}".encode()).hexdigest(),
                                                   numbers[i].tolist()))
    centres = numbers[order[:count]]
    for moves in range(rounds + 1):
        distance = ((numbers[:, None] - centres) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if moves < rounds:
            centres = np.array([numbers[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else c
                                for k, c in enumerate(centres)])
    return cluster, distance.min(axis=1), centres


@pytest.mark.parametrize("chunk", [50_000, 7])
def test_clusters_equal_comparing_every_vector_with_every_centre(spark, folder, monkeypatch, chunk):
    monkeypatch.setattr(centroids, "CHUNK", chunk)
    ids, raw = vectors(spark, folder)
    cluster, distance, centres = plain_clusters(ids, np.floor(raw * 256).astype(int), 40, 5)
    want = [(i, k, d, distance[cluster == k].sum(), distance.sum(), sha256(",".join(map(str, centres[k])).encode()).hexdigest())
            for i, k, d in zip(ids, cluster.tolist(), distance.tolist())]
    got = [tuple(r) for r in jobs.clustered_vectors(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted([tuple(map(lambda x: getattr(x, "item", lambda: x)(), w)) for w in want], key=repr)


def test_whitened_vectors_have_unit_covariance_along_the_eigenvectors(spark, folder):
    ids, raw = vectors(spark, folder)
    numbers = np.floor(raw * 64).astype(np.int64) + 1_000_000
    rows = jobs.whitened_vectors(spark, folder).collect()
    n, sums = len(ids), numbers.sum(axis=0)
    assert len(rows) == 32 * n and {r.n for r in rows} == {n}
    assert sorted(((r.vec_id, r.deviation) for r in rows if r.component == 1), key=repr) == \
        sorted(zip(ids, (((n * numbers - sums) ** 2).sum(axis=1)).tolist()), key=repr)
    eigenvalues, axes = np.linalg.eigh(np.cov(numbers.T, bias=True))
    centred = numbers - numbers.mean(axis=0)
    for k in range(1, 33):
        own = [r for r in rows if r.component == k]
        assert own[0].explained == pytest.approx(eigenvalues[-k] / eigenvalues.sum(), rel=1e-6)
        assert own[0].identity_error < 1e-6
        # Either sign of an eigenvector is right.
        want = np.abs(centred @ axes[:, -k] / np.sqrt(eigenvalues[-k]))
        assert np.allclose(sorted(abs(r.whitened) for r in own), sorted(want), atol=1e-5)


def test_vectors_that_never_vary_have_nothing_to_whiten(spark, tmp_path):
    spark.createDataFrame([(1, [0.5] * 64)] * 3, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_vectors(spark, str(tmp_path)).count() == 0
    assert {(r.cluster, r.distance, r.inertia) for r in jobs.clustered_vectors(spark, str(tmp_path)).collect()} == {(0, 0, 0)}
