"""Clusters from heaps against plain k-means over every vector."""

from __future__ import annotations

import hashlib
import os

import numpy as np

from commentlab.llm import heap_clustering
from commentlab.llm.heap_clustering import CLUSTERS, DIMENSIONS, ROUNDS, cluster_vectors, embedding_clusters


def plain_k_means(points, centroids, rounds):
    for at in range(rounds + 1):
        squares = np.array([[int(((p - c) ** 2).sum()) for c in centroids] for p in points])
        nearest = squares.argmin(1)
        if at < rounds:
            centroids = np.array(
                [points[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else old for c, old in enumerate(centroids)]
            )
    return nearest, squares.min(1), centroids


def test_heaps_give_the_clusters_of_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(heap_clustering, "BLOCK", 37)
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.integers(-4, 5, (300, 3)), np.tile([[2, -1, 3]], (100, 1))])
    # Two equal centroids, and one so far away that it keeps no points.
    start = np.array([[2, 0, 0], [2, 0, 0], [-3, 1, 1], [900, 900, 900], [0, 0, -4]])
    rows = [(None if i % 50 == 0 else i % 350, p.tolist()) for i, p in enumerate(points)]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, "id int, point array<long>"), start, rounds=6)
    nearest, squares, want = plain_k_means(points, start, 6)
    assert centroids.tolist() == want.tolist()
    key = lambda row: (row[0] is not None, row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((r[0], int(c), int(d)) for r, c, d in zip(rows, nearest, squares)), key=key)


def write_vectors(spark, path, rows):
    # A column of the result's name must not get in the way.
    table = spark.createDataFrame([(i, v, -1) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    table.write.parquet(os.path.join(path, "embeddings.parquet"))


def test_the_job_leaves_broken_vectors_out(spark, tmp_path):
    rng = np.random.default_rng(7)
    good = [(i, rng.normal(0, 0.2, DIMENSIONS).astype("f4").tolist()) for i in range(200)]
    filled = [0.5] * (DIMENSIONS - 1)
    broken = [None, [], filled, [*filled, None], [*filled, float("nan")], [*filled, float("inf")], [*filled, 0.1, 0.1]]
    write_vectors(spark, str(tmp_path), good + [(1000 + i, v) for i, v in enumerate(broken)])
    points = np.floor(np.array([v for _, v in good], float) * 64).astype(int)
    first = sorted(range(200), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:CLUSTERS]
    nearest, squares, centroids = plain_k_means(points, points[first], ROUNDS)
    rows = embedding_clusters(spark, str(tmp_path)).collect()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert sorted(map(tuple, rows)) == [
        (i, c, d, int(squares[nearest == c].sum()), int(squares.sum()), digest[c]) for i, (c, d) in enumerate(zip(nearest.tolist(), squares.tolist()))
    ]


def test_few_vectors_and_none(spark, tmp_path):
    write_vectors(spark, str(tmp_path / "few"), [(1, [0.0] * DIMENSIONS), (2, [0.0] * DIMENSIONS), (3, [1.0] * DIMENSIONS)])
    assert {r.distance for r in embedding_clusters(spark, str(tmp_path / "few")).collect()} == {0}
    write_vectors(spark, str(tmp_path / "none"), [])
    assert embedding_clusters(spark, str(tmp_path / "none")).collect() == []
