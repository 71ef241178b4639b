"""Clusters against a plain k-means that measures every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from cardrisk.llm.clustering import cluster_vectors, nearest_centroids, whole_vectors


def slow_clusters(rows, k, rounds):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in rows[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[v for _, v in rows if near(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    placed = [(i, *near(v)) for i, v in rows]
    inertia = {n: sum(d for _, d, m in placed if m == n) for n in range(k)}
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return sorted((i, n, d, inertia[n], sum(inertia.values()), digest(centroids[n])) for i, d, n in placed)


def test_search_visits_every_centroid_that_can_win():
    rng = np.random.default_rng(2)
    for spread in (1, 4, 50):
        centroids = rng.integers(-spread, spread + 1, (40, 3))
        vectors = rng.integers(-spread, spread + 1, (500, 3))
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, found = nearest_centroids(vectors, centroids)
        assert (nearest == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def test_clusters_equal_plain_kmeans(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(400, 6)).round(1).tolist())]
    rows += [(3, rows[3][1]), (3, rows[3][1]), (500, [0.0] * 6), (501, [0.0] * 6)]
    odd = [(600, None), (601, []), (602, [1.0] * 5), (603, [None] + [1.0] * 5), (604, [float("nan")] * 6), (605, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int, vector string")
    whole = [(i, [math.floor(8 * x) for x in v]) for i, v in rows]
    for k, rounds in ((16, 3), (3, 0)):
        found = cluster_vectors(whole_vectors(table, size=6, scale=8), clusters=k, rounds=rounds)
        assert sorted(map(tuple, found.collect())) == slow_clusters(whole, k, rounds)


def test_fewer_vectors_than_clusters(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, [9, 9])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, cluster_vectors(table).collect())) == slow_clusters([tuple(r) for r in table.collect()], 16, 3)
    assert cluster_vectors(table.limit(0)).collect() == []
