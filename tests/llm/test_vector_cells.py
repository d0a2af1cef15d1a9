"""Clusters of vectors against k-means in plain Python over all full vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tablekit.llm.vector_cells import Intervals, clustered


def plain_k_means(vectors: dict[int, list[int]], k: int, rounds: int):
    starts = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in starts]

    def assign():
        away = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in vectors.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in away.items()}

    for _ in range(rounds):
        groups = [[vectors[i] for i, (c, _) in assign().items() if c == j] for j in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return assign(), centroids


def test_same_clusters_as_plain_k_means(spark):
    rnd = random.Random(4)
    middles = [[rnd.uniform(-0.3, 0.3) for _ in range(6)] for _ in range(5)]
    rows = [(i, [m + rnd.gauss(0, 0.1) for m in rnd.choice(middles)]) for i in range(600)]
    rows += [(1000 + i, [0.125] * 6) for i in range(200)] + [(2000, [0.0] * 6), (2001, [60.0] * 6)]
    bad = [(3000, None), (3001, []), (3002, [0.1] * 5), (3003, [0.1] * 7), (3004, [0.1] * 5 + [None]),
           (3005, [math.nan] * 6), (3006, [math.inf] + [0.0] * 5), (3007, [1e9] * 6)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").selectExpr("*", "1 AS full", "2 AS cells")
    members, clusters = clustered(df.repartition(5), k=5, rounds=10, size=6)
    want, centroids = plain_k_means({i: [math.floor(x * 1024) for x in v] for i, v in rows}, 5, 10)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == want
    got = {r.cluster: r for r in clusters.collect()}
    assert set(got) == {c for c, _ in want.values()}
    for c, r in got.items():
        assert r.centroid == centroids[c] and r.inertia == sum(d for own, d in want.values() if own == c)
    none, no_clusters = clustered(df.where("vec_id >= 3000"), size=6)
    assert none.count() == 0 and no_clusters.count() == 0


def test_intervals_never_name_a_wrong_centroid():
    rnd = np.random.default_rng(1)
    vectors = np.rint(rnd.normal(0, 100, (3000, 8))).astype(np.int64)
    centroids = np.concatenate([vectors[:4] // 2, vectors[:1] // 2])  # the last equals the first
    width, low = np.full(8, 4), np.full(8, -512)
    told = Intervals(low, width, centroids).cluster(np.clip((vectors - low) // width, 0, 255).astype(np.uint8))
    right = np.array([((v - centroids) ** 2).sum(1).argmin() for v in vectors])
    assert ((told == right) | (told < 0)).all() and (told >= 0).mean() > 0.8
