"""Centroid clustering against plain loops."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from folio.llm import centroid_clustering

VECTORS = "vec_id long, embedding array<float>"


def _plain(vectors, k, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [p for _, p in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, p in kept:
            groups.setdefault(nearest(p)[1], []).append(p)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return sorted((i, nearest(p)[1], nearest(p)[0]) for i, p in kept), centroids


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_clusters_equal_plain_loops(spark, spread):
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(6)]
    vectors = [(i, [float(np.float32(c + rng.gauss(0, spread))) for c in rng.choice(centres)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(100)]  # many equal vectors, so equal centroids too
    vectors += [(7, vectors[7][1]), (900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 0.0, 0.0]), (904, [math.nan] * 4), (905, [math.inf] * 4)]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], f"{VECTORS}, cluster int").repartition(3)
    found, centroids = centroid_clustering.cluster(table, k=9, rounds=5, size=4)
    want, means = _plain(vectors, 9, 5, 4)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert centroids.tolist() == means


def test_bounds_spare_most_distances_of_separate_groups():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (20, 64))
    points = np.repeat(centres, 50, 0) + rng.integers(-9, 10, (1000, 64))
    pivots, centroids = points[::50], centres
    model = centroid_clustering.Centroids(centroids, pivots)
    gaps = np.sqrt(np.square(points[:, None] - centroids[None]).sum(2))
    low = model.bounds(np.sqrt(np.square(points[:, None] - pivots[None]).sum(2)).astype(np.float32))
    assert (low <= gaps).all()
    assert (low <= gaps.min(1)[:, None]).mean() < 0.06


def test_few_or_no_vectors(spark):
    none = centroid_clustering.cluster(spark.createDataFrame([], VECTORS), size=2)[0]
    assert none.count() == 0
    one = centroid_clustering.cluster(spark.createDataFrame([(1, [0.5, -0.001]), (1, [0.5, -0.001])], VECTORS), size=2)
    assert [tuple(r) for r in one[0].collect()] == [(1, 0, 0), (1, 0, 0)] and one[1].tolist() == [[128, -1]] * 2
