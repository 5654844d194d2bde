"""Clusters against a plain version, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm.centroids import LARGEST, Centroids, cluster_vectors, with_inertia

VECTOR = "vec_id bigint, embedding array<double>"


def plain(rows, clusters, rounds, length, scale=64):
    good = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(good, key=key)[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in good:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    return Counter((i, near(v)[1], near(v)[0], tuple(centroids[near(v)[1]])) for i, v in good)


def vectors(length, n, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (6, length))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.4, length)).tolist()) for i in range(n)]
    odd = [None, [], [1.0] * (length - 1), [1.0] * (length + 1), [None] + [0.5] * (length - 1), [math.nan] * length, [-math.inf] + [0.0] * (length - 1)]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)] + [(2000 + i, [0.0] * length) for i in range(9)] + [(3, rows[3][1]), (None, rows[4][1])]


@pytest.mark.parametrize("length, clusters, rounds", [(3, 5, 3), (8, 16, 2), (2, 1, 1), (4, 500, 1)])
def test_clusters_equal_the_plain_version(spark, length, clusters, rounds):
    rows = vectors(length, 150)
    table = spark.createDataFrame(rows, VECTOR).withColumn("cluster", F.lit("mine")).repartition(5)
    got = with_inertia(cluster_vectors(table, clusters, rounds, length)).collect()
    assert Counter((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in got) == plain(rows, clusters, rounds, length)
    total = Counter()
    for r in got:
        total[r.cluster] += r.distance
    assert all(r.cluster_inertia == total[r.cluster] and r.inertia == sum(total.values()) for r in got)


def test_search_is_exact_and_skips_most_centroids():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-3, 4, (300, 1)) * 20 + rng.integers(-9, 10, (300, 16))
    centroids[7] = centroids[3]
    points = centroids[rng.integers(0, 300, 4000)] + rng.integers(-3, 4, (4000, 16))
    every = ((points[:, None] - centroids[None]) ** 2).sum(2)
    cluster, distance, computed = Centroids(centroids).nearest(points)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert computed < 0.5 * every.size


def test_largest_components_stay_exact():
    ends = np.array([[LARGEST] * 64, [-LARGEST] * 64, [LARGEST] * 63 + [LARGEST - 1]])
    cluster, distance, _ = Centroids(ends[:2]).nearest(ends)
    assert cluster.tolist() == [0, 1, 0] and distance.tolist() == [0, 0, 1]


def test_no_vectors_and_too_large_ones(spark):
    assert with_inertia(cluster_vectors(spark.createDataFrame([], VECTOR))).count() == 0
    with pytest.raises(Exception, match="a component beyond"):
        cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], VECTOR), length=2)
