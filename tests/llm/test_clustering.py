"""Clusters against a direct computation with Python integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np

from encore.llm.clustering import VantageTree, cluster_vectors, largest_component

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def slow_clusters(rows, clusters, rounds, dimensions=3):
    kept = [(n, [math.floor(64 * x) for x in vector]) for n, vector, _ in rows
            if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)]
    named = lambda n: "1" if n is None else f"1:{n}"
    first = sorted(kept, key=lambda row: (hashlib.sha256(named(row[0]).encode()).hexdigest(), np.array(row[1], np.int32).tobytes()))
    centroids = [vector for _, vector in first[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda vector: min((distance(vector, centroid), n) for n, centroid in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, vector in kept:
            members.setdefault(nearest(vector)[1], []).append(vector)
        centroids = [[sum(column) // len(members[n]) for column in zip(*members[n])] if n in members else old
                     for n, old in enumerate(centroids)]
    return [(n, *reversed(nearest(vector))) for n, vector in kept], centroids


def test_nearest_is_exact_with_ties_and_repeated_centroids():
    rng = np.random.default_rng(1)
    for count, dimensions, size in ((1, 2, 3), (5, 1, 4), (16, 3, 3), (40, 2, 6), (200, 8, 50), (30, 64, largest_component(64))):
        centroids = rng.integers(-size, size + 1, (count, dimensions))
        centroids[count // 2:] = centroids[:count - count // 2]
        vectors = rng.integers(-size, size + 1, (500, dimensions)).astype(np.int32)
        found, distance = VantageTree(centroids).nearest(vectors)
        exact = ((vectors[:, None].astype(np.int64) - centroids) ** 2).sum(axis=2)
        assert (found == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_clusters_match_a_direct_computation(spark):
    rng = random.Random(2)
    rows = [(n, [rng.choice([0.0, 0.5, rng.gauss(n % 4, 0.1)]) for _ in range(3)], "x") for n in range(300)]
    rows += [(400 + n, [0.25, 0.25, 0.25], "x") for n in range(200)] + [rows[7], (None, [1.0, 1.0, 1.0], None)]
    odd = [(900, None, None), (901, [], None), (902, [1.0, 2.0], None), (903, [1.0, None, 2.0], None), (904, [math.nan, 0.0, 0.0], None),
           (905, [math.inf, 0.0, 0.0], None), (906, [1e300, 0.0, 0.0], None), (907, [0.0] * 4, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    for clusters, rounds in ((7, 3), (1, 1), (4, 0)):
        found = cluster_vectors(table, dimensions=3, clusters=clusters, rounds=rounds)
        want, centroids = slow_clusters(rows, clusters, rounds)
        assert Counter((r.vec_id, r.cluster, r.distance) for r in found.vectors.collect()) == Counter(want)
        described = {r.cluster: r for r in found.centroids.collect()}
        assert [described[n].centroid for n in range(clusters)] == centroids
        assert all(r.inertia == sum(d for _, c, d in want if c == n) and r.size == sum(c == n for _, c, _ in want) for n, r in described.items())


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [5.0, 1.0], "")], SCHEMA)
    found = cluster_vectors(two, dimensions=2, clusters=5)
    assert sorted(r.distance for r in found.vectors.collect()) == [0, 0] and found.centroids.count() == 2
    found = cluster_vectors(two.where("false"), dimensions=2)
    assert found.vectors.collect() == [] == found.centroids.collect()
