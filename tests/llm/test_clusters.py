"""Clusters of small made-up vectors against a plain computation of all distances."""

import hashlib

import numpy as np

from liftmart.llm import clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string"


def plainly(rows, count, rounds):
    """Cluster and distance of each row, from all distances in each round."""
    vectors = np.array([np.floor(64 * np.array(vector)) for _, vector in rows]).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda k: (hashlib.sha256(f"1:{rows[k][0]}".encode()).hexdigest(), vectors[k].tolist()))[:count]
    centroids = vectors[first].copy()
    for turn in range(rounds + 1):
        away = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = away.argmin(1)
        for k in set(nearest) if turn < rounds else ():
            centroids[k] = vectors[nearest == k].sum(0) // (nearest == k).sum()
    return sorted((row[0], int(k), int(row_away[k])) for row, k, row_away in zip(rows, nearest, away)), centroids


def test_clusters_equal_a_plain_computation(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 8)) + 3 * draw.integers(0, 4, (600, 1))
    vectors[200:400] = vectors[200]
    rows = [(k // 2 if k < 20 else k, vector.tolist()) for k, vector in enumerate(vectors)]
    source = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    for count, rounds in ((5, 3), (1, 1), (40, 6), (3, 0)):
        found = clusters.cluster_vectors(source, count, rounds, width=8)
        members, centroids = plainly(rows, count, rounds)
        assert sorted(map(tuple, found.members.collect())) == members and (found.centroids == centroids).all()


def test_odd_vectors(spark):
    usable = [(1, [0.5, -0.01]), (2, [0.5, -0.01]), (None, [9.0, 9.0])]
    odd = [(4, None), (5, []), (6, [1.0]), (7, [1.0, None]), (8, [1.0, float("nan")]), (9, [float("inf"), 1.0]), (10, [1e300, 1.0])]
    source = spark.createDataFrame([(*row, None, None) for row in usable + odd], SCHEMA)
    found = clusters.cluster_vectors(source, 4, width=2)
    # equal vectors start equal centroids, of which the first takes both; the row without an id starts the last
    assert found.centroids.tolist() == [[32, -1], [32, -1], [576, 576]]
    assert {tuple(row) for row in found.members.collect()} == {(1, 0, 0), (2, 0, 0), (None, 2, 0)}
    nothing = clusters.cluster_vectors(source.limit(0))
    assert nothing.members.count() == 0 and nothing.centroids.shape == (0, 64)
