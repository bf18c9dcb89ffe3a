"""Integer k-means against a plain numpy version."""

import hashlib

import numpy as np
import pytest

from commitflow.llm.centroids import Rotation, hashed_starts, integer_kmeans, integer_vectors, nearest_centroids, with_inertia

SCHEMA = "vec_id long, embedding array<float>"


def plain(ids, q, k=8, rounds=10):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    centroids = q[order].copy()
    for step in range(rounds + 1):
        away = ((q[:, None] - centroids) ** 2).sum(2)
        label = away.argmin(1)
        for c in range(len(centroids)):
            if step < rounds and (label == c).any():
                centroids[c] = q[label == c].sum(0) // (label == c).sum()
    return label, away[range(len(q)), label], centroids


def clustered(spark, rows):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA))
    return with_inertia(*integer_kmeans(vectors, hashed_starts(vectors))).collect()


@pytest.mark.parametrize("spread", [1.0, 0.002])  # the small spread gives many ties
def test_clusters_equal_those_of_a_plain_version(spark, spread):
    x = (np.random.default_rng(4).normal(size=(300, 64)) * spread).astype(np.float32)
    x[200:230] = x[:30]
    label, distance, centroids = plain(list(range(300)), np.floor(x.astype(float) * 1024).astype(int))
    found = {r.vec_id: r for r in clustered(spark, [(i, row.tolist()) for i, row in enumerate(x)])}
    assert [(found[i].cluster, found[i].distance) for i in range(300)] == list(zip(label.tolist(), distance.tolist(), strict=True))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    for row in found.values():
        assert row.cluster_inertia == distance[label == row.cluster].sum() and row.inertia == distance.sum()
        assert row.centroid_sha256 == digests[row.cluster]


def test_odd_vectors_are_left_out_and_few_rows_give_few_clusters(spark):
    one = [0.5] * 64
    rows = [(1, one), (1, one), (2, None), (3, [0.5] * 63), (4, [float("nan"), *one[1:]]), (5, [None, *one[1:]]), (6, [float("inf"), *one[1:]])]
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in clustered(spark, rows)] == [(1, 0, 0, 0)] * 2
    assert clustered(spark, []) == []


def test_the_filter_never_changes_the_nearest_centroid():
    rng = np.random.default_rng(1)
    q, centroids = rng.integers(-50, 50, (500, 12)), rng.integers(-50, 50, (40, 12))
    rotation = Rotation(q[:50], 3)
    cluster, best = nearest_centroids(q, *rotation.summary(q), centroids, rotation)
    away = ((q[:, None] - centroids) ** 2).sum(2)
    assert (cluster == away.argmin(1)).all() and (best == away.min(1)).all()
