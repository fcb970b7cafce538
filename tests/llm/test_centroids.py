"""Clusters and distance bounds against full comparison, on vectors made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from blotter.llm.centroids import Bounds, all_distances, cluster_vectors, nearest

SIZE = 6


def vectors():
    rng = np.random.default_rng(4)
    centres = 3 * rng.standard_normal((5, SIZE))
    rows = [(centres[i % 5] + 0.2 * rng.standard_normal(SIZE)).tolist() for i in range(200)]
    odd = [None, [], rows[0][:-1], [float("nan")] * SIZE, [None, *rows[1][1:]], [float("inf"), *rows[1][1:]]]
    return rows + [rows[0], rows[0], [0.0] * SIZE] + odd


def by_hand(rows, k, rounds):
    """Every vector against every centroid, with Python's whole numbers."""
    x = {i: [int(np.floor(1024 * v)) for v in r] for i, r in enumerate(rows)
         if r and len(r) == SIZE and None not in r and np.isfinite(r).all()}
    centroids = [x[i] for i in sorted(x, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:k]]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    for last in range(rounds + 1):
        cluster = {i: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c)) for i, v in x.items()}
        if last < rounds:
            for c in set(cluster.values()):
                mine = [x[i] for i in x if cluster[i] == c]
                centroids[c] = [sum(v) // len(mine) for v in zip(*mine)]
    distance = {i: far(v, centroids[cluster[i]]) for i, v in x.items()}
    inertia = {c: sum(d for i, d in distance.items() if cluster[i] == c) for c in set(cluster.values())}
    return {i: (c, distance[i], inertia[c], sum(inertia.values()),
                sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c in cluster.items()}


@pytest.mark.parametrize("k,rounds", [(8, 6), (8, 0), (1, 2), (300, 1)])
def test_clusters(spark, k, rounds):
    rows = vectors()
    table = spark.createDataFrame([(i, r, 1) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, cluster int")
    got = cluster_vectors(table, k, rounds, SIZE, settling=3)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == by_hand(rows, k, rounds)


def test_tables_without_vectors(spark):
    table = spark.createDataFrame([(1, None), (None, [1.0])], "vec_id long, embedding array<float>")
    assert cluster_vectors(table).count() == 0 == cluster_vectors(table.limit(0)).count()
    got = cluster_vectors(spark.createDataFrame([(None, [0.5]), (None, [0.5])], table.schema), size=1).collect()
    assert [r[:4] for r in got] == [(None, 0, 0, 0)] * 2


def test_bounds_rule_out_far_centroids_only():
    rng = np.random.default_rng(5)
    centres = rng.integers(-9000, 9000, (9, 20))
    rows = centres[rng.integers(0, 9, 2000)] + rng.integers(-300, 300, (2000, 20))
    moved = centres + rng.integers(-50, 50, centres.shape)
    bounds = Bounds(centres, moved).of(np.sqrt(all_distances(rows, centres)))
    assert (bounds <= all_distances(rows, moved)).all()
    cluster, distance, compared = nearest(rows, moved, bounds)
    want = nearest(rows, moved, None)
    assert (cluster == want[0]).all() and (distance == want[1]).all() and compared < want[2] / 4
    # Bounds of rows at a pivot, and of equal pivots, hold too.
    same = np.repeat(centres[:1], 3, axis=0)
    assert (Bounds(same, moved).of(np.sqrt(all_distances(centres, same))) == 0).all()
