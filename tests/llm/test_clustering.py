"""Centroid clustering against plain Python on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from spreadledger.llm.clustering import _far_apart, assign, cluster, lower_bounds

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance double, whole int"


def by_hand(rows, size, n_clusters=16, rounds=3):
    kept = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:n_clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for j, own in groups.items():
            centroids[j] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    shas = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(
        (i, j, d, sum(e for _, k, e in found if k == j), sum(e for *_, e in found), shas[j]) for i, j, d in found
    )


def clustered(spark, rows, size, **options):
    frame = spark.createDataFrame([(i, v, "clash", 0.5, 1) for i, v in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in cluster(frame, components=size, **options).collect())


@pytest.mark.parametrize("size", [2, 64])
def test_equals_plain_python(spark, size):
    rng = random.Random(size)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]) for i in range(400)]
    rows += rows[:30] + [(1000 + i, [0.0] * size) for i in range(50)]  # repeated rows, ties
    odd = [None, [], [0.0] * (size + 1), [None] * size, [float("nan")] * size, [float("-inf")] + [0.0] * (size - 1)]
    rows += [(2000 + i, v) for i, v in enumerate(odd)]
    assert clustered(spark, rows, size) == by_hand(rows, size)


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5, 1e300]), (2, [0.5, 1e300]), (2, [0.5, 1e300])]
    found = clustered(spark, rows, 2)
    assert [(r[0], r[2]) for r in found] == [(1, 0), (2, 0), (2, 0)] and len({r[1] for r in found}) == 1
    assert clustered(spark, [], 2) == clustered(spark, [(1, None)], 2) == []


def test_bounds_never_exceed_distances_and_spare_comparisons():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-60, 60, (16, 64))
    whole = centroids[rng.integers(0, 16, 3000)] + rng.integers(-4, 5, (3000, 64))
    pivots = _far_apart(centroids, 4)
    to_pivots = np.sqrt(((whole[:, None] - pivots) ** 2).sum(axis=2))
    exact = ((whole[:, None] - centroids) ** 2).sum(axis=2)
    bounds = lower_bounds(to_pivots, centroids, pivots)
    assert (bounds <= np.sqrt(exact)).all()
    assert (bounds > np.sqrt(exact.min(axis=1))[:, None]).mean() > 0.5
    best, distance = assign(whole, to_pivots, centroids, pivots)
    assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
