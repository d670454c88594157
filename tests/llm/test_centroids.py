"""Exact clustering against a plain version, and the bound on drift."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from skyledger.llm.centroids import approach, clustered


def _plain(rows: list[tuple], k: int, rounds: int, size: int) -> list[tuple]:
    fits = [
        (i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    key = lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(fits, key=key)[:k]]
    square = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min(range(len(centroids)), key=lambda j: (square(v, centroids[j]), j)) for _, v in fits]
    for _ in range(rounds):
        own = assign()
        for j in range(len(centroids)):
            if members := [v for (_, v), c in zip(fits, own) if c == j]:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    own = assign()
    distance = [square(v, centroids[c]) for (_, v), c in zip(fits, own)]
    inertia = [sum(d for d, c in zip(distance, own) if c == j) for j in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, inertia[c], sum(distance), digest[c]) for (i, _), c, d in zip(fits, own, distance)]


def test_clusters_equal_the_plain_version(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 6))
    points = (centres[draw.integers(0, 12, 1500)] + draw.normal(scale=0.4, size=(1500, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [None, *[1.0] * 5], [math.nan] * 6, [math.inf, *[0.0] * 5], [-0.0] * 6, [-0.0] * 6, points[0], points[0]]
    rows = [*enumerate(points + odd), (None, points[7]), (3, points[8])]
    table = spark.createDataFrame([(i, v, 0, 0.5) for i, v in rows], "vec_id long, embedding array<float>, cluster int, upper double")
    for k, rounds in ((5, 10), (12, 3), (1, 2)):
        found = clustered(table.repartition(3), k=k, rounds=rounds, size=6).collect()
        assert sorted(map(tuple, found), key=str) == sorted(_plain(rows, k, rounds, 6), key=str)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r)[:3] for r in clustered(table, size=2).collect())[0][2] == 0
    assert clustered(table.where("false"), size=2).count() == 0
    assert clustered(table, size=3).count() == 0


def test_approach_covers_every_vector_and_is_less_than_the_drift():
    draw = np.random.default_rng(8)
    tighter = 0
    for _ in range(300):
        old = draw.normal(scale=100, size=(4, 3))
        new = old + draw.normal(scale=draw.choice([1, 30, 200]), size=(4, 3))
        radius = draw.uniform(0, 150, 4)
        bound = approach(old, new, radius)
        inside = draw.normal(size=(400, 3))
        inside *= (draw.uniform(0, 1, 400) ** (1 / 3) / np.linalg.norm(inside, axis=1))[:, None]
        for i in range(4):
            x = old[i] + inside * radius[i]
            closer = np.linalg.norm(x[:, None] - old, axis=2) - np.linalg.norm(x[:, None] - new, axis=2)
            assert (closer.max(axis=0) <= bound[i]).all()
        tighter += (bound < 0.9 * np.linalg.norm(new - old, axis=1)).sum()
    assert tighter > 1000
