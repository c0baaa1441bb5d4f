"""Centroid clusters against plain rounds over full vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from candlewick.llm.centroids import Grid, centroid_clusters, distances, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k=8, rounds=10, dims=64):
    """Every row's result, with exact whole numbers of any size."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v is not None and len(v) == dims and None not in v and all(map(math.isfinite, v))]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in start]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c, strict=True))
    near = lambda x: min((far(x, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, x in kept:
            own[near(x)[1]].append(x)
        centroids = [[sum(column) // len(o) for column in zip(*o, strict=True)] if o else c for o, c in zip(own, centroids, strict=True)]
    placed = [(i, *near(x)[::-1]) for i, x in kept]
    inertia = {n: sum(d for _, c, d in placed if c == n) for n in range(k)}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), names[c]) for i, c, d in placed)


def vectors(n, dims=64, seed=5):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(12, dims))
    return [(k, [float(np.float32(x)) for x in (middles[k % 12] + rng.normal(size=dims)) / 8], "x") for k in range(n)]


def test_equals_plain_rounds(spark):
    rows = vectors(400)
    rows += [(1000 + k, rows[7][1], None) for k in range(60)]
    rows += [(2000, None, None), (2001, [], None), (2002, [1.0] * 63, None), (2003, [None] + [1.0] * 63, None), (2004, [math.inf] * 64, None), (2005, [math.nan] * 64, None)]
    rows += [(2006, [0.0] * 64, None), (2007, [900.0] * 64, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, centroid_clusters(df).collect())) == plain_clusters(rows)


@pytest.mark.parametrize("n", [0, 1, 5])
def test_few_vectors(spark, n):
    rows = vectors(n)
    assert sorted(map(tuple, centroid_clusters(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_clusters(rows)


def test_equal_vectors_go_to_the_smaller_cluster(spark):
    rows = [(k, [0.5] * 64, None) for k in range(30)]
    assert {r.cluster for r in centroid_clusters(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}


def test_intervals_settle_most_vectors():
    x = np.floor(np.array([v for _, v, _ in vectors(3000)]) * 1024).astype(np.int64)
    grid = Grid.around(x.mean(axis=0), x.std(axis=0))
    best, fetched = nearest(x, *grid.cells(x), grid, x[:8])
    assert (best == distances(x, x[:8]).argmin(axis=1)).all()
    assert fetched < len(x) / 5
