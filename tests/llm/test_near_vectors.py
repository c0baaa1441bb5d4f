"""Vector near-duplicates against a comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import types as T

from candlewick.llm.near_vectors import TABLES, bucket_keys, near_vectors

SCHEMA = T.StructType(
    [T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("links", T.StringType())]
)


def every_pair(rows):
    """n_links and component_id of each row by comparing all pairs."""
    good = {i: np.array(v, float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, *_ in rows}
    for i, x in good.items():
        for j, y in good.items():
            if i < j and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95:
                links[i].add(j)
                links[j].add(i)
    component = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            k = todo.pop()
            if k not in component:
                component[k] = i
                todo += links[k]
    return {i: (len(links[i]), component[i]) for i in links}


def test_every_link_and_component(spark):
    rng = np.random.default_rng(3)
    rows = []
    for centre in range(60):
        base = rng.normal(size=32)
        for _ in range(1 + centre % 7):
            rows.append((len(rows), [float(np.float32(v)) for v in base + rng.normal(size=32) * 0.12], "x"))
    rows += [(1000 + k, rows[3][1], None) for k in range(5)]
    rows += [(2000, None, None), (2001, [], None), (2002, [0.0] * 32, None), (2003, [1.0, None], None), (2004, [float("nan")] * 32, None), (2005, [1.0, 2.0], None)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == every_pair(rows)


def test_crowded_bucket_is_split(spark, monkeypatch):
    monkeypatch.setattr("candlewick.llm.near_vectors.BLOCK", 16)
    rng = np.random.default_rng(4)
    base = rng.normal(size=16)
    rows = [(k, [float(np.float32(v)) for v in base + rng.normal(size=16) * 0.1], None) for k in range(90)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = every_pair(rows)
    assert {k: v[1] for k, v in found.items()} == {k: v[1] for k, v in expected.items()}
    assert sum(v[0] for v in found.values()) >= 0.99 * sum(v[0] for v in expected.values())
    assert all(found[k][0] <= expected[k][0] for k in found)


@pytest.mark.parametrize("parts", TABLES)
def test_recall_at_the_threshold(parts):
    """Of pairs with a cosine of 0.95, more than 99 in a hundred share a bucket, however long its key is."""
    rng = np.random.default_rng(parts)
    x, y = rng.normal(size=(2, 20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.95 * x + np.sqrt(1 - 0.95**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    a, b = bucket_keys(x, parts), bucket_keys(y, parts)
    assert (a[:, :, :, None] == b[:, :, None]).any(axis=(1, 2, 3)).mean() > 0.99


@pytest.mark.parametrize("n", [0, 1])
def test_tiny_tables(spark, n):
    rows = near_vectors(spark.createDataFrame([(5, [1.0, 0.0], None)][:n], SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(5, 0, 5, True)][:n]
