"""Source targets against step-by-step sharing, and how close mixes come."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from candlewick.llm.mixing import by_length, mix_sources

SCHEMA = "doc_id long, text string, source string, size string, name string"


def shared_targets(sizes, weights):
    """Shares by weight, with what exceeds three times a source handed on until nothing does."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over} if over else share
        free = free - over if over else set()
    return target


def invented(seed, sources=9):
    rng = random.Random(seed)
    rows = []
    for s in range(sources):
        for _ in range(rng.choice([1, 5, 60, 400])):
            rows.append((len(rows), " ".join("w" * rng.randrange(1, 300)), rng.choice(["é", "Z", "a"]) + str(s) if s else None))
    return [(i, t, s, None, None) for i, t, s in rows] + [(10**6, None, "a", None, None), (10**6 + 1, "", None, None, None)]


@pytest.mark.parametrize("seed, preference", [(1, None), (2, None), (2, "length")])
def test_targets_and_taken_words(spark, seed, preference):
    rows = invented(seed)
    preference = preference and by_length(F.col("text"))
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), preference=preference).collect()
    source = {r[0]: r[2] for r in rows}
    sizes, taken, longest = {}, {}, {}
    for r in found:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.taken
        longest[s] = max(longest.get(s, 0), r.size)
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    expected = shared_targets(sizes, (1, 2, 3))
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(expected[source[r.doc_id]])
    for s, target in expected.items():
        assert abs(taken[s] - target) <= longest[s]
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), preference=preference).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_preferred_documents_are_drawn_more_often(spark):
    rows = [(k, "a b c", "x" if k < 2000 else "y", None, None) for k in range(4000)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1, 3), preference=F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1)).collect()
    copies = [sum(r.copies for r in found if r.doc_id < 2000 and r.doc_id % 2 == odd) for odd in (0, 1)]
    assert sum(copies) == 1000
    assert 2.4 < copies[0] / copies[1] < 3.7


def test_empty(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
