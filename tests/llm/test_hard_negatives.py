"""Hard negatives against sorted lists of every anchor's scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from candlewick.llm import hard_negatives as module
from candlewick.llm.hard_negatives import best_of, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows):
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if None not in (i, v, label) and None not in v and all(map(math.isfinite, v))]
    good = list({r[0]: r for r in sorted(good, key=lambda r: (r[0], r[2], r[1]), reverse=True)}.values())
    out = []
    for a, x, label in good:
        if a % 100:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, y, other in good if i != a and len(x) == len(y))
        for positive, p, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(s, i) for s, i, other in ranked if other != label and 30 * -positive <= 100 * -s <= 90 * -positive][:10]
            out += [(a, p, k + 1, i, -positive, -s) for k, (s, i) in enumerate(fits)]
    return sorted(out)


def vectors(n, dims=16, labels=4, seed=2):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(labels, dims))
    return [(k, [float(np.float32(x)) for x in (middles[k % labels] + rng.normal(size=dims)) / 4], int(k % labels if k % 5 else rng.integers(labels)), "x") for k in range(n)]


@pytest.mark.parametrize("block", [65_536, 50])
def test_equals_sorted_lists(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rows = vectors(900)
    rows += [(2000 + k, rows[100][1], k % 3, None) for k in range(40)]
    rows += [(3000, None, 1, None), (3100, [1.0, None], 1, None), (3200, [math.nan] * 16, 1, None), (3300, rows[5][1], None, None), (None, rows[5][1], 1, None)]
    rows += [(3400, [1.0, 2.0], 1, None), (3401, [1.0, 1.0], 1, None), (3402, [1.0, 0.5], 2, None), (3500, [0.0] * 16, 2, None), (3600, [], 2, None)]
    rows += [(100, rows[3][1], 0, None), (7, rows[9][1], 3, None)]
    found = sorted(map(tuple, hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()))
    assert found == plain_negatives(rows) and len(found) > 300


def test_empty_and_lonely(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hard_negatives(spark.createDataFrame([(0, [1.0], 1, None), (1, [1.0], 1, None)], SCHEMA)).collect() == []


def test_best_of_takes_earlier_places_among_equal_scores():
    assert sorted(best_of(np.array([1, 3, 2, 3, 2, 2]), 3)) == [1, 2, 3]
    assert sorted(best_of(np.array([5, 5, 5]), 2)) == [0, 1]
