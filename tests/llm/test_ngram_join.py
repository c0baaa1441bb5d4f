"""The n-gram join against a comparison of every pair of sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from candlewick.llm import ngram_join as nj


def word_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def every_pair(rows, width, percent):
    sets = [word_set(t, width) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    first = {}
    for x, (i, _) in zip(label, rows):
        first[x] = min(first.get(x, i), i)
    return sorted((i, len(s), first[x]) for (i, _), s, x in zip(rows, sets, label))


def edited_copies(seed, groups=25, vocabulary=400):
    """Invented texts of many lengths with copies edited around the threshold."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(vocabulary)}"
    passage = [word() for _ in range(40)]
    rows = []
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([1, 2, 4, 12, 25, 60, 200, 700]))] + passage * rng.randrange(2)
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), rng.choice([" ", "\n", " \t"]).join(copy).replace("w1", rng.choice(["w1", "W1"]))))
    return rows


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1 << 19), (5, 80, 1 << 19), (3, 90, 500), (5, 80, 500)])
def test_every_link(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(nj, "BLOCK", block)
    rows = edited_copies(width)
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "Lone"), (904, "lone"), (905, rows[7][1]), (906, "É x"), (907, "é x")]
    df = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, node string")
    found = sorted(map(tuple, nj.ngram_join(df, width, percent).collect()))
    assert found == every_pair(rows, width, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_part(percent):
    """Pairs right at the threshold, of every size, meet in at least one key."""
    rng = np.random.default_rng(5)
    for n in [*range(2, 60), *range(60, 3000, 97)]:
        for _ in range(4):
            a = np.unique(rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
            lost = int(rng.integers(0, n))
            keep = rng.permutation(a)[lost:]
            added = 0
            while 100 * len(keep) >= percent * (n + added + 1):
                added += 1
            b = np.unique(np.concatenate([keep, rng.integers(0, 1 << 63, rng.integers(0, added + 1), np.uint64)]))
            same = len(np.intersect1d(a, b))
            if 100 * same >= percent * (len(a) + len(b) - same) and len(a) != same:
                # Keys in common exceed the spare ones in a band of both.
                assert any(len(np.intersect1d(x, y)) > spare for x, spare in nj.part_keys(a, percent) for y, _ in nj.part_keys(b, percent))


def test_empty_table(spark):
    assert nj.ngram_join(spark.createDataFrame([], "doc_id long, text string")).collect() == []
