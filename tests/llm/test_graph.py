"""Components of a random link table, with a crowded node and a long chain, against a search."""

from __future__ import annotations

import random

from candlewick.llm import graph


def components(links):
    label = {i: i for pair in links for i in pair}
    while True:
        again = label | {}
        for a, b in links:
            again[a] = again[b] = min(again[a], again[b])
        if again == label:
            return label
        label = again


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    links += [(900, 500 + k) for k in range(80)] + [(499, 520)] + [(k, k + 1) for k in range(1000, 1040)]
    found = {r.id: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: c for i, c in components(links).items() if any(i in p and p[0] != p[1] for p in links)}
