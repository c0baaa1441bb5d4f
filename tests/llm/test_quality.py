"""Quality counts against plain Python, and group limits."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from candlewick.llm.quality import ABOVE, ALIKE, SHARED, quality_rules, rate_limits

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    w = re.findall(WORD, text)
    windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
    often = Counter(windows)
    covered = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            again += line in seen
            seen.add(line)
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), failed


def test_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a a a", "a a a a", "é\x0b𝄞 |x|\n|x|\n\n|x|", "a b c a b c", "a b c x b c a b c"]
    for _ in range(60):
        word = [f"w{k}" for k in range(rng.choice([3, 12, 400]))]
        texts.append("".join(rng.choice(word) + rng.choice([" ", "  ", "\n", "\t", "\r\n", " # "]) for _ in range(rng.randrange(400))))
    df = spark.createDataFrame([(i, t, None, "s", i) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, words int")
    found = {r.doc_id: tuple(r)[1:7] for r in quality_rules(df).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_limits_follow_the_source(spark):
    """A source of tables may hold bars between its cells; prose may not."""
    rng = random.Random(2)
    text = lambda between: between.join(f"w{rng.randrange(10**6)}" for _ in range(80))
    rows = [(k, text(" | "), "en", "tables") for k in range(250)] + [(1000 + k, text(" "), "en", "prose") for k in range(250)] + [(5000, text(" | "), "en", "prose")]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [k for k, r in found.items() if not r.kept] == [5000]
    assert found[5000].failed == ["marks"]


def test_limits_come_from_quantiles(spark):
    """Sketches against exact quantiles, over groups of all sizes."""
    rng = np.random.default_rng(4)
    rows = []
    for lang in ("en", "fr", None):
        for source, n in (("a", 400), ("b", 30), (None, 3)):
            size = rng.integers(50, 900, n)
            rows += [(lang, source, int(w), int(w * rng.normal(0.2, 0.03)), int(w * rng.normal(6, 0.3)), 0) for w in size]
    names = ["lang", "source", "n_words", "n_marks", "word_chars", "n_repeat_words"]
    found = {(r.lang, r.source, r.rate): r.most for r in rate_limits(spark.createDataFrame(rows, names)).collect()}
    table = pd.DataFrame(rows, columns=names).fillna("-")
    exact = lambda x: np.quantile(x, [0.1, 0.5], method="inverted_cdf")
    for (lang, source), own in table.groupby(["lang", "source"]):
        for rate, count in (("marks", "n_marks"), ("word length", "word_chars")):
            usual = table[table.lang == lang]
            low, mid = (len(own) * exact(own[count] / own.n_words) + SHARED * exact(usual[count] / usual.n_words)) / (len(own) + SHARED)
            most = found[None if lang == "-" else lang, None if source == "-" else source, rate]
            assert most == pytest.approx(mid + ABOVE * max(mid - low, ALIKE), rel=0.03)


def test_junk_does_not_raise_its_own_limit(spark):
    """Two fifths of one large source are full of symbols. The texts are made up for the test."""
    rng = random.Random(3)
    text = lambda every: " ".join(f"w{rng.randrange(10**6)}" + "#" * (k % every == 0) for k in range(80))
    rows = [(k, text(4 if k < 120 else 100), "en", "mixed") for k in range(300)] + [(1000 + k, text(100), "en", f"s{k % 3}") for k in range(300)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert sorted(r.doc_id for r in found if not r.kept) == list(range(120))


def test_empty(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
