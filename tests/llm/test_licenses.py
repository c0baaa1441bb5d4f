"""License scans against a search of every place and block."""

from __future__ import annotations

import random
import re

import pytest

from candlewick.llm.licenses import CONTAINMENT, NOTICES, PHRASES, held_words, license_words, scan_licenses

SCHEMA = "doc_id long, text string, words string"


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    shares = [(1.0, label) for _, label in places]
    for notice, label in NOTICES.items():
        n, needed = len(notice.split()), set(notice.split())
        for start in range(0, len(words), n):
            share = len(needed & set(words[start : start + 2 * n])) / len(needed)
            if share >= CONTAINMENT:
                shares.append((share, label))
    joined = lambda labels: ",".join(sorted(set(labels)))
    starts = [i for i, _ in places]
    best = max((s for s, _ in shares), default=0.0)
    return len(words), len(places), min(starts, default=None), max(starts, default=None), joined(x for _, x in places), joined(x for _, x in shares), best


def texts():
    """Sentences with license phrases and notices, whole or damaged, put together for the test."""
    rng = random.Random(4)
    common = "the of a license this software under work and terms free public version mit nc by cc straße ÉTÉ KK 42".split()
    pieces = [*PHRASES, *NOTICES, "Released under the MIT License.", "CC BY-NC 4.0", "Apache License, Version 2.0", "cc by, nc; CC-BY-NC!"]
    out = [None, "", " \n", "license", "cc by", "by nc", "cc by nc", "under the mit", "the mit license under the mit license", "cc " * 3000 + "by nc"]
    for k in range(250):
        words = []
        for _ in range(rng.randrange(1, 12)):
            piece = rng.choice(pieces).split()
            if rng.random() < 0.4:
                piece = [w for w in piece if rng.random() > 0.15]
            if rng.random() < 0.2:
                rng.shuffle(piece)
            words += piece + rng.choices(common, k=rng.randrange(0, 60))
        out.append(rng.choice([" ", "\n", ", "]).join(words) if k % 2 else " ".join(rng.choices(common, k=200)))
    return out


def test_every_place_and_block(spark):
    rows = [(k, text, None) for k, text in enumerate(texts())]
    found = {r[0]: tuple(r)[1:] for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k, text, _ in rows:
        expected = plain_scan(text)
        assert found[k][:-1] == expected[:-1], text
        assert found[k][-1] == pytest.approx(expected[-1])
    assert len({r[5] for r in found.values()}) > 20


def test_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []


def test_own_templates(spark):
    df = spark.createDataFrame([(1, "All rights reserved by Example"), (2, "all rights are reserved")], "doc_id long, text string")
    found = scan_licenses(df, {"all rights reserved": "closed"}, {}).orderBy("doc_id").collect()
    assert [(r.n_base, r.labels) for r in found] == [(1, "closed"), (0, "")]


def test_texts_are_split_into_words_once_to_count_them(spark):
    df = spark.createDataFrame([("the MIT license, the",), (" mit ",), ("",), (None,), ("other",)], "text string")
    held = held_words(df.select(license_words(df.text).alias("words")), ["license", "mit"])
    assert sorted(r.word or "" for r in held.collect()) == ["", "", "", "license", "mit", "mit"]
    plan = held._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1, plan
