"""The grammar's clause weights, and what is learned from labels. All texts are made up for the test."""

from __future__ import annotations

import random
import time

from candlewick.llm.toxicity import KNOWN, Matcher, drop_toxic, fit_toxicity, score_toxicity


def weight(text):
    return [round(w / KNOWN, 3) for _, _, w in Matcher({}).clauses(text)]


def test_grammar():
    assert weight("An idiot wrote.") == [1.0]
    assert weight("You idiot.") == weight("Idiot, look at you.") == [1.5]
    assert weight("You are not an idiot.") == [0.45]
    assert weight("Someone called it idiot work.") == [0.5]
    assert weight("I will kill you.") == [1.0]
    assert weight("Kill the lights. Skill matters") == []
    assert weight("You idiot! Fine. A moron") == [1.5, 1.0]
    assert weight("") == weight("İİİ ẞ") == []
    assert Matcher({}).clauses("Fine. You idiot")[0][:2] == (5, 15)


def test_long_texts_take_linear_time():
    began = time.monotonic()
    assert len(Matcher({}).clauses("You idiot. " * 200_000)) == 200_000
    assert len(Matcher({}).clauses("idiot " + "word " * 1_000_000)) == 1
    assert time.monotonic() - began < 60


def rows(number, seed):
    rng = random.Random(seed)
    out = []
    for k in range(number):
        words = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(80)]
        if k % 8 == 0:
            for _ in range(4):
                words.insert(rng.randrange(80), "zork" + rng.choice(["", "en", "ish"]))
        out.append((k, " ".join(words), int(k % 8 == 0), "x"))
    return out


def test_learned_words_on_new_texts(spark):
    model = fit_toxicity(spark.createDataFrame(rows(800, 1), "doc_id long, text string, toxic int, score string"))
    new = rows(400, 2) + [(1000, None, 0, "x"), (1001, "", 0, "x")]
    df = spark.createDataFrame(new, "doc_id long, text string, toxic int, score string")
    found = {r.doc_id: r for r in score_toxicity(df, model).collect()}
    wrong = sum(found[k].predicted != toxic for k, _, toxic, _ in new)
    assert len(found) == len(new) and wrong <= 4
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.doc_id for r in drop_toxic(df, model).collect()} == {k for k, r in found.items() if not r.predicted}


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = fit_toxicity(empty)
    assert score_toxicity(empty, model).collect() == []
    texts = spark.createDataFrame([(1, "You idiot, you moron"), (2, "Good day")], "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(texts, model).orderBy("doc_id").collect()] == [1, 0]
