"""Every stage of the corpus pipeline on small documents. All texts, insults and credentials are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from candlewick.llm.jobs import vocabulary

SCHEMA = "doc_id long, text string, source string, copies string, copy int, toxic string, row string, score int"


def text(seed, words=90):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def landed(spark, out_root):
    """Sixty plain documents, ten toxic ones, a near copy, and rows with nulls and repeated ids."""
    rows = [(k, text(k), f"s{k % 3}") for k in range(60)]
    rows += [(100 + k, text(100 + k) + " you zorkish idiot. You zorken moron!", "s0") for k in range(10)]
    rows += [(200, rows[5][1] + " end", "s1"), (201, None, "s1"), (202, "", None), (203, "password=hunter2hunter " + text(203), "s2"), (None, text(7), "s1"), (3, rows[3][1], "s0")]
    folder = f"{out_root}/landed"
    spark.createDataFrame([(*r, "x", 7, "x", "x", 1) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 100)) for i, *_ in rows[:70]], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def stage(spark, landed, name, docs=None):
    docs = spark.read.parquet(f"{landed}/documents.parquet") if docs is None else docs
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, landed)
    assert name == "encode" or out.dtypes == docs.dtypes
    empty = dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), landed)
    assert empty.columns == out.columns and empty.collect() == []
    return docs.collect(), out.collect()


def test_toxic_documents_go(spark, landed):
    before, after = stage(spark, landed, "toxicity")
    assert sorted(map(str, after)) == sorted(str(r) for r in before if not 100 <= (r.doc_id or 0) < 110)


def test_one_of_each_group_stays(spark, landed):
    before, after = stage(spark, landed, "near copies")
    ids = [r.doc_id for r in after]
    assert len(ids) == len(before) - 2 and ids.count(3) == 1 and 200 not in ids and 5 in ids and None in ids


def test_secrets_are_masked(spark, landed):
    before, after = stage(spark, landed, "secrets")
    masked = {r.doc_id: r.text for r in after}
    assert masked[203].startswith("[secret] ") and masked[201] is None
    assert sorted(str(r) for r in after if r.doc_id != 203) == sorted(str(r) for r in before if r.doc_id != 203)


def test_mix_repeats_documents(spark, landed):
    before, after = stage(spark, landed, "mix")
    words = lambda rows, source: sum(len((r.text or "").split()) for r in rows if r.source == source)
    total = sum(words(before, s) for s in ("s0", "s1", "s2"))
    for weight, source in enumerate(("s0", "s1", "s2"), 1):
        assert words(after, source) == pytest.approx(total * weight / 6, abs=200)
    assert {str(r) for r in after} <= {str(r) for r in before}


def test_token_ids_decode_to_the_text(spark, landed):
    before, after = stage(spark, landed, "encode")
    tokens = vocabulary(os.environ["TOKENIZER_DIR"]).tokens
    decoded = [b"".join(tokens[i] for i in np.frombuffer(r.ids, "<u4")).decode() for r in after]
    assert sorted(decoded) == sorted(r.text or "" for r in before)


def test_all_stages(spark, landed):
    out = corpus_pipeline.run(spark, landed)
    assert out.count() > 50 and "ids" in out.columns
