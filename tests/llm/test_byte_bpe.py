"""Ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from candlewick.llm.byte_bpe import PATTERN, Encoder, decode_ids, encode_texts
from candlewick.llm.jobs import vocabulary


@pytest.fixture(scope="module")
def words():
    return vocabulary()


def odd_texts():
    rng = random.Random(4)
    points = [chr(c) for c in range(0x11000) if not 0xD800 <= c < 0xE000]
    texts = ["", " ", "a" * 3000 + "b" * 2000, " \n\n  x\t", "<|endoftext|> it's we'LL", "".join(points), " ".join(points), "𝄞 é"]
    texts += ["".join(rng.choices("abcdef ghijé\n\t'ß12𝄞", k=rng.choice([5, 50, 900]))) for _ in range(200)]
    return texts + ["".join(rng.choices("abcdethin", k=k)) for k in (1000, 1024, 1025, 4000)]


def test_ids_equal_the_library(words):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    for text, ids in zip(odd_texts(), Encoder(words).encode(odd_texts()), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)


def test_round_trip(spark, words):
    rows = [(k, t, "x") for k, t in enumerate([None, *odd_texts()])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    for r in decode_ids(encode_texts(df, words), words).collect():
        assert bytes(r.decoded) == (rows[r.doc_id][1] or "").encode()
        assert r.n_tokens == len(np.frombuffer(r.ids, "<u4"))
    assert decode_ids(encode_texts(df.limit(0), words), words).collect() == []
