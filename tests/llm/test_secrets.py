"""Fixed patterns against direct search, and the network on findings it never saw.
All credentials are made up for the test."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from candlewick.llm.findings import labelled_findings
from candlewick.llm import secrets
from candlewick.llm.secrets import FINDINGS, candidates, fixed_spans, mask_secrets, scan_secrets, text_spans, train_network

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def network():
    return train_network(labelled_findings(FINDINGS))


def plain(text):
    found = [(*m.span(), 0) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_fixed_patterns():
    rng = random.Random(1)
    pieces = ["password", "API_KEY", "apikey", "token", "ſecret", "=", ": ", " = '", '"', "abc12", "AKIA", "AKIA" + "X9" * 8, "0f" * 12, "0f" * 11, "é", "𝄞", "\n", "-", "x"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert sorted(fixed_spans(text)) == plain(text), text


def test_network_on_new_findings(network):
    new = labelled_findings(2000, seed=77)
    label, found = np.array([f[3] for f in new]), network.secrets([f[:3] for f in new])
    assert found[label == 1].mean() > 0.95
    assert found[label == 0].mean() < 0.02


def test_rows(spark, network):
    secret = "ghp_" + "a8Kq2ZxP" * 4 + "0b1C"
    rows = [(1, None, "x"), (2, "", "x"), (3, f"é𝄞 key {secret} and password=hunter2hunter", "x"), (4, "word " * 30000 + secret, "x"), (4, "plain", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((r.doc_id, r.spans, r.n_assign) for r in scan_secrets(df, network).collect())
    assert found == [(1, "", 0), (2, "", 0), (3, "network:7:47,assign:52:74", 1), (4, "", 0), (4, "network:150000:150040", 0)]
    assert {r.text for r in mask_secrets(df, network).filter("doc_id < 4").collect()} == {None, "", "é𝄞 key [secret] and [secret]"}
    assert scan_secrets(df.limit(0), network).collect() == []


def test_candidates_are_what_patterns_leave():
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "7", " ", "-"], weights=[8, 4, 1, 1], k=80))
        spans = [(a, a + rng.randint(1, 20), 0) for a in rng.sample(range(60), rng.randint(0, 3))]
        free = "".join(" " if any(a <= k < b for a, b, _ in spans) else c for k, c in enumerate(text))
        runs = [m.span() for m in re.finditer(r"[a7-]+", text)]
        want = [m.span() for a, b in runs if b - a >= 16 for m in re.compile(r"[a7-]{16,}").finditer(free, a, b) if "a" in m[0]]
        assert list(candidates(text, spans)) == want


def test_long_texts(network, monkeypatch):
    """Megabytes of hashes, letters and base64 take linear time and bounded memory."""
    rng = random.Random(3)
    mixed = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=100_000))
    finding = ("data: ", mixed, "\n")
    whole = network.logits([finding])
    monkeypatch.setattr(secrets, "PIECE", 1 << 12)
    assert network.logits([finding]) == pytest.approx(whole, rel=1e-4)
    monkeypatch.undo()
    began = time.monotonic()
    hashes = ("0123456789abcdef" * 2 + " ") * 100_000
    assert len(text_spans([hashes], network)[0]) == 100_000
    for text in ("letters" * 500_000, mixed * 30):
        assert len(text_spans([text], network)[0]) <= 1
    assert time.monotonic() - began < 90
