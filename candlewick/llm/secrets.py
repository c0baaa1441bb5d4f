"""Secrets in texts: fixed patterns and a character convolutional network.

The patterns find assignments of passwords and keys, access key ids and long
hexadecimal strings. Every other string that may be a secret is judged with its
surroundings by a small network. It is trained in numpy on labelled findings;
its outputs are calibrated on findings held back from training, which also set
the highest threshold that keeps the wanted recall.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.findings import labelled_findings

#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "network")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGNED = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A string that may be a secret has so many characters and a letter.
LEAST = 16
_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % LEAST)
_LETTER = re.compile(r"[A-Za-z]")

#: Characters of context before and after a candidate that the network reads.
BEFORE, AFTER = 24, 8
#: Findings that the network is trained and calibrated on.
FINDINGS = 6_000
RECALL = 0.98
WIDTH, FILTERS = 5, 24
#: Characters that the network reads at once.
PIECE = 1 << 15
_CLASSES = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789", "+/", "=", "_-", ".", ":", "\"'`", " \t", "\n\r"]
_CLASS = {c: k + 1 for k, letters in enumerate(_CLASSES) for c in letters}
_SIZE = len(_CLASSES) + 2


def _codes(findings: list[tuple[str, str, str]], room: int) -> tuple[np.ndarray, np.ndarray]:
    """Character classes (inside and outside the candidate apart) and the
    candidate's places, for candidates of at most ``room`` characters."""
    codes = np.zeros((len(findings), BEFORE + room + AFTER), np.uint8)
    inside = np.zeros(codes.shape, bool)
    for row, (before, value, after) in enumerate(findings):
        before, after = before[-BEFORE:], after[:AFTER]
        text = before + value + after
        at = BEFORE - len(before)
        codes[row, at : at + len(text)] = [_CLASS.get(c, _SIZE - 1) for c in text]
        inside[row, BEFORE : BEFORE + len(value)] = True
    return codes + np.uint8(_SIZE) * inside, inside


@dataclass(frozen=True)
class Network:
    """A convolution, pooled over the candidate (largest and mean) and its
    context (largest), and a logistic output with its calibration."""

    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def filtered(self, codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filters of every window, whether its middle lies in the candidate, and the windows."""
        windows = np.lib.stride_tricks.sliding_window_view(np.eye(2 * _SIZE, dtype=np.float32)[codes], WIDTH, axis=1)
        rows, places = windows.shape[:2]
        windows = windows.reshape(rows, places, -1)
        return np.maximum(windows @ self.kernel + self.bias, 0), inside[:, WIDTH // 2 : WIDTH // 2 + places], windows

    def pooled(self, codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pooled filters with the places they come from and the windows read."""
        filters, mid, windows = self.filtered(codes, inside)
        rows = len(filters)
        own = np.where(mid[..., None], filters, -1).argmax(axis=1)
        other = np.where(mid[..., None], -1, filters).argmax(axis=1)
        mean = (filters * mid[..., None]).sum(axis=1) / np.maximum(mid.sum(axis=1), 1)[:, None]
        at = np.arange(rows)[:, None], np.arange(FILTERS)[None]
        return np.concatenate([filters[at[0], own, at[1]], filters[at[0], other, at[1]], mean, np.ones((rows, 1), np.float32)], axis=1), np.stack([own, other]), windows

    def pooled_in_pieces(self, finding: tuple[str, str, str]) -> np.ndarray:
        """Pooled filters of a candidate of any length, in bounded memory."""
        codes, inside = _codes([finding], len(finding[1]))
        own, other, total = np.full(FILTERS, -1.0), np.full(FILTERS, -1.0), np.zeros(FILTERS)
        for at in range(0, codes.shape[1] - WIDTH + 1, PIECE):
            part = slice(at, at + PIECE + WIDTH - 1)
            filters, mid, _ = self.filtered(codes[:, part], inside[:, part])
            own = np.maximum(own, np.where(mid[..., None], filters, -1).max(axis=(0, 1)))
            other = np.maximum(other, np.where(mid[..., None], -1, filters).max(axis=(0, 1)))
            total += filters[mid].sum(axis=0)
        return np.concatenate([own, other, total / len(finding[1]), [1.0]])

    def logits(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        """Outputs before calibration. Candidates of like length are padded together."""
        out = np.empty(len(findings))
        rooms = np.array([max(32, 1 << (len(v) - 1).bit_length()) for _, v, _ in findings], np.int64)
        for room in np.unique(rooms):
            rows = np.flatnonzero(rooms == room)
            if room > PIECE:
                out[rows] = [self.pooled_in_pieces(findings[i]) @ self.out for i in rows]
                continue
            for part in np.split(rows, range(PIECE // int(room), len(rows), PIECE // int(room))):
                out[part] = self.pooled(*_codes([findings[i] for i in part], int(room)))[0] @ self.out
        return out

    def secrets(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        """Whether each candidate is taken for a secret."""
        return _chance(self.scale[0] * self.logits(findings) + self.scale[1]) >= self.threshold


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(findings: list[tuple[str, str, str, int]], recall: float = RECALL, rounds: int = 6, seed: int = 3) -> Network:
    """A network for findings ``(before, value, after, label)``. The last third calibrates it."""
    rng = np.random.default_rng(seed)
    cut = len(findings) * 2 // 3
    texts, labels = [f[:3] for f in findings], np.array([f[3] for f in findings], np.float32)
    weights = [rng.normal(0, 0.2, (2 * _SIZE * WIDTH, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.2, 3 * FILTERS + 1).astype(np.float32)]
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    by_length = np.array(sorted(range(cut), key=lambda i: len(texts[i][1])))
    for _ in range(rounds):
        parts = np.array_split(by_length, max(1, cut // 64))
        for part in rng.permutation(len(parts)):
            rows = parts[part]
            network = Network(*weights)
            codes, inside = _codes([texts[i] for i in rows], max(len(texts[i][1]) for i in rows))
            pooled, at, windows = network.pooled(codes, inside)
            error = (_chance(pooled @ weights[2]) - labels[rows]) / len(rows)
            back = error[:, None] * weights[2][None]
            places, each, column = windows.shape[1], np.arange(len(rows))[:, None], np.arange(FILTERS)[None]
            mid = inside[:, WIDTH // 2 : WIDTH // 2 + places]
            grad = back[:, None, 2 * FILTERS : 3 * FILTERS] * (mid / np.maximum(mid.sum(axis=1), 1)[:, None])[..., None]
            grad[each, at[0], column] += back[:, :FILTERS]
            grad[each, at[1], column] += back[:, FILTERS : 2 * FILTERS]
            grad *= windows @ weights[0] + weights[1] > 0
            slopes = [np.tensordot(windows, grad, ([0, 1], [0, 1])), grad.sum(axis=(0, 1)), pooled.T @ error]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                weights[k] = (weights[k] - 0.01 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    network = Network(*weights)
    logits, held = network.logits(texts[cut:]), labels[cut:]
    scale = np.array([1.0, 0.0])
    x = np.stack([logits, np.ones(len(logits))], axis=1)
    for _ in range(30):
        p = _chance(x @ scale)
        slope = x.T @ (held - p) - 0.1 * (scale - [1, 0])
        scale = scale + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope), -1, 1)
    secret = np.sort(_chance(x @ scale)[held == 1])
    return Network(*weights, scale=tuple(map(float, scale)), threshold=float(secret[int(len(secret) * (1 - recall))]))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, place in KINDS) of what the patterns find."""
    out = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGNED):
        out += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        out += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    return out + [(run.start() + m.start(), run.start() + m.end(), 2) for run in _RUN.finditer(text) for m in _HEX.finditer(run[0])]


def candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of every string that may be a secret, without what ``spans`` cover."""
    spans, k, done = sorted(spans), 0, 0
    for run in _RUN.finditer(text):
        at, end = max(run.start(), done), run.end()
        while k < len(spans) and spans[k][0] < end:
            if spans[k][0] - at >= LEAST and _LETTER.search(text, at, spans[k][0]):
                yield at, spans[k][0]
            done = max(done, spans[k][1])
            at, k = max(at, done), k + 1
        if end - at >= LEAST and _LETTER.search(text, at, end):
            yield at, end


def text_spans(texts: list[str], network: Network) -> list[list[tuple[int, int, int]]]:
    """All spans of each text, sorted. The network judges what the patterns leave."""
    spans = [fixed_spans(t) for t in texts]
    places, findings = [], []
    for row, text in enumerate(texts):
        for a, b in candidates(text, spans[row]):
            places.append((row, a, b))
            findings.append((text[max(0, a - BEFORE) : a], text[a:b], text[b : b + AFTER]))
    if findings:
        for (row, a, b), secret in zip(places, network.secrets(findings), strict=True):
            if secret:
                spans[row].append((a, b, 3))
    return [sorted(s, key=lambda x: (x[0], x[2])) for s in spans]


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def scan_secrets(documents: DataFrame, network: Network | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text.

    Returns one row per input row: ``id_col``, ``n_assign``, ``n_access``,
    ``n_hex``, ``base_sha256`` (of the patterns' spans as listed in
    ``spans``) and ``spans``: ``kind:start:end`` of all spans in order, joined
    by commas; places count characters and the end is not included. A null
    text is empty and an empty one has no spans. Whole texts are searched, in
    a time that grows with their length. Outside the fixed patterns, strings
    of under 16 characters or without a letter are not judged. Repeated rows
    are scanned alike. An empty table gives an empty result; other columns are ignored.
    """
    network = network or train_network(labelled_findings(FINDINGS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = text_spans([t or "" for t in batch.column("text").to_pylist()], network)
            counts = [pa.array([sum(s[2] == k for s in x) for x in spans], pa.int64()) for k in range(3)]
            fixed = [hashlib.sha256(_listed([s for s in x if s[2] < 3]).encode()).hexdigest() for x in spans]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *counts, pa.array(fixed, pa.string()), pa.array(map(_listed, spans), pa.string())], names=[id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    rows = documents.select(id_col, F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"`{id_col}` {dict(rows.dtypes)[id_col]}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """The text with ``mask`` for every stretch that spans cover."""
    out, done = [], 0
    for a, b, _ in spans:
        if a >= done:
            out += [text[done:a], mask]
        done = max(done, b)
    return "".join(out) + text[done:]


def mask_secrets(documents: DataFrame, network: Network | None = None, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with secrets in ``text_col`` replaced by
    ``mask``. Null texts stay null; texts without secrets stay as they are."""
    network = network or train_network(labelled_findings(FINDINGS))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            spans = text_spans([t or "" for t in texts], network)
            clean = pa.array([t if t is None else masked(t, s, mask) for t, s in zip(texts, spans, strict=True)], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, clean)

    return documents.mapInArrow(replace, documents.schema)
