"""Byte-level byte-pair encoding and decoding with a public vocabulary.

A text is split by a pattern and each piece is merged on its own. Distinct
pieces are merged together, many at a time: pieces of like length are rows of
one padded matrix, and every round merges each row's leftmost pair of the
lowest rank. Pairs are looked up in a hash table of numpy arrays; rows close up
after a merge, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the published vocabulary splits texts: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def splitter() -> Callable[[str], list[str]]:
    """Splits texts as PATTERN does. Python's own engine is twice as fast, but
    only where all characters lie in Unicode's first plane; it gets the classes as ranges."""
    plane = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)
    letter, number, space = ("".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}" for m in regex.finditer(k + "+", plane)) for k in (r"\p{L}", r"\p{N}", r"\s"))
    first = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+").findall
    every = regex.compile(PATTERN).findall
    return lambda text: (first if len(text.encode("utf-16-le")) == 2 * len(text) else every)(text)


#: Longest piece in bytes that is merged in a matrix; longer ones, such as a page without spaces, are merged by a heap.
LONGEST = 1024
#: Cells of one matrix.
CELLS = 1 << 18
#: Characters of text encoded at once, and pieces that a task remembers.
SLICE, REMEMBERED = 1 << 20, 200_000
_NONE = np.int64(1) << 40


class Vocabulary:
    """Tokens by rank, with a hash table of the pairs that merge."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.ranks = {t: k for k, t in enumerate(tokens)}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        ranks = self.ranks
        pairs = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NONE)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.merged[slot[placed]] = merged[placed]
            keys, merged, slot = keys[~placed], merged[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """From a file with a token in base 64 and its rank on each line."""
        ranks = dict(line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls([base64.b64decode(t) for t, _ in sorted(ranks.items(), key=lambda x: int(x[1]))])

    @cached_property
    def encoder(self) -> Encoder:
        """An encoder that tasks of one process share."""
        return Encoder(self)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's token; a large number if there is none or an end is missing."""
        keys = left << 32 | right
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.merged[slot], _NONE)
        todo = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0) & (left >= 0) & (right >= 0))
        slot, keys = slot.ravel()[todo], keys.ravel()[todo]
        while len(todo):
            slot = (slot + 1) & (len(self.keys) - 1)
            hit = self.keys[slot] == keys
            out.ravel()[todo[hit]] = self.merged[slot[hit]]
            on = ~hit & (self.keys[slot] >= 0)
            todo, slot, keys = todo[on], slot[on], keys[on]
        return out

    def merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of pieces of like length."""
        lengths = np.array([len(p) for p in pieces])
        ids = np.full((len(pieces), int(lengths.max()) + 1), -1, np.int64)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.merge_ranks(ids[:, :-1], ids[:, 1:])
        out: list = [None] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(axis=1)
            low = ranks[np.arange(len(rows)), at]
            over = low == _NONE
            if over.any():
                for k in np.flatnonzero(over):
                    out[rows[k]] = ids[k, : lengths[k]]
                rows, ids, ranks, lengths, at, low = (x[~over] for x in (rows, ids, ranks, lengths, at, low))
                if not len(rows):
                    break
            each = np.arange(len(rows))
            ids[each, at] = low
            # Every row loses the right half of its pair, so all stay of one width.
            stay = np.ones(ids.shape, bool)
            stay[each, at + 1] = False
            ids = ids[stay].reshape(len(rows), -1)
            stay = np.ones(ranks.shape, bool)
            stay[each, at] = False
            ranks = ranks[stay].reshape(len(rows), -1)
            lengths = lengths - 1
            right = np.flatnonzero(at < ranks.shape[1])
            ranks[right, at[right]] = self.merge_ranks(ids[right, at[right]], ids[right, at[right] + 1])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.merge_ranks(ids[left, at[left] - 1], ids[left, at[left]])
            if not ranks.shape[1]:
                for k, row in enumerate(rows):
                    out[row] = ids[k, : lengths[k]]
                break
        return out

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: the same merges, found by a heap."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.merge_ranks(ids[:-1], ids[1:])
        heap = [(int(ranks[k]), k) for k in np.flatnonzero(ranks < _NONE).tolist()]
        heapq.heapify(heap)
        tokens, now = self.tokens, ids.tolist()
        after, before = list(range(1, len(now) + 1)), list(range(-1, len(now) - 1))
        pair = lambda k: self.ranks.get(tokens[now[k]] + tokens[now[after[k]]]) if after[k] < len(now) else None
        while heap:
            rank, k = heapq.heappop(heap)
            if now[k] < 0 or pair(k) != rank:
                continue
            gone = after[k]
            now[k], now[gone], after[k] = rank, -1, after[gone]
            if after[k] < len(now):
                before[after[k]] = k
            for i in (before[k], k):
                if i >= 0 and (found := pair(i)) is not None:
                    heapq.heappush(heap, (found, i))
        return np.array([i for i in now if i >= 0], np.int64)

    def merge_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of every piece. One that is itself a token is left whole."""
        out: list = [np.array([self.ranks[p]]) if p in self.ranks else None for p in pieces]
        open_ = sorted((k for k, ids in enumerate(out) if ids is None), key=lambda k: len(pieces[k]))
        while open_ and len(pieces[open_[-1]]) > LONGEST:
            k = open_.pop()
            out[k] = self.merge_long(pieces[k])
        start = 0
        while start < len(open_):
            room = 1 << (len(pieces[open_[start]]) - 1).bit_length()
            end = start
            while end < len(open_) and len(pieces[open_[end]]) <= room and end - start < max(1, CELLS // room):
                end += 1
            for k, ids in zip(open_[start:end], self.merge_rows([pieces[k] for k in open_[start:end]]), strict=True):
                out[k] = ids
            start = end
        return out


class _Numbered(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Encodes texts and remembers the ids of pieces seen before."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.split = splitter()
        self._forget()

    def _forget(self) -> None:
        self.number, self.ids, self.starts, self.sizes = _Numbered(), np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.number) > REMEMBERED:
            self._forget()
        known = len(self.number)
        numbers = [np.fromiter(map(self.number.__getitem__, self.split(t)), np.int64) for t in texts]
        new = [p.encode() for p in list(self.number)[known:]]
        if new:
            merged = self.vocabulary.merge_pieces(new)
            sizes = np.array([len(m) for m in merged])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, *merged]).astype(np.uint32)
        out = []
        for n in numbers:
            sizes = self.sizes[n]
            ends = np.cumsum(sizes)
            out.append(self.ids[np.repeat(self.starts[n] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)])
        return out


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about SLICE characters; one longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > SLICE:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, without special tokens.

    Returns one row per input row: ``id_col``, ``n_tokens`` and ``ids``, packed
    as little-endian unsigned 32-bit integers as ``numpy.frombuffer`` reads
    them. A null or empty text has no ids. Repeated rows are encoded alike.
    An empty table gives an empty result; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            row = 0
            for texts in _slices([t or "" for t in batch.column("text").to_pylist()]):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col).slice(row, len(ids)), pa.array(map(len, ids), pa.int64()), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())], names=[id_col, "n_tokens", "ids"]
                )
                row += len(ids)

    rows = documents.select(id_col, F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"`{id_col}` {dict(rows.dtypes)[id_col]}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the UTF-8 bytes of the ids in ``ids_col``. Null ids decode to no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.tokens.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(i or b"", "<u4").tolist())) for i in batch.column(ids_col).to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(decode, encoded.select("*", F.lit(b"").alias("decoded")).schema)
