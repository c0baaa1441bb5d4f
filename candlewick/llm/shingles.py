"""Words and word shingles of Arrow text columns, as 64-bit hashes.

Words are runs of bytes outside ASCII white space, compared without regard to
the case of A-Z. All hashing runs over whole text buffers in numpy and gives
the same values on every machine. Two different words or shingles share a
hash with a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; one longer text is a slice of its own.
SLICE = 4 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows of a string column; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words begin among them."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    border = offsets[(offsets > 0) & (offsets < len(data))]
    starts[border] = inside[border]
    ends[border - 1] = inside[border - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    power = np.full(len(data), _ODD)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.cumsum(_BYTE[data] * power, dtype=np.uint64)
    value = total[last] - np.where(first > 0, total[np.maximum(first, 1) - 1], np.uint64(0))
    back = np.full(len(data), _BACK)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix(value * back[first] + (last - first).astype(np.uint64)), np.searchsorted(first, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of ``width``
    words. A shorter text is one shingle, one without words an empty set."""
    for _, data, offsets in text_slices(column):
        words, at = word_hashes(data, offsets)
        joined = words.copy()
        for k in range(1, width):
            joined[: len(words) - k] = joined[: len(words) - k] * _ODD + words[k:] if len(words) > k else 0
        joined = mix(joined)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= width:
                own = np.sort(joined[a : b - width + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                short = np.array([b - a], np.uint64)
                for word in words[a:b]:
                    short = mix(short * _ODD + word)
                yield short
            else:
                yield np.empty(0, np.uint64)
