"""Vectorised word handling on Arrow text columns, shared by the operators that run numpy.

A column's words are the runs of bytes between ASCII white space (space and U+0009 to U+000D).
They are hashed to 64 bits straight from the column's buffer, without making Python strings:
each byte is looked up in a table of random numbers and a word's hash is the polynomial of its
bytes, taken from running sums, then mixed. Long columns are worked through in blocks, so the
memory needed doesn't grow with the column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


@dataclass
class Words:
    """The words of some texts: a hash each, and for words cut from text their first byte and the one after the last.

    Text ``i`` has words ``splits[i]`` to ``splits[i + 1]``.
    """

    hashes: np.ndarray
    splits: np.ndarray
    starts: np.ndarray | None = None
    stops: np.ndarray | None = None


def punctuation() -> np.ndarray:
    """Breaks at every ASCII character that isn't a letter or digit, by byte."""
    breaks = np.zeros(256, dtype=bool)
    breaks[[i for i in range(128) if not chr(i).isalnum()]] = True
    return breaks


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """The column in order, cut into runs of texts of about ``max_bytes``; a longer text stands alone."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        lengths = pc.fill_null(pc.binary_length(chunk), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = np.cumsum(lengths) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(chunk)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield chunk.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts in them. A null text is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, from 1 on."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_words(column: pa.Array, lower: bool = True, breaks: np.ndarray = _SPACE) -> Words:
    """Hash the words of every text; ``lower`` reads A-Z as a-z, ``breaks`` tells which bytes part words."""
    raw, offsets = text_bytes(column)
    solid = np.ones(len(raw) + 2, dtype=bool)
    solid[0] = solid[-1] = False
    solid[1:-1] = ~breaks[raw]
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = solid[1:-1][edges]  # a word never runs on into the next text
    ends[edges - 1] = solid[1:-1][edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    table = _BYTE_LOWER if lower else _BYTE
    up, down = powers(_BASE, BLOCK_BYTES), powers(_INVERSE, BLOCK_BYTES)
    first = 0
    while first < len(starts):
        a = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, a + BLOCK_BYTES, "right")))
        size = int(stops[last - 1] - a)
        if size > len(up):
            up, down = powers(_BASE, size), powers(_INVERSE, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[raw[a:a + size]] * up[:size], out=sums[1:])
        s, e = starts[first:last] - a, stops[first:last] - a
        hashes[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, stops)


def shingles(words: Words, size: int) -> Words:
    """Hashes of the runs of ``size`` words in each text; a text with fewer words has one for all of them."""
    n = np.diff(words.splits)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    splits = np.concatenate([[0], np.cumsum(count)])
    first = np.repeat(words.splits[:-1], count) + np.arange(splits[-1]) - np.repeat(splits[:-1], count)
    length = np.repeat(np.minimum(n, size), count)
    out = length.astype(np.uint64)
    for k in range(size):
        inside = k < length
        out[inside] = out[inside] * _BASE + words.hashes[first[inside] + k]
        out = mix(out)
    return Words(out, splits)
