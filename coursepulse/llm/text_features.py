"""Hashed text features for linear models that are trained in numpy and applied on Spark.

A text's features are its distinct words (letters and digits, A-Z read as a-z) and the distinct
last three bytes of its white-space-separated pieces, which show punctuation, symbols and
capitals; each is hashed to one of a fixed number of columns. A bounded sample of texts comes to
the driver as feature numbers for training; scoring sends a weight for each column to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.llm.words import hash_words, mix, punctuation, text_bytes, text_slices

#: Columns that features are hashed to, as a power of two.
BITS = 18

#: Bytes of text whose features a task holds at a time; hashing takes some thirty times as much memory.
SLICE_BYTES = 1 << 20


def hashed_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature numbers of each text, and where each text's begin."""
    plain = hash_words(column, breaks=punctuation())
    pieces = hash_words(column)
    raw, _ = text_bytes(column)
    tail = np.zeros(len(pieces.stops), dtype=np.uint64)
    for k in (3, 2, 1):
        at = pieces.stops - k
        inside = at >= pieces.starts
        tail[inside] = (tail[inside] << np.uint64(8)) | raw[at[inside]]
    shift = np.uint64(64 - BITS)
    keys = []
    for hashes, splits in ((plain.hashes, plain.splits), (mix(tail + np.uint64(1)), pieces.splits)):
        row = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(splits))
        keys.append((row << np.uint64(BITS)) | (hashes >> shift))
    keys = np.unique(np.concatenate(keys))
    splits = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int32), splits


def row_sums(values: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two splits; 0 where there are none."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[splits[1:]] - sums[splits[:-1]]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def feature_numbers(texts: pa.Array) -> pa.Array:
    """The distinct feature numbers of each text."""
    parts = []
    for part in text_slices(texts, SLICE_BYTES):
        found, splits = hashed_features(part)
        parts.append(pa.ListArray.from_arrays(pa.array(splits, pa.int32()), pa.array(found, pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def column_counts(features: list[np.ndarray]) -> np.ndarray:
    """The number of texts that have each column."""
    return np.bincount(np.concatenate([np.zeros(0, dtype=np.int32), *features]), minlength=1 << BITS)


def copy_mark(features: np.ndarray, hashes: int = 3) -> bytes:
    """Min-hashes of a text's features, in which near copies mostly agree; the larger the corpus, the more are needed."""
    salts = mix(np.arange(1, hashes + 1, dtype=np.uint64))[:, None]
    return mix(features.astype(np.uint64) * np.uint64(0x10001) ^ salts).min(axis=1).tobytes() if len(features) else b""


def without_copies(features: list[np.ndarray]) -> list[np.ndarray]:
    """One of each group of texts that agree in three min-hashes, as near copies mostly do."""
    first = {copy_mark(f): f for f in reversed(features)}
    return list(reversed(first.values()))


class Sample:
    """Feature numbers of a bounded sample of texts, in the ``used`` columns: by default those that aren't rare.

    A text's value in each of its columns is one over the square root of their number (or one,
    if not ``scaled``), as in ``linear_score``.
    """

    def __init__(self, features: list[np.ndarray], scaled: bool, used: np.ndarray | None = None):
        counts = np.array([len(f) for f in features], dtype=np.int64)
        found = np.concatenate([np.zeros(0, dtype=np.int32), *features])
        used = column_counts(features) >= 4 if used is None else used
        self.columns, self._number = np.flatnonzero(used), np.cumsum(used) - 1
        keep = used[found]
        row = np.repeat(np.arange(len(features)), counts)[keep]
        self._column, self._splits = self._number[found[keep]], np.searchsorted(row, np.arange(len(features) + 1))
        size = 1 / np.sqrt(np.maximum(counts, 1)) if scaled else np.ones(len(features))
        self._row, self._size = row, size

    def product(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each text."""
        return row_sums(weights[self._column], self._splits) * self._size

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        """The sum over texts of each column's value times the text's slope."""
        return np.bincount(self._column, (slopes * self._size)[self._row], minlength=len(self.columns))

    def spread(self, weights: np.ndarray) -> np.ndarray:
        """Weights for all columns, 0 for those that weren't used."""
        out = np.zeros(1 << BITS, dtype=np.float32)
        out[self.columns] = weights
        return out


class Adam:
    """The Adam step for one array of parameters."""

    def __init__(self, size: int, rate: float):
        self._mean, self._square, self._n, self._rate = np.zeros(size), np.zeros(size), 0, rate

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self._n += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        return -self._rate * (self._mean / (1 - 0.9 ** self._n)) / (np.sqrt(self._square / (1 - 0.99 ** self._n)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def sampled(keys: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows, picked by a hash of ``key``."""
    return keys.orderBy(F.xxhash64(key), key).limit(n)


def gather(docs: DataFrame, chosen: DataFrame, key: str, text: str, value: str) -> tuple[list[np.ndarray], np.ndarray]:
    """The feature numbers of the chosen documents and their ``value``, brought to the driver as packed arrays."""
    found = docs.select(key, text).join(F.broadcast(chosen), key).select(
        key, value, feature_numbers(F.coalesce(text, F.lit(""))).alias("features"))
    table = found.orderBy(F.xxhash64(key, value), key).select(value, "features").toArrow()
    features: list[np.ndarray] = []
    for part in table.column("features").chunks:
        numbers, ends = part.values.to_numpy(), part.offsets.to_numpy()
        features += [numbers[a:b] for a, b in zip(ends, ends[1:])]
    return features, table.column(value).to_numpy()


def linear_score(text: Column, weights: np.ndarray, scaled: bool) -> Column:
    """The weighted sum of each whole text's features; 0 for a null or empty text."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = [np.zeros(0)]
            for part in text_slices(batch, SLICE_BYTES):
                found, splits = hashed_features(part)
                sums = row_sums(weights[found], splits)
                out.append(sums / np.sqrt(np.maximum(np.diff(splits), 1)) if scaled else sums)
            yield pa.array(np.concatenate(out), pa.float64())

    return scored(F.coalesce(text, F.lit("")))
