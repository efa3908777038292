"""Remove passages that already stand in an earlier document, by sorting suffixes in ranges.

A passage is a string of 50 bytes of UTF-8. It is enough to sort some of the suffixes: in every
passage the 12-byte string with the smallest hash marks a place, and equal passages mark the same
place, so only suffixes that start at marked places, about one in twenty, are looked at. Each
travels with the bytes around its start that passages through it can cover.

Splitters taken from a sample of suffixes cut their order into ranges by the first eight bytes,
so equal starts never fall into two ranges. Each range is sorted by its leading bytes, eight at a
time, and within every run of suffixes with the same 12 bytes, passages that an earlier document
has as well are marked. Texts that repeat whole neighbourhoods within one batch are settled
before anything is sent, so a passage that very many documents share costs its range one row for
each batch and not one for each document.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.llm.words import mix, powers, text_bytes, text_slices
from coursepulse.session import checkpoint_root

#: Bytes of a passage, and of the string whose hash marks a place in it.
PASSAGE, MARK = 50, 12
#: Marked places that a passage can have, and bytes kept around a mark.
_PLACES = PASSAGE - MARK + 1
_BEFORE = _PLACES - 1
_AROUND = _BEFORE + PASSAGE
#: Suffixes sampled for the splitters, ranges for each shuffle partition, and suffixes compared at a time.
SAMPLE, RANGES, TOGETHER = 50_000, 4, 4_000
#: Bytes of text whose suffixes a task holds before it sends them to their ranges.
SLICE_BYTES = 2 << 20
#: Removed passages that are sent to all tasks at most; more are joined by shuffling the texts.
BROADCAST_SPANS = 2_000_000

_PLACE_BITS = 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UP = powers(_BASE, _AROUND)
_BYTE = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def marked_places(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places in ``raw`` with the smallest hash in some passage of a text; ``offsets`` bound the texts."""
    found = [np.zeros(0, dtype=np.int64)]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    low = np.uint64((1 << _PLACE_BITS) - 1)
    for base in range(0, len(raw), 1 << 20):
        part = raw[base:base + (1 << 20) + PASSAGE].astype(np.uint64)
        if len(part) < PASSAGE:
            break
        two = part[:-1] | part[1:] << np.uint64(8)
        four = two[:-2] | two[2:] << np.uint64(16)
        eight = four[:-4] | four[4:] << np.uint64(32)
        marks = mix(eight[:len(eight) - 4] * _BASE ^ four[8:8 + len(eight) - 4])
        least = marks & ~low | np.arange(len(marks), dtype=np.uint64)
        width = 1
        while width * 2 <= _PLACES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = _PLACES - width
        least = np.minimum(least[:len(least) - rest], least[rest:])[:1 << 20]
        start = base + np.arange(len(least))
        whole = start + PASSAGE <= ends[start]
        places = (least[whole] & low).astype(np.int64) + base
        found.append(places[np.flatnonzero(np.diff(places, prepend=-1))])
    return np.unique(np.concatenate(found))


class Suffixes:
    """Marked suffixes: the bytes around each, how many on either side are its text's, its document and place."""

    def __init__(self, around: np.ndarray, before: np.ndarray, after: np.ndarray, doc: np.ndarray, at: np.ndarray):
        self.parts = (around, before, after, doc, at)

    def __getitem__(self, some) -> Suffixes:
        return Suffixes(*(p[some] for p in self.parts))

    @classmethod
    def of(cls, column: pa.Array, docs: np.ndarray) -> Suffixes:
        raw, offsets = text_bytes(column)
        places = marked_places(raw, offsets)
        text = np.searchsorted(offsets, places, "right") - 1
        before = np.minimum(places - offsets[text], _BEFORE)
        after = np.minimum(offsets[text + 1] - places, PASSAGE)
        padded = np.concatenate([np.zeros(_BEFORE, np.uint8), raw, np.zeros(PASSAGE, np.uint8)])
        around = np.lib.stride_tricks.sliding_window_view(padded, _AROUND)[places]
        edge = np.flatnonzero((before < _BEFORE) | (after < PASSAGE))
        column_number = np.arange(_AROUND)
        around[edge] *= (column_number >= _BEFORE - before[edge, None]) & (column_number < _BEFORE + after[edge, None])
        return cls(around, before.astype(np.uint8), after.astype(np.uint8), docs[text], (places - offsets[text]).astype(np.int64))

    def leading(self, first: int = 0) -> np.ndarray:
        """Eight bytes of each suffix from its byte ``first`` on, as numbers in the order of the bytes."""
        some = np.ascontiguousarray(self.parts[0][:, _BEFORE + first:_BEFORE + first + 8])
        return some.view(">u8").ravel().astype(np.uint64)

    def packed(self) -> bytes:
        out = io.BytesIO()
        for p in self.parts:
            np.save(out, p)
        return pa.Codec("zstd", compression_level=6).compress(out.getvalue(), asbytes=True)

    @classmethod
    def unpacked(cls, blobs: list[tuple[bytes, int]]) -> Suffixes:
        opened = [io.BytesIO(pa.decompress(b, n, "zstd", asbytes=True)) for b, n in blobs]
        return cls(*(np.concatenate([np.load(f) for f in opened]) for _ in range(5)))

    def _sums(self) -> np.ndarray:
        sums = np.zeros((len(self.parts[0]), _AROUND + 1), dtype=np.uint64)
        np.cumsum(_BYTE[self.parts[0]] * _UP[:_AROUND], axis=1, out=sums[:, 1:])
        return sums

    def spans(self, gone: np.ndarray) -> np.ndarray:
        """Document, start and end of what the removed passages of each suffix cover; ``gone`` tells them by their first byte."""
        some = np.flatnonzero(gone.any(axis=1))
        first, last = gone[some].argmax(axis=1), _PLACES - 1 - gone[some, ::-1].argmax(axis=1)
        doc, at = self.parts[3][some], self.parts[4][some] - _BEFORE
        return np.stack([doc, at + first, at + last + PASSAGE])

    def passages(self) -> np.ndarray:
        """Which passages through each suffix's start lie within its text."""
        first = np.arange(_PLACES)
        _, before, after, _, _ = self.parts
        return (first >= _BEFORE - before[:, None].astype(int)) & (first + PASSAGE <= _BEFORE + after[:, None].astype(int))

    def settled(self) -> tuple[Suffixes, np.ndarray]:
        """The suffixes without those whose surroundings stand in an earlier document of this batch, and the latter's spans."""
        whole = np.empty(len(self.parts[0]), dtype=np.uint64)
        for i in range(0, len(whole), TOGETHER):
            whole[i:i + TOGETHER] = (_BYTE[self.parts[0][i:i + TOGETHER]] * _UP[:_AROUND]).sum(axis=1, dtype=np.uint64)
        whole = mix(whole + self.parts[1] * _BASE + self.parts[2])
        order = np.lexsort((self.parts[3], whole))
        begins = np.flatnonzero(np.diff(whole[order], prepend=whole[order[:1]] ^ np.uint64(1)))
        first = np.repeat(self.parts[3][order][begins], np.diff(np.append(begins, len(order))))
        later = np.zeros(len(order), dtype=bool)
        later[order] = self.parts[3][order] > first
        return self[~later], self[later].spans(self[later].passages())

    def compared(self) -> np.ndarray:
        """Spans of passages that an earlier document among these suffixes has as well."""
        inside = self.passages()
        sums = self._sums()
        down = _UP[:_PLACES][::-1]
        hashes = mix((sums[:, PASSAGE:] - sums[:, :_PLACES]) * down)[inside]
        doc = np.broadcast_to(self.parts[3][:, None], inside.shape)[inside]
        order = np.argsort(hashes)
        begins = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[:1]] ^ np.uint64(1)))
        earliest = np.repeat(np.minimum.reduceat(doc[order], begins), np.diff(np.append(begins, len(order)))) \
            if len(order) else doc
        later = np.zeros(len(order), dtype=bool)
        later[order] = doc[order] > earliest
        gone = np.zeros(inside.shape, dtype=bool)
        gone[inside] = later
        return self.spans(gone)


def repeated_spans(suffixes: Suffixes) -> Iterator[np.ndarray]:
    """Sort a range of suffixes and compare those that start alike."""
    one, two = suffixes.leading(), suffixes.leading(MARK - 8)
    order = np.lexsort((two, one))
    new = (np.diff(one[order], prepend=one[order[:1]] ^ np.uint64(1)) != 0) \
        | (np.diff(two[order], prepend=two[order[:1]]) != 0)
    begins = np.append(np.flatnonzero(new), len(order))
    size = np.diff(begins)
    docs = suffixes.parts[3][order]
    several = np.maximum.reduceat(docs, begins[:-1]) > np.minimum.reduceat(docs, begins[:-1]) if len(order) else size
    order, size = order[np.repeat(several, size)], size[several]
    ends, start = np.cumsum(size), 0
    while start < len(order):
        stop = int(ends[max(np.searchsorted(ends, start + TOGETHER, "right") - 1, np.searchsorted(ends, start, "right"))])
        yield suffixes[order[start:stop]].compared()
        start = stop


def _as_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in spans], ["key", "start", "stop"])


def _merged(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans joined where they touch."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.append(True, start[1:] > reach[:-1])) if len(start) else np.zeros(0, dtype=int)
    return start[new], reach[np.append(new[1:], len(start)) - 1] if len(start) else reach


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans (``key``, and ``spans``: ``start`` and ``stop`` in bytes) of every document that earlier ones hold."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.where(F.col(key).isNotNull() & (F.octet_length(text) >= PASSAGE)).select(F.col(key).cast("long").alias("key"), text)
    ranges = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def first_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                found = Suffixes.of(part, np.zeros(len(part), dtype=np.int64)).leading()
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["first"])

    some = texts.orderBy(F.xxhash64("key"), "key").limit(SAMPLE // 50)
    sample = np.sort(some.mapInArrow(first_bytes, "first long").orderBy(F.xxhash64("first")).limit(SAMPLE)
                     .toArrow().column("first").to_numpy().view(np.uint64))
    splitters = sample[np.linspace(0, len(sample), ranges, endpoint=False).astype(int)[1:]] if len(sample) else sample

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1), SLICE_BYTES):
                keys = batch.column(0).slice(at, len(part)).to_numpy()
                at += len(part)
                left, spans = Suffixes.of(part, keys).settled()
                number = np.searchsorted(splitters, left.leading(), "right")
                order = np.argsort(number, kind="stable")
                cuts = np.searchsorted(number[order], np.arange(ranges + 1))
                full = np.flatnonzero(np.diff(cuts))
                blobs = []
                for r in full:
                    one = left[order[cuts[r]:cuts[r + 1]]]
                    blobs.append((one.packed(), sum(p.nbytes for p in one.parts) + 5 * 128))
                kind = pa.array([0] * len(blobs) + [1])
                flat = io.BytesIO()
                np.save(flat, spans)
                yield pa.RecordBatch.from_arrays([
                    pa.array([*full.tolist(), int(keys[0]) % ranges], pa.int64()), kind,
                    pa.array([*(n for _, n in blobs), 0], pa.int64()),
                    pa.array([*(b for b, _ in blobs), flat.getvalue()], pa.binary())], ["range", "kind", "size", "data"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (dict(zip(batch.schema.names, (x.as_py() for x in row))) for batch in batches for row in zip(*batch.columns))
        for (_, settled), some in itertools.groupby(rows, lambda row: (row["range"], row["kind"])):
            if settled:
                yield from (_as_batch(np.load(io.BytesIO(row["data"]))) for row in some)
            else:
                for spans in repeated_spans(Suffixes.unpacked([(row["data"], row["size"]) for row in some])):
                    yield _as_batch(spans)

    sent = texts.mapInArrow(ranged, "range long, kind long, size long, data binary").repartition("range").sortWithinPartitions("range", "kind")
    found = sent.mapInArrow(compared, "key long, start long, stop long")

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])))
    def merged(lists: pa.Array) -> pa.Array:
        out = []
        for one in lists:
            flat = one.values
            a, b = _merged(flat.field("start").to_numpy(), flat.field("stop").to_numpy())
            out.append([{"start": x, "stop": y} for x, y in zip(a.tolist(), b.tolist())])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))

    return found.groupBy("key").agg(merged(F.collect_list(F.struct("start", "stop"))).alias("spans")).checkpoint()


def without_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from every text the bytes of passages that documents with smaller keys hold.

    Passages are looked for in the texts as given, so one that an earlier document loses still
    counts as being there. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs that were cut) and
    ``left``, the bytes that stay; a cut can fall inside a character. A null text counts as
    empty. Rows with a null key are neither cut nor looked up; rows that share a key never cut
    each other, and what is cut from one is cut at the same places from the others.
    """
    spans = repeated_passages(docs, key, text).select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    total = spans.agg(F.sum(F.size("_spans"))).first()[0] or 0
    joined = docs.join(F.broadcast(spans) if total <= BROADCAST_SPANS else spans, F.col(key) == F.col("_key"), "left")

    @F.arrow_udf(T.BinaryType())
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for one, gone in zip(texts, lists):
            whole, at, left = one.as_buffer().to_pybytes(), 0, []
            for span in gone.as_py():
                left.append(whole[at:span["start"]])
                at = span["stop"]
            out.append(b"".join([*left, whole[at:]]))
        return pa.array(out, pa.binary())

    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    left = F.when(F.col("_spans").isNull(), whole).otherwise(cut(whole, F.coalesce("_spans", F.array())))
    return joined.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "left": left,
                               "n_spans": F.coalesce(F.size("_spans"), F.lit(0)).cast("long")}) \
        .withColumn("n_removed", F.col("n_bytes") - F.octet_length("left")).drop("_key", "_spans")
