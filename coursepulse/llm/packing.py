"""Pack tokenized documents into training sequences of one length with hardly any padding.

Documents are dealt out at random to tasks, and each task packs groups of them by themselves, so
no group needs to know of another. Within a group every document first gives whole sequences of its own; what
remains of each is packed by first-fit decreasing: the longest pieces go first, each into the first
sequence with enough room. A tournament tree over the room left in the sequences finds it in a
number of steps that grows with the logarithm of their number. Room that no whole piece fits is
closed in the end by cutting up the pieces of the emptiest sequences.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.words import text_slices

#: Tokens of a group of documents that are packed together, as soon as there are so many.
GROUP_TOKENS = 2_000_000
#: Room that is left as padding: smaller gaps aren't worth a cut.
LEAST_CUT = 4

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def byte_encoding(path: str, end_of_text: str = "<|endoftext|>"):
    """The byte-level vocabulary of a rank file; ``end_of_text`` in a text has the first id behind the ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={end_of_text: len(ranks)})


class Tournament:
    """The room left in a row of bins; every node holds the larger room of the two below it."""

    def __init__(self, bins: int, room: int):
        self._first = 1 << max(bins - 1, 0).bit_length()
        self._best = [room] * (2 * self._first)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin that has it, and return the bin's number."""
        best, i = self._best, 1
        while i < self._first:
            i *= 2
            if best[i] < size:
                i += 1
        found = i - self._first
        best[i] -= size
        while i > 1:
            i //= 2
            best[i] = max(best[2 * i], best[2 * i + 1])
        return found


def first_fit_decreasing(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bin of each piece, with no piece longer than ``room``."""
    rooms, out = Tournament(len(sizes), room), np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        out[i] = rooms.place(int(sizes[i]))
    return out


def packed(sizes: np.ndarray, room: int, least_cut: int = LEAST_CUT) -> np.ndarray:
    """Pack documents of these sizes: rows of document, start in it, length, sequence and offset there.

    All sequences but one are filled up to fewer than ``least_cut`` tokens, each gapless from its start.
    """
    whole, rest = sizes // room, sizes % room
    doc = np.repeat(np.arange(len(sizes)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * room
    full = np.stack([doc, start, np.full(len(doc), room), np.arange(len(doc)), np.zeros(len(doc), dtype=np.int64)], axis=1)
    left = np.flatnonzero(rest)
    bins = first_fit_decreasing(rest[left], room)
    held: list[list[tuple[int, int, int]]] = [[] for _ in range(int(bins.max(initial=-1)) + 1)]
    for d, b in zip(left.tolist(), bins.tolist()):
        held[b].append((d, int(whole[d]) * room, int(rest[d])))
    used = np.bincount(bins, rest[left], len(held)).astype(int).tolist()
    order = sorted(range(len(held)), key=lambda b: -used[b])
    target, donor = 0, len(order) - 1
    while target < donor:
        to, source = order[target], order[donor]
        gap = room - used[to]
        if gap < least_cut:
            target += 1
            continue
        d, at, length = held[source].pop()
        given = min(gap, length)
        held[to].append((d, at, given))
        if length > given:
            held[source].append((d, at + given, length - given))
        used[to] += given
        used[source] -= given
        donor -= not held[source]
    rows, number = [], len(full)
    for pieces in held:
        offset = 0
        for d, at, length in pieces:
            rows.append((d, at, length, number, offset))
            offset += length
        number += bool(pieces)
    return np.concatenate([full, np.array(rows, dtype=np.int64).reshape(-1, 5)])


def pack(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", room: int = 1024, end: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``room`` tokens, padded to that length by the reader.

    ``path`` is a rank file of a byte-level vocabulary that all machines can read. A document is
    its tokens and the id ``end`` after them; a null or empty text is that id alone. Returns one row
    a piece: ``key``, ``start`` (tokens of the document before it), ``length``, ``ids`` (unsigned
    32-bit little-endian numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` there. Rows are packed
    one by one, so repeated rows and rows that share a key, or have none, all keep their tokens.
    """

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        """Keys and tokens of one group of documents after the other."""
        encoding = byte_encoding(path)
        keys, tokens, total = [], [], 0
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1), 1 << 20):
                keys.append(batch.column(0).slice(at, len(part)))
                at += len(part)
                for one in part.to_pylist():
                    found = encoding.encode_to_numpy(one or "", allowed_special="all")
                    tokens.append(np.append(found, np.uint32(end)).astype("<u4"))
                    total += len(tokens[-1])
                if total >= GROUP_TOKENS:
                    yield pa.concat_arrays(keys), tokens
                    keys, tokens, total = [], [], 0
        if tokens:
            yield pa.concat_arrays(keys), tokens

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for keys, tokens in grouped(batches):
            sizes = np.array([len(t) for t in tokens], dtype=np.int64)
            found = packed(sizes, room)
            for i in range(0, len(found), 4096):
                doc, start, length, sequence, offset = found[i:i + 4096].T
                ids = [tokens[d][a:a + n].tobytes() for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(ids, pa.binary()),
                     pa.array(sizes[doc]), pa.array(sequence + number), pa.array(offset)],
                    [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            number += int(found[:, 3].max()) + 1

    kind = docs.schema[key].dataType.simpleString()
    dealt = docs.select(key, text).repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return dealt.mapInArrow(pieces, f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, "
                                    "sequence_id long, offset long")
