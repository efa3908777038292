"""Rank all documents for each item of a query set by the words they share, with exact results.

A document's score for an item sums, over the item's terms, the term's weight in the corpus times
how strongly the document holds it. Both sides form a hierarchy: items under nodes with the largest
weight that any item below has for a term, documents under nodes with the largest strength. The
product of two nodes bounds the scores of all pairs below them, so where it doesn't reach the
weakest last place that the items below have so far, the whole batch of pairs is skipped. What is
left gets its exact score in whole numbers.

Items come in blocks that are sent to all tasks, documents stay where they are. Each task gives its
own best documents of every item, and these are ranked in the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.words import hash_words, punctuation, text_slices

#: Items that are sent to all tasks at a time.
ITEM_BLOCK = 500
#: Items and documents below a node on each level, from the top; numbers of a table of documents by terms.
ITEM_NODES, DOC_NODES, TABLE_SIZE = (16, 4, 1), (64, 8, 1), 4_000_000

_BREAKS = punctuation()


@dataclass
class Corpus:
    """Documents with terms, all their terms, and how many documents hold each term of a block of items."""

    documents: int
    terms: int
    holding: np.ndarray


@dataclass
class Items:
    """A block of items: the hashes of their terms, ascending, and rows of item, term number and occurrences."""

    keys: pa.Array
    vocabulary: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array, texts: pa.Array) -> Items:
        words = hash_words(texts, breaks=_BREAKS)
        item = np.repeat(np.arange(len(texts)), np.diff(words.splits))
        vocabulary, term = np.unique(words.hashes, return_inverse=True)
        pairs, times = np.unique(np.stack([item, term]), axis=1, return_counts=True)
        return cls(keys, vocabulary, np.vstack([pairs, times]).astype(np.int64))


def _found(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and for those in the vocabulary: text, term number and occurrences."""
    words = hash_words(texts, breaks=_BREAKS)
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == words.hashes)
    text = np.searchsorted(words.splits, known, "right") - 1
    pairs, times = np.unique(text * len(vocabulary) + at[known], return_counts=True)
    return np.diff(words.splits), pairs // len(vocabulary), pairs % len(vocabulary), times


def corpus_counts(docs: DataFrame, text: str, vocabulary: np.ndarray) -> Corpus:
    """Count over all documents what the weights of terms need."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), 2 << 20):
                lengths, _, term, _ = _found(part, vocabulary)
                total[:-2] += np.bincount(term, minlength=len(vocabulary))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = docs.select(text).mapInArrow(counted, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    total[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return Corpus(int(total[-2]), int(total[-1]), total[:-2])


def term_weights(corpus: Corpus) -> np.ndarray:
    """A term's weight: a thousand times the logarithm of how rare it is, cut to a whole number."""
    n = 2 * corpus.documents + 2
    return np.array([math.floor(1000 * math.log(n / (2 * df + 1))) for df in corpus.holding.tolist()], dtype=np.int64)


def strengths(times: np.ndarray, lengths: np.ndarray, corpus: Corpus) -> np.ndarray:
    """How strongly documents of these lengths hold terms that occur so often, as whole numbers below a million."""
    size = 75 + 25 * lengths * corpus.documents // corpus.terms
    return 1_000_000_000 * times // (1000 * times + 12 * size)


class ItemTree:
    """Items under nodes: for each node its terms and the largest weight below, and for each item its best documents."""

    def __init__(self, items: Items, corpus: Corpus, top: int):
        item, term, times = items.entries
        weight = term_weights(corpus)[term] * times
        n = len(items.keys)
        common = np.zeros(n, dtype=np.int64)
        by_frequency = np.argsort(corpus.holding[term], kind="stable")
        common[item[by_frequency]] = term[by_frequency]  # items with the same most common term, mostly of one language, lie side by side
        self.order = np.argsort(common, kind="stable")
        place = np.empty(n, dtype=np.int64)
        place[self.order] = np.arange(n)
        self.levels = []
        for size in ITEM_NODES:
            keys, which = np.unique(place[item] // size * len(items.vocabulary) + term, return_inverse=True)
            largest = np.zeros(len(keys), dtype=np.int64)
            np.maximum.at(largest, which, weight)
            cuts = np.searchsorted(keys // max(len(items.vocabulary), 1), np.arange(-(-n // size) + 1))
            terms = keys % max(len(items.vocabulary), 1)
            self.levels.append([(terms[a:b], largest[a:b]) for a, b in zip(cuts, cuts[1:])])
        self.top = top
        self.scores = np.zeros((n, top), dtype=np.int64)
        self.docs = np.full((n, top), np.iinfo(np.int64).max)

    def keep(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in an item's new scores, in the order of score and then of document."""
        scores, docs = np.append(self.scores[item], scores), np.append(self.docs[item], docs)
        best = np.lexsort((docs, -scores))[:self.top]
        self.scores[item], self.docs[item] = scores[best], docs[best]


def search(tree: ItemTree, table: np.ndarray, docs: np.ndarray) -> None:
    """Meet the items with some documents: ``table`` has a row for each term and a column for each document."""
    maxima = [np.maximum.reduceat(table, np.arange(0, len(docs), size), axis=1) if size > 1 else table for size in DOC_NODES]
    n = len(tree.order)
    weakest = [np.minimum.reduceat(tree.scores[:, -1], np.arange(0, n, size)) for size in ITEM_NODES]
    open_nodes = [(node, np.arange(maxima[0].shape[1])) for node in range(len(tree.levels[0]))]
    for level, size in enumerate(ITEM_NODES):
        below = []
        for node, nodes in open_nodes:
            terms, weights = tree.levels[level][node]
            bounds = (weights.astype(np.float64) @ maxima[level][terms])[nodes]
            reached = nodes[(bounds > 0) & (bounds * (1 + 1e-9) >= weakest[level][node])]
            if not len(reached):
                continue
            if level == len(ITEM_NODES) - 1:
                exact = weights @ table[terms][:, reached].astype(np.int64)
                tree.keep(node, exact, docs[reached])
                continue
            ratio = DOC_NODES[level] // DOC_NODES[level + 1]
            inner = (reached[:, None] * ratio + np.arange(ratio)).ravel()
            inner = inner[inner < maxima[level + 1].shape[1]]
            step = size // ITEM_NODES[level + 1]
            below += [(child, inner) for child in range(node * step, min((node + 1) * step, len(tree.levels[level + 1])))]
        open_nodes = below


def _best_of_tasks(docs: DataFrame, key: str, text: str, items: Items, corpus: Corpus, top: int) -> DataFrame:
    """Each task's best documents for every item of a block: ``item`` (its number), ``doc`` and ``score``."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ItemTree(items, corpus, top)
        together = max(1, min(1024, TABLE_SIZE // len(items.vocabulary)))
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1), 2 << 20):
                keys = batch.column(0).slice(at, len(part)).to_numpy()
                at += len(part)
                lengths, text_number, term, times = _found(part, items.vocabulary)
                strength = strengths(times, lengths[text_number], corpus)
                lead = np.full(len(part), -1)
                by_times = np.argsort(times, kind="stable")
                lead[text_number[by_times]] = term[by_times]
                order = np.argsort(lead, kind="stable")[np.count_nonzero(lead < 0):]  # alike documents side by side
                place = np.full(len(part), -1)
                place[order] = np.arange(len(order))
                column = place[text_number]
                by_column = np.argsort(column, kind="stable")
                cuts = np.searchsorted(column[by_column], np.arange(0, len(order) + together, together))
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    some = order[i * together:(i + 1) * together]
                    if not len(some):
                        continue
                    table = np.zeros((len(items.vocabulary), len(some)))
                    entries = by_column[a:b]
                    table[term[entries], column[entries] - i * together] = strength[entries]
                    search(tree, table, keys[some])
        found = tree.scores > 0
        item = np.broadcast_to(tree.order[:, None], found.shape)[found]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(tree.docs[found]), pa.array(tree.scores[found])],
                                         ["item", "doc", "score"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(ranked, "item long, doc long, score long")


def _ranked(found: DataFrame, top: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20, key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text") -> DataFrame:
    """The ``top`` documents of each item with a score above 0: ``item_key``, ``rank`` from 1, ``key`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z read as a-z. Equal scores go by the
    smaller key. Null and empty texts have no terms: such documents aren't found, such items find nothing. Documents
    with a null key are left out and not counted. Repeated documents are ranked each; an item's repeated rows
    count once, and items that share a key but not the text are ranked each by itself.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(key).isNotNull())
    items = items.select(item_key, text).where(F.length(text) > 0).distinct()
    blocks = -(-items.count() // ITEM_BLOCK)
    kind = items.schema[item_key].dataType.simpleString()
    out = spark.createDataFrame([], f"`{item_key}` {kind}, rank int, `{key}` long, score long")
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64(item_key, text), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        one = Items.of(table.column(0).chunk(0), table.column(1).chunk(0))
        if not len(one.vocabulary):
            continue
        found = _best_of_tasks(docs, key, text, one, corpus_counts(docs, text, one.vocabulary), top)
        found = _ranked(found.withColumn("lot", F.pmod(F.xxhash64("doc"), F.lit(32))), top, "item", "lot")
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(one.keys)), pa.int64()), "name": one.keys}))
        out = out.unionByName(_ranked(found, top, "item").join(F.broadcast(names), "item").select(
            F.col("name").alias(item_key), "rank", F.col("doc").alias(key), "score"))
    return out
