"""Score texts by how well a small network predicts each word from its neighbours on both sides.

A text's masked pseudo-log-likelihood is the sum, over its words, of the log-chance that the
model gives the word from the two words before and the two after it. The vocabulary holds every
word of the corpus and grows with it. The most frequent words have entries of their own in the
network; all others share a fixed number of hashed entries, and the chance of such a word is that
of its entry times the word's part in all occurrences of the entry. The counts behind this stay a
distributed table that is joined by word. The network's output is a softmax in two steps, over
groups of entries and over the entries of a group.

Training runs where the data is and learns from every position of every text once. In each round
every task starts from the same parameters and goes through its share of the positions of all its
texts; then the parameters of all tasks are averaged, weighted by the number of positions. The sums are a plain grouped aggregation, so their cost
follows the input and the driver only sees one set of parameters. As each task learns from its own share,
scores differ a little with the partitioning of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.llm.words import Words, hash_words, text_slices
from coursepulse.session import checkpoint_root

#: Groups of the vocabulary and words in each; entries shared by hash; size of vectors; neighbours on a side.
GROUPS, GROUP_SIZE, HASHED, WIDTH, SIDE = 32, 32, 256, 32, 2
VOCABULARY = GROUPS * GROUP_SIZE
#: Rounds of training, which share out all positions; positions in a batch; the learning rate.
ROUNDS, BATCH, RATE = 2, 4096, 0.1

_SHAPES = ((2 * SIDE, VOCABULARY + 1, WIDTH), (GROUPS, WIDTH), (GROUPS,),
           (GROUPS, GROUP_SIZE, WIDTH), (GROUPS, GROUP_SIZE))
_SIZES = [int(np.prod(s)) for s in _SHAPES]


def new_parameters(seed: int = 11) -> np.ndarray:
    """All parameters in one array: small random vectors, everything else 0."""
    return np.concatenate([np.random.default_rng(seed).normal(0, 0.1, _SIZES[0]), np.zeros(sum(_SIZES[1:]))])


def _unpacked(parameters: np.ndarray) -> list[np.ndarray]:
    """Views of each part of the parameters."""
    return [p.reshape(s) for p, s in zip(np.split(parameters, np.cumsum(_SIZES)[:-1]), _SHAPES)]


def word_numbers(words: Words, frequent: np.ndarray) -> np.ndarray:
    """Vocabulary entries of words; ``frequent`` holds the hashes of the frequent ones, ascending."""
    hashed = (VOCABULARY - HASHED + words.hashes % np.uint64(HASHED)).astype(np.int64)
    if not len(frequent):
        return hashed
    at = np.minimum(np.searchsorted(frequent, words.hashes), len(frequent) - 1)
    return np.where(frequent[at] == words.hashes, at, hashed)


def neighbours(numbers: np.ndarray, splits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words around each position in ``at``; places outside the text have an entry of their own."""
    gaps = SIDE * np.arange(1, len(splits))  # so many places lie before each text in the padded line
    line = np.full(len(numbers) + SIDE * len(splits), VOCABULARY, dtype=np.int16)
    place = np.arange(len(numbers)) + np.repeat(gaps, np.diff(splits))
    line[place] = numbers
    place = place[at]
    return np.stack([line[place + k] for k in (*range(-SIDE, 0), *range(1, SIDE + 1))], axis=1)


def _bounded(x: np.ndarray) -> np.ndarray:
    """Keep what goes into a softmax, in place, where its exponential is a normal number."""
    return np.clip(x, -60, 60, out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(_bounded(x), out=x)
    x /= (x @ np.ones(x.shape[1], dtype=x.dtype))[:, None]
    return x


def _log_softmax_at(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The log of each row's softmax in one column."""
    chosen = _bounded(x)[np.arange(len(x)), column]
    return chosen - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], dtype=x.dtype))


def _by_group(word: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order in which the words of each group lie side by side, and where the groups that occur do."""
    group = (word // GROUP_SIZE).astype(np.uint8)
    cuts = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=GROUPS))]).tolist()
    return np.argsort(group, kind="stable"), [(g, slice(a, b)) for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


class Network:
    """The window network: vectors of the neighbours are summed, squashed, and predict the word between them."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters.astype(np.float32)
        self._squares = np.full(len(parameters), 1e-8, dtype=np.float32)
        self._parts = _unpacked(self.parameters)

    def _hidden(self, near: np.ndarray) -> np.ndarray:
        total = self._parts[0][0].take(near[:, 0], axis=0)
        for k in range(1, 2 * SIDE):
            total += self._parts[0][k].take(near[:, k], axis=0)
        return np.tanh(total, out=total)

    def log_chances(self, near: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The log-chance of each word given its neighbours."""
        _, groups, group_bias, inner, inner_bias = self._parts
        order, parts = _by_group(word)
        hidden, word = self._hidden(near[order]), word[order]
        found = _log_softmax_at(hidden @ groups.T + group_bias, word // GROUP_SIZE)
        for g, some in parts:
            found[some] += _log_softmax_at(hidden[some] @ inner[g].T + inner_bias[g], word[some] % GROUP_SIZE)
        out = np.empty_like(found)
        out[order] = found
        return out

    def learn(self, near: np.ndarray, word: np.ndarray) -> None:
        """One gradient step on a batch; the more a parameter has moved before, the shorter its step (Adagrad)."""
        _, groups, group_bias, inner, inner_bias = self._parts
        slopes = np.zeros_like(self.parameters)
        to_vectors, to_groups, to_group_bias, to_inner, to_inner_bias = _unpacked(slopes)
        order, parts = _by_group(word)
        near, word = near[order], word[order]
        hidden, each, ones = self._hidden(near), np.arange(len(word)), np.ones(len(word), dtype=np.float32)
        miss = _softmax(hidden @ groups.T + group_bias)
        miss[each, word // GROUP_SIZE] -= 1
        back = miss @ groups
        to_groups[:], to_group_bias[:] = miss.T @ hidden, ones @ miss
        miss = np.empty((len(word), GROUP_SIZE), dtype=np.float32)
        for g, some in parts:
            np.matmul(hidden[some], inner[g].T, out=miss[some])
            miss[some] += inner_bias[g]
        miss = _softmax(miss)
        miss[each, word % GROUP_SIZE] -= 1
        for g, some in parts:
            back[some] += miss[some] @ inner[g]
            to_inner[g], to_inner_bias[g] = miss[some].T @ hidden[some], ones[some] @ miss[some]
        back *= 1 - hidden * hidden
        cells = np.empty(back.shape, dtype=np.int64)
        for k in range(2 * SIDE):
            np.add(near[:, k, None] * np.int64(WIDTH), np.arange(WIDTH), out=cells)
            np.add.at(to_vectors[k].reshape(-1), cells.ravel(), back.ravel())
        slopes /= len(word)
        self._squares += slopes * slopes
        slopes /= np.sqrt(self._squares)
        self.parameters -= np.float32(RATE) * slopes


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: its hash as ``word``, and ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                hashes, counts = np.unique(hash_words(part).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "n"])

    checkpoint_root(docs.sparkSession)
    counts = docs.select(text).mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.checkpoint()


def most_frequent(counts: DataFrame, n: int = VOCABULARY - HASHED) -> np.ndarray:
    """Hashes of the ``n`` most frequent words of a table of counts, ascending."""
    top = counts.orderBy(F.desc("n"), "word").limit(n).collect()
    return np.sort(np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64))


def frequent_words(docs: DataFrame, text: str = "text", n: int = VOCABULARY - HASHED) -> np.ndarray:
    """Hashes of the ``n`` most frequent words of all texts, ascending."""
    return most_frequent(word_counts(docs, text), n)


def _entry_sizes(counts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Occurrences of all words behind each entry, and one for words never seen; 1 for entries of one word."""
    shared = counts.where(~F.col("word").isin(frequent.view(np.int64).tolist())) if len(frequent) else counts
    sizes = np.ones(VOCABULARY)
    for r in shared.groupBy(F.col("word").bitwiseAND(F.lit(HASHED - 1)).alias("entry")).agg(F.sum("n").alias("n")).collect():
        sizes[VOCABULARY - HASHED + r["entry"]] += r["n"]
    return sizes


def _mean_log_counts(rows: DataFrame, counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """For each row's words that share an entry, the mean logarithm of their counts; words never seen count as 1.

    ``rows`` has two keys and a text. A mean is the same for one row and for several equal ones.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in text_slices(batch.column(2)):
                words = hash_words(part)
                some = np.flatnonzero(word_numbers(words, frequent) >= VOCABULARY - HASHED)
                hashes, row = words.hashes[some], np.searchsorted(words.splits, some, "right") - 1 + first
                order = np.lexsort((hashes, row))
                hashes, row = hashes[order], row[order]
                new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(row)])
                keys = [batch.column(k).take(pa.array(row[new])) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(hashes[new].view(np.int64)),
                                                  pa.array(np.diff(np.append(new, len(row))))], ["_a", "_b", "word", "times"])
                first += len(part)

    found = rows.mapInArrow(shared, "_a long, _b int, word long, times long").join(counts, "word", "left")
    return found.groupBy("_a", "_b").agg(
        (F.sum(F.col("times") * F.log(F.coalesce("n", F.lit(1)))) / F.sum("times")).alias("_mean"))


def train(docs: DataFrame, frequent: np.ndarray, text: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Parameters learnt from all positions of all texts, each in one of the rounds."""
    parameters = new_parameters()
    for turn in range(rounds):
        def learnt(batches: Iterator[pa.RecordBatch], start: np.ndarray = parameters, turn: int = turn) -> Iterator[pa.RecordBatch]:
            network, seen = Network(start), 0
            for batch in batches:
                for part in text_slices(batch.column(0)):
                    words = hash_words(part)
                    numbers = word_numbers(words, frequent)
                    at = np.random.default_rng(len(numbers)).permutation(np.arange(turn, len(numbers), rounds))
                    near = neighbours(numbers, words.splits, at)
                    for i in range(0, len(at), BATCH):
                        network.learn(near[i:i + BATCH], numbers[at[i:i + BATCH]])
                    seen += len(at)
            if seen:
                values = network.parameters.astype(np.float64) * seen
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(values) + 1)), pa.array(np.append(values, seen))], ["place", "value"])

        sums = docs.select(text).mapInArrow(learnt, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        found = sums.toArrow()
        if found.num_rows:
            values = np.empty(found.num_rows)
            values[found.column("place").to_numpy()] = found.column("value").to_numpy()
            parameters = values[:-1] / values[-1]
    return parameters


def with_likelihood(docs: DataFrame, frequent: np.ndarray, parameters: np.ndarray, text: str = "text",
                    counts: DataFrame | None = None) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (the sum over all words) and ``mean_log_likelihood`` (null without words).

    ``counts`` are the ``word_counts`` of the texts that the parameters were learnt from; without
    them those of ``docs`` are taken. Null and empty texts have no words and a sum of 0. Rows are
    scored one by one; columns with the added names are replaced.
    """
    counts = word_counts(docs, text) if counts is None else counts
    log_sizes = np.log(_entry_sizes(counts, frequent))
    shape = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_shared", T.LongType()),
                          T.StructField("log_likelihood", T.DoubleType())])

    @F.arrow_udf(shape)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = Network(parameters)
        for batch in batches:
            lengths, shared, sums = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
            for part in text_slices(batch):
                words = hash_words(part)
                numbers = word_numbers(words, frequent)
                near = neighbours(numbers, words.splits, np.arange(len(numbers)))
                total = np.zeros(len(numbers) + 1)
                for i in range(0, len(numbers), 1 << 14):
                    some = slice(i, i + (1 << 14))
                    total[1:][some] = network.log_chances(near[some], numbers[some]) - log_sizes[numbers[some]]
                total = np.cumsum(total)
                lengths.append(np.diff(words.splits))
                shared.append(np.diff(np.append(0, np.cumsum(numbers >= VOCABULARY - HASHED))[words.splits]))
                sums.append(total[words.splits[1:]] - total[words.splits[:-1]])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(lengths), pa.int64()),
                                              pa.array(np.concatenate(shared), pa.int64()),
                                              pa.array(np.concatenate(sums))], ["n_words", "n_shared", "log_likelihood"])

    keys = {"_a": F.xxhash64(*docs.columns), "_b": F.hash(*docs.columns)}
    means = _mean_log_counts(docs.select(*(k.alias(name) for name, k in keys.items()), text), counts, frequent)
    scored_docs = docs.withColumns(keys | {"_scored": scored(F.coalesce(F.col(text), F.lit("")))})
    own = F.coalesce(F.col("_mean") * F.col("_scored.n_shared"), F.lit(0.0))
    return (scored_docs.join(means, ["_a", "_b"], "left")
            .withColumns({"n_words": F.col("_scored.n_words"), "log_likelihood": F.col("_scored.log_likelihood") + own})
            .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
            .drop("_a", "_b", "_scored", "_mean"))
