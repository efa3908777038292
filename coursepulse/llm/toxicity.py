"""Score toxicity by learning from confirmed toxic texts and unlabelled ones.

Labels for clean texts aren't needed: the unlabelled texts are a mix of both kinds, and with the
share of toxic texts known, the loss on clean texts is that on the unlabelled ones less the toxic
share of it. This difference can't be below zero in truth; where the estimate falls below, the
fit steps back from it instead of following it, which keeps it from learning the sample by heart
(non-negative positive-unlabelled learning).

The model is linear over hashed text features. Confirmed toxic texts come to the driver as a bounded
sample. The unlabelled ones are all texts, and stay on Spark: each is cut down to the few features that
tell toxic texts from others, equal ones are counted, and every step of the fit adds up their loss
in numpy within the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.text_features import (
    BITS, Adam, Sample, column_counts, copy_mark, gather, hashed_features, linear_score, row_sums, sampled, sigmoid, without_copies,
)
from coursepulse.llm.words import text_slices
from coursepulse.session import checkpoint_root

#: Confirmed toxic texts that the fit uses at most.
MAX_TOXIC = 4_000
ROUNDS, RATE, DECAY = 200, 0.05, 1e-4
#: How far a feature's count among toxic texts must stand out for the model to use it, and toxic texts that must have it.
LEAST_Z, LEAST_TEXTS = 4.0, 3
#: Min-hashes that near copies agree in: texts that share a third of their features do so once in ten thousand pairs.
MARK_HASHES = 8
#: Different sets of telling features that one task adds up in each step.
SETS_PER_TASK = 500_000


@dataclass
class ToxicityModel:
    """Weights of all feature columns and the score of a text without features."""

    weights: np.ndarray
    offset: float


def feature_sets(docs: DataFrame, text: str, wanted: np.ndarray) -> DataFrame:
    """The ``wanted`` features of all texts as ``found``, with one row for each group of near copies."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                found, splits = hashed_features(part)
                marks = [copy_mark(found[a:b], MARK_HASHES) for a, b in zip(splits, splits[1:])]
                keep = wanted[found]
                ends = np.concatenate([[0], np.cumsum(keep)])[splits]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[keep], pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(marks, pa.binary()), lists], ["mark", "found"])

    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInArrow(read, "mark binary, found array<int>").groupBy("mark").agg(F.min("found").alias("found")).select("found")


def telling_columns(positive: np.ndarray, n_positive: int, unlabelled: np.ndarray, n_unlabelled: int) -> np.ndarray:
    """Columns that are more frequent in the positive texts by over ``LEAST_Z`` standard errors, from the texts that have each."""
    expected = (positive + unlabelled + 1) * n_positive / max(n_positive + n_unlabelled, 1)
    return (positive >= LEAST_TEXTS) & (positive - expected > LEAST_Z * np.sqrt(expected))


def unlabelled_sums(sets: DataFrame, columns: np.ndarray, weights: np.ndarray, offset: float) -> np.ndarray:
    """Loss as clean texts, its slope, and its slope by weight, added up over the ``times`` of all feature sets."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + len(columns))
        for batch in batches:
            found, times = batch.column(0), batch.column(1).to_numpy()
            splits = found.offsets.to_numpy() - found.offsets[0].as_py()
            number = np.searchsorted(columns, found.flatten().to_numpy())
            f = row_sums(weights[number], splits) + offset
            slope = times * sigmoid(f)
            sums[0] += times @ np.logaddexp(0, f)
            sums[1] += slope.sum()
            sums[2:] += np.bincount(number, np.repeat(slope, np.diff(splits)), minlength=len(columns))
        yield pa.RecordBatch.from_arrays([pa.array([sums], pa.list_(pa.float64()))], ["sums"])

    rows = sets.mapInArrow(add, "sums array<double>").collect()  # one row for each task
    return np.sum([r.sums for r in rows], axis=0) if rows else np.zeros(2 + len(columns))


def fit_positive_unlabelled(positive: list[np.ndarray], docs: DataFrame, prior: float, text: str = "text") -> ToxicityModel:
    """Minimise the non-negative risk under the logistic loss, with all ``docs`` as unlabelled texts.

    Near copies count as one text. Without positives or documents every text scores the prior.
    """
    offset = float(np.log(prior / (1 - prior)))
    positive = without_copies(positive)
    n, seen = len(positive), column_counts(positive)
    nothing = ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), offset)
    if not n:
        return nothing
    checkpoint_root(docs.sparkSession)
    texts = feature_sets(docs, text, seen >= LEAST_TEXTS).checkpoint()
    total = texts.count()
    if not total:
        return nothing
    found = texts.select(F.explode("found").alias("column")).groupBy("column").count().toArrow()  # at most one row a column
    counts = np.bincount(found["column"].to_numpy(), found["count"].to_numpy(), minlength=1 << BITS)
    x = Sample(positive, scaled=False, used=telling_columns(seen, n, counts, total))
    telling = F.array_intersect("found", F.lit(x.columns.tolist()).cast("array<int>"))
    sets = texts.select(telling.alias("found")).groupBy("found").agg(F.count("*").alias("times")).checkpoint()
    sets = sets.coalesce(1 + sets.count() // SETS_PER_TASK).persist()
    weights = np.zeros(len(x.columns))
    steps, shift = Adam(len(weights), RATE), Adam(1, RATE)
    for _ in range(ROUNDS):
        f = x.product(weights) + offset
        sums = unlabelled_sums(sets, x.columns, weights, offset) / total
        clean_risk = sums[0] - prior * np.logaddexp(0, f).mean()
        if clean_risk >= 0:
            toxic, sign = np.full(n, -prior / n), 1
        else:
            toxic, sign = prior * sigmoid(f) / n, -1
        weights += steps.step(x.gradient(toxic) + sign * sums[2:] + DECAY * weights)
        offset += float(shift.step(np.array([toxic.sum() + sign * sums[1]]))[0])
    sets.unpersist()
    return ToxicityModel(x.spread(weights), offset)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from the documents whose label is 1, at most ``MAX_TOXIC`` of them, and from all of ``docs`` as unlabelled ones.

    The share of toxic texts is that of all rows of ``labels``; rows with nulls are left out and
    a key labelled both ways counts as toxic.
    """
    known = labels.select(key, toxic).dropna().groupBy(key).agg(F.max(toxic).alias("toxic"))
    counts = known.agg(F.count("*").alias("n"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    prior = (counts["toxic"] + 0.5) / (counts["n"] + 1)
    chosen = sampled(known.where("toxic = 1").select(key), key, MAX_TOXIC).withColumn("positive", F.lit(1))
    features, _ = gather(docs, chosen, key, text, "positive")
    return fit_positive_unlabelled(features, docs, min(prior, 0.9), text)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the chance, from 0 to 1, that each whole text is toxic.

    A null or empty text gets the score of a text without features. Rows are scored one by one;
    a column that is already named ``out`` is replaced.
    """
    f = linear_score(F.col(text), model.weights, scaled=False) + float(model.offset)
    return docs.withColumn(out, f).withColumn(out, 1 / (1 + F.exp(-F.greatest(F.least(F.col(out), F.lit(40.0)), F.lit(-40.0)))))
