"""Grade text quality by ordinal regression.

Graded ratings are fitted with a cumulative-link model: one weight for each hashed text feature,
shared by all grades, and ordered thresholds between the grades. The chance of a grade of at
least ``k`` is the logistic function of the text's weighted sum minus threshold ``k``; the
expected grade and the tail chances follow from these. The model is fitted in numpy on a bounded
sample of the rated texts (``MAX_RATED``), and scores every whole text on Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.text_features import Adam, Sample, gather, linear_score, sampled, sigmoid

#: Rated texts that the fit uses at most.
MAX_RATED = 12_000
ROUNDS, RATE, DECAY = 250, 0.3, 1e-5


@dataclass
class OrdinalModel:
    """Weights of all feature columns and ascending thresholds, one between each two grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int) -> OrdinalModel:
    """Maximum likelihood with a small penalty on the weights. Without two grades, all weights are 0."""
    x = Sample(features, scaled=True)
    share = np.array([(np.sum(grades >= k) + 0.5) / (len(grades) + 1) for k in range(1, n_grades)])
    thresholds = np.maximum.accumulate(np.log((1 - share) / share) + 1e-3 * np.arange(n_grades - 1))
    weights = np.zeros(len(x.columns))
    if len(np.unique(grades)) < 2:
        return OrdinalModel(x.spread(weights), thresholds)
    steps, gaps = Adam(len(weights), RATE), Adam(n_grades - 1, RATE / 4)
    each = np.arange(len(grades))
    for _ in range(ROUNDS):
        tails = np.ones((len(grades), n_grades + 1))
        tails[:, -1] = 0
        tails[:, 1:-1] = sigmoid(x.product(weights)[:, None] - thresholds)
        low, high = tails[each, grades], tails[each, grades + 1]
        slope = (low + high - 1) / len(grades)
        chance = np.maximum(low - high, 1e-9) * len(grades)
        pull = np.bincount(grades, low * (1 - low) / chance, minlength=n_grades)[1:] \
            - np.bincount(grades + 1, high * (1 - high) / chance, minlength=n_grades + 1)[1:-1]
        weights += steps.step(x.gradient(slope) + DECAY * weights)
        thresholds = np.maximum.accumulate(thresholds + gaps.step(pull) + 1e-6 * np.arange(n_grades - 1))
    return OrdinalModel(x.spread(weights), thresholds)


def train(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade",
          n_grades: int = 3) -> OrdinalModel:
    """Fit the model to the grades (0 to ``n_grades - 1``) of rated documents.

    Rows of ``ratings`` with a null are left out; a key with several grades takes the highest.
    """
    rated = ratings.select(key, grade).dropna().groupBy(key).agg(F.max(grade).cast("int").alias("grade"))
    features, grades = gather(docs, sampled(rated, key, MAX_RATED), key, text, "grade")
    return fit_ordinal(features, grades.astype(np.int64), n_grades)


def with_grades(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tails``, the chances of a grade of at least 1, 2 and so on.

    A null or empty text has no features and gets the grades' overall shares. Rows are scored one
    by one; columns with the added names are replaced.
    """
    scored = docs.withColumn("tails", linear_score(F.col(text), model.weights, scaled=True))
    tails = F.array(*(1 / (1 + F.exp(F.lit(float(t)) - F.col("tails"))) for t in model.thresholds))
    return scored.withColumn("tails", tails).withColumn(
        "expected_grade", F.aggregate("tails", F.lit(0.0), lambda a, x: a + x))
