"""Whiten embeddings: uncorrelated components of variance one, from a fit over distinct vectors.

Tables of embeddings repeat vectors, as copies of a text have the same one. Equal vectors are
grouped first, with the number of rows that have each. The mean and covariance are fitted over the
groups, where each weighs either one, so that copies don't bend the fit, or its number of rows.
Every task multiplies its centred vectors into one square matrix; the matrices are summed
on Spark, and the driver only sees their sum. Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.session import checkpoint_root

#: Components whose variance is below this part of the largest are rounding errors and can't be scaled.
LEAST_VARIANCE = 1e-12


@dataclass
class Spread:
    """Total weight, weighted sums and covariance of some vectors. Sums of whole numbers are exact."""

    weight: int
    sums: list
    covariance: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """The vectors less their mean; whole numbers lose nothing to rounding before the difference is taken."""
        if rows.dtype.kind != "i":
            return rows - np.array(self.sums) / self.weight
        near = [round(s / self.weight) for s in self.sums]
        rest = np.array([(s - self.weight * m) / self.weight for s, m in zip(self.sums, near)])
        return (rows - np.array(near, dtype=np.int64)) - rest


@dataclass
class Whitening:
    """A fit: the spread of the vectors, and directions (columns) with their variances, the largest first."""

    spread: Spread
    directions: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The part of the total variance that each component has."""
        return self.variances / np.trace(self.spread.covariance)


def usable(vector: str) -> F.Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    def finite(x):
        x = x.cast("double")
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def distinct_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Each distinct ``vector`` with ``times``, the number of its rows."""
    checkpoint_root(rows.sparkSession)
    return rows.groupBy(vector).agg(F.count("*").alias("times")).checkpoint()


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a column of equally long lists."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(distinct: DataFrame, vector: str, weight: str, values: Callable[[np.ndarray, np.ndarray], np.ndarray],
            kind: str) -> np.ndarray:
    """The sum over all tasks of the array that ``values`` makes of vectors and their weights."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = values(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], ["place", "value"])

    found = distinct.select(vector, F.expr(weight).cast("long")).mapInArrow(parts, f"place long, value {kind}") \
        .groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(found.num_rows, dtype=np.int64 if kind == "long" else np.float64)
    out[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return out


def spread_of(distinct: DataFrame, vector: str, weight: str = "1") -> Spread:
    """Mean and covariance of distinct vectors, each with the weight that the SQL expression ``weight`` gives."""
    whole = isinstance(distinct.schema[vector].dataType.elementType, T.IntegralType)
    kind = "long" if whole else "double"
    found = _summed(distinct, vector, weight, lambda x, w: np.append(w @ x, w.sum()), kind)
    if not len(found):
        return Spread(0, [], np.zeros((0, 0)))
    spread = Spread(int(found[-1]), found[:-1].tolist(), np.zeros(0))

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        x = spread.centred(x)
        return (x.T @ (x * w[:, None])).ravel()

    size = len(found) - 1
    spread.covariance = _summed(distinct, vector, weight, products, "double").reshape(size, size) / spread.weight
    return spread


def fit(distinct: DataFrame, vector: str, components: int, weight: str = "1") -> Whitening:
    """The directions of largest variance, at most ``components``; those without any variance are left out."""
    spread = spread_of(distinct, vector, weight)
    if not spread.weight:
        return Whitening(spread, np.zeros((0, 0)), np.zeros(0))
    variances, directions = np.linalg.eigh((spread.covariance + spread.covariance.T) / 2)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(), 1e-300)]
    return Whitening(spread, directions[:, order], variances[order])


def whitened(distinct: DataFrame, vector: str, model: Whitening, out: str = "whitened") -> DataFrame:
    """Add each vector's components, scaled to a variance of one over the fit."""
    scaled = model.directions / np.sqrt(model.variances)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def projected(rows: pa.Array) -> pa.Array:
        if not len(rows):
            return pa.array([], pa.list_(pa.float64()))
        found = model.spread.centred(_matrix(rows)) @ scaled
        ends = np.arange(len(rows) + 1) * scaled.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()))

    return distinct.withColumn(out, projected(vector))


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 16, by_rows: bool = False) -> tuple[DataFrame, Whitening, float]:
    """Whiten a table of vectors of one length.

    Rows whose vector is null or empty, or has entries that are null or not finite, are dropped. With ``by_rows`` a
    vector weighs as much in the fit as it has rows, else one. Returns the rows with ``whitened`` (replaced if it is there), the
    fit, and the largest difference between the whitened vectors' covariance and the identity. A table
    without usable rows gives none; where all vectors are equal there are no components.
    """
    rows = rows.drop("whitened").where(usable(vector))
    distinct = distinct_vectors(rows, vector)
    weight = "times" if by_rows else "1"
    model = fit(distinct, vector, components, weight)
    if not len(model.variances):
        return rows.withColumn("whitened", F.array().cast("array<double>")), model, 0.0
    done = whitened(distinct.select(vector, "times"), vector, model)
    off = spread_of(done, "whitened", weight).covariance - np.eye(len(model.variances))
    return rows.join(done.drop("times"), vector), model, float(np.abs(off).max())
