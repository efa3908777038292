"""Evaluation as one-pass aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``test_rows`` and ``accuracy``, the share with prediction equal to label."""
    hit = (F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")
    return predictions.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(hit).alias("accuracy"))


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``test_rows`` and ``rmse``, the root mean squared prediction error."""
    err = F.pow(F.col(prediction).cast("double") - F.col(label).cast("double"), 2)
    return predictions.agg(F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err)).alias("rmse"))


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))
