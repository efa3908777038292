"""Fit a model once per input version and reuse it across the reports that need it.

Several reports come from one fitted model (topic mixes, top terms and fit bounds; held-out
predictions and their accuracy). A fitted model is kept for the life of the Spark
application under a key made of the model's name, its settings and the identity of its input
tables (path, total length, modification time), so a changed input is fitted again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from coursepulse.session import hadoop_path

_FITTED: dict[tuple, Any] = {}


def input_identity(spark: SparkSession, path: str) -> tuple:
    """``(path, length, modification time)`` of a file or folder, from the cluster file system."""
    hpath, fs = hadoop_path(spark, path)
    status = fs.getFileStatus(hpath)
    length = fs.getContentSummary(hpath).getLength()
    return (str(status.getPath()), int(length), int(status.getModificationTime()))


def forget_fitted() -> None:
    """Forget all fitted models, so that the next report that needs one fits it again."""
    _FITTED.clear()


def fitted(spark: SparkSession, name: str, inputs: list[str], settings: tuple,
           fit: Callable[[], Any]) -> Any:
    """The model ``fit()`` returns, fitted at most once per application and input version."""
    try:
        key = (spark.sparkContext.applicationId, name, settings,
               tuple(input_identity(spark, p) for p in inputs))
    except Exception:  # no file-system view of the inputs: fit without reuse
        return fit()
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]
