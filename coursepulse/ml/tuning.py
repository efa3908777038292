"""Choosing the settings of the rating model by its error on ratings that it hasn't seen."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.ml.models import RatingModel, rating_model

FACTORS, REGULARISATION = (5, 10, 20), (0.01, 0.1, 0.3)
#: Models that are fitted at the same time, so that they fill the task slots with few blocks each.
AT_ONCE = 6
#: Blocks of each fit, and the ratings in one above which there are more.
BLOCKS, BLOCK_RATINGS = 2, 16_000_000


@dataclass
class Trial:
    """One combination of settings and its errors; ``test_rmse`` is only taken for the chosen one."""

    factors: int
    regularisation: float
    validation_rmse: float
    chosen: bool = False
    test_rmse: float | None = None


def prediction_error(model: RatingModel, rows: DataFrame) -> float:
    """Root mean squared error over the ratings whose user and item the model knows; infinite when there are none."""
    error = F.col("prediction") - F.col("rating")
    found = model.predict(rows).agg(F.sqrt(F.avg(error * error))).first()[0]
    return float("inf") if found is None else float(found)


def tune_rating_model(train: DataFrame, validation: DataFrame, test: DataFrame, factors: tuple[int, ...] = FACTORS,
                      regularisation: tuple[float, ...] = REGULARISATION) -> tuple[list[Trial], RatingModel]:
    """Try each combination on ``validation``; return all trials and the best one's settings fitted on all ratings.

    Rows have 32-bit ``user`` and ``item`` ids and a ``rating``, and are read many times, so pass cached ones. Equal
    errors go to fewer factors, then to the higher regularisation.
    """
    models: dict[tuple[int, float], RatingModel] = {}
    blocks = max(BLOCKS, math.ceil(train.count() / BLOCK_RATINGS))  # by the ratings alone: the random start depends on it

    def attempt(settings: tuple[int, float]) -> Trial:
        models[settings] = rating_model(train, rank=settings[0], reg=settings[1], blocks=blocks)
        return Trial(*settings, prediction_error(models[settings], validation))

    settings = [(k, r) for k in factors for r in regularisation]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        trials = list(pool.map(inheritable_thread_target(train.sparkSession)(attempt), settings))
    best = min(trials, key=lambda t: (t.validation_rmse, t.factors, -t.regularisation))
    best.chosen = True
    best.test_rmse = prediction_error(models[best.factors, best.regularisation], test)
    everything = train.unionByName(validation).unionByName(test)
    return trials, rating_model(everything, rank=best.factors, reg=best.regularisation, blocks=blocks)
