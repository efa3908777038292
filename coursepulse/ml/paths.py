"""Orders in which many users take courses: frequent sequential patterns of rating histories."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of all users, in percent, and number of users that must hold a path.
LEAST_PERCENT, LEAST_USERS = 1, 2
_NO_LIMIT = 2 ** 31 - 1


def course_order(ratings: DataFrame) -> DataFrame:
    """Each user's distinct courses with the earliest ``rated_at``: ``user_id, course_id, rated_at``."""
    return ratings.groupBy("user_id", "course_id").agg(F.min("rated_at").alias("rated_at"))


def frequent_paths(order: DataFrame, percent: int = LEAST_PERCENT, least_users: int = LEAST_USERS) -> DataFrame:
    """Paths of two or more courses that enough users took in this order: ``path, courses, users, continued``.

    Other courses may lie between, and ties in time go by the smaller course. ``continued`` is the
    share of those who took the path without its last course that also took the last one. Paths have
    no greatest length. A course that too few users rated is in no frequent path and is left out of the
    histories first, so even the history of someone who rated everything stays short.
    """
    users = order.select("user_id").distinct().count()
    least = max(least_users, -(-users * percent // 100))
    common = order.groupBy("course_id").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("course_id")
    steps = F.array_sort(F.collect_list(F.struct("rated_at", "course_id")))
    histories = order.join(common, "course_id").groupBy("user_id").agg(
        F.transform(steps, lambda step: F.array(step["course_id"])).alias("sequence"))
    histories = histories.select("sequence").persist()
    # Half a user below the bound, so that rounding of the share can't move it.
    share = min((least - 0.5) / max(histories.count(), 1), 1.0)
    mining = PrefixSpan(minSupport=share, maxPatternLength=_NO_LIMIT, sequenceCol="sequence")
    found = mining.findFrequentSequentialPatterns(histories).select(
        F.flatten("sequence").alias("steps"), F.col("freq").alias("users")).where(F.col("users") >= least)
    begun = found.select(F.col("steps").alias("begun"), F.col("users").alias("begun_users"))
    longer = found.where(F.size("steps") > 1).withColumn("begun", F.slice("steps", 1, F.size("steps") - 1))
    return longer.join(begun, "begun").select(
        F.array_join(F.col("steps").cast("array<string>"), ",").alias("path"), F.size("steps").alias("courses"), "users",
        (F.col("users") / F.col("begun_users")).alias("continued"))
