"""How many different visitors a course had over spans of days, from small daily summaries.

Visitors of several days can't be added up, as many come back. A day's visitors of a course are
therefore kept as a distinct-count sketch of at most a few KB. Sketches of any days merge into one
of all their visitors, so a span is answered without going back to the clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Registers of a sketch, as a power of two: a standard error of 1.6%, and 4 KB at most.
SKETCH_BITS = 12
SPANS = (7, 28)

SUMMARY_SCHEMA = "day string, course_id int, visitors binary"


def daily_summaries(clicks: DataFrame) -> DataFrame:
    """A sketch of the visitors of each (day, course_id). Copies of a click change nothing, so they may stay in."""
    return clicks.groupBy("day", "course_id").agg(F.hll_sketch_agg("ip", SKETCH_BITS).alias("visitors"))


def store_summaries(clicks: DataFrame, folder: str) -> None:
    """Add the summaries of ``clicks`` to those stored in ``folder``.

    Clicks of a day may be stored in several parts, as they come in late, and a part may be stored
    twice: sketches of one day merge like those of several.
    """
    daily_summaries(clicks).write.mode("append").parquet(folder)


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries that :func:`store_summaries` wrote."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(folder)


def visitors_by_range(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimated visitors per (course_id, last_day, days), for each day on which any course was clicked.

    A span is the ``days`` calendar days up to and including ``last_day``; spans without a click on
    the course have no row. Only day numbers are repeated for the spans that a day belongs to. Each
    sketch is shuffled once, and all spans of a course are merged in one sort by day.
    """
    dated = summaries.withColumn("at", F.unix_date(F.to_date("day", "yyyyMMdd")))
    last_days = dated.select("at", F.col("day").alias("last_day")).distinct()
    reached = dated.select("course_id", F.explode(F.sequence("at", F.col("at") + max(spans) - 1)).alias("at")).distinct()
    asked = reached.join(last_days, "at").withColumn("visitors", F.lit(None).cast("binary"))
    rows = dated.select("course_id", "at", F.lit(None).cast("string").alias("last_day"), "visitors").unionByName(asked)

    def estimate(days: int):
        span = Window.partitionBy("course_id").orderBy("at").rangeBetween(1 - days, 0)
        found = F.hll_sketch_estimate(F.hll_union_agg("visitors").over(span))
        return F.struct(F.lit(days).alias("days"), F.when(F.count("visitors").over(span) > 0, found).alias("visitors"))

    answers = rows.select("course_id", "last_day", F.array(*map(estimate, spans)).alias("answers")).where("last_day IS NOT NULL")
    return answers.select("course_id", "last_day", F.inline("answers")).where("visitors IS NOT NULL")
