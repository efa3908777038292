"""Visits: runs of one visitor's requests without a break of more than half an hour.

A visitor is a client address. Time is cut into slots as long as the longest break, so all
requests of a visitor within one slot belong to one visit, whatever their number.

Requests are brought together by visitor and day, and most visits are found there without moving
their rows again. Only a visit with a request in the first or last slot of a day may go on in another
day. The days with such a request are put together by slots: a visitor with a third of all requests
leaves at most one row for each half-hour of the history to put in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.operators import clickstream as C

#: Seconds without a request after which the next one starts a new visit.
BREAK_SECONDS = 1800

#: Slots of time in a day.
DAY_SLOTS = 86_400 // BREAK_SECONDS

#: What tells the rows of :func:`slot_courses` apart.
SLOT_COURSE = ["ip", "date", "slot", "course_id"]


def line_seconds(time: Column) -> Column:
    """Seconds since the epoch of a compact ``yyyyMMddHHmmss`` time, read as UTC."""
    return F.unix_timestamp(F.to_timestamp(time, "yyyyMMddHHmmss"))


def requests(raw: DataFrame, *columns: str) -> DataFrame:
    """Distinct well-formed records, course page or not: identity, ``ip``, ``at`` (seconds), ``course_id``, ``columns``."""
    parsed = C.parsed_records(raw).where("well_formed").withColumn("at", line_seconds(F.col("time")))
    return C.distinct_records(parsed.select(*C.RECORD_KEY, "ip", "at", "course_id", *columns))


def by_visitor_day(rows: DataFrame) -> DataFrame:
    """Bring each visitor's rows of a day together and add the day's number as ``date``; ``slot`` tells the time.

    Rows that are then grouped by visitor, date and more are not shuffled again.
    """
    return rows.withColumn("date", F.floor(F.col("slot") / DAY_SLOTS)).repartition("ip", "date")


def sorted_totals(rows: DataFrame, keys: list[str], **totals: Column) -> DataFrame:
    """One row for each ``keys`` with ``totals``, for rows that :func:`by_visitor_day` brought together.

    The result is that of ``groupBy(*keys).agg(...)``. A grouping would hold two hash tables of the
    rows; this sorts them once, in the order in which breaks are then looked for.
    """
    same = Window.partitionBy(*keys).orderBy(keys[-1])
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select(
        *keys, *[total.over(whole).alias(name) for name, total in totals.items()], F.row_number().over(same).alias("nth")
    ).where("nth = 1").drop("nth")


def slot_courses(found: DataFrame, **more: Column) -> DataFrame:
    """Requests per visitor, slot of time and course, with their first and last time and ``more`` aggregates."""
    slots = by_visitor_day(found.withColumn("slot", F.floor(F.col("at") / BREAK_SECONDS)))
    return sorted_totals(slots, SLOT_COURSE, first=F.min("at"), last=F.max("at"), requests=F.count("*"), **more)


def with_start(rows: DataFrame, *together: str) -> DataFrame:
    """Add ``started``, the start of the visit, to rows of slots; only rows that are equal in ``together`` share visits."""
    in_order = Window.partitionBy(*together).orderBy("slot")
    first = F.min("first").over(in_order.rangeBetween(0, 0))
    before = F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    start = F.when(F.coalesce(first - before > BREAK_SECONDS, F.lit(True)), first)
    return rows.withColumn("start", start).withColumn("started", F.max("start").over(in_order)).drop("start")


def visit_of_slot(parts: DataFrame) -> DataFrame:
    """The visit that each visitor's slot belongs to, by its start: ``ip``, ``slot``, ``started``."""
    slots = parts.groupBy("ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return with_start(slots, "ip").select("ip", "slot", "started")


def with_visits(parts: DataFrame) -> DataFrame:
    """Add ``started``, the start of the visit, to rows that :func:`slot_courses` made."""
    return parts.join(visit_of_slot(parts), ["ip", "slot"])


def per_visit(parts: DataFrame, summary: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``summary`` of the rows that :func:`slot_courses` made, with the start of their visit in ``started``.

    ``summary`` gets the visits of days that stand alone, whose rows are together already, and then all
    others. It must tell visits apart by ``ip``, ``date`` and ``started``.
    """
    at_midnight = F.pmod("slot", F.lit(DAY_SLOTS)).isin(0, DAY_SLOTS - 1)
    days = with_start(parts.where("ip IS NOT NULL AND slot IS NOT NULL"), "ip", "date").withColumn(
        "may_go_on", F.max(at_midnight).over(Window.partitionBy("ip", "date")))
    # A visit of several days needs one date for all its rows.
    others = with_visits(days.where("may_go_on").drop("started")).withColumn("date", F.lit(None).cast("bigint"))
    return summary(days.where("NOT may_go_on")).unionByName(summary(others))


def sessions(parts: DataFrame) -> DataFrame:
    """One row per visit: ``ip, started_at, ended_at, requests, course_clicks, courses``."""
    on_course = F.col("course_id") != 0

    def summary(rows: DataFrame) -> DataFrame:
        return rows.groupBy("ip", "date", "started").agg(
            F.timestamp_seconds(F.min("first")).alias("started_at"),
            F.timestamp_seconds(F.max("last")).alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.coalesce(F.sum(F.when(on_course, F.col("requests"))), F.lit(0)).cast("bigint").alias("course_clicks"),
            F.size(F.collect_set(F.when(on_course, F.col("course_id")))).cast("bigint").alias("courses"),
        ).select("ip", "started_at", "ended_at", "requests", "course_clicks", "courses")

    return per_visit(parts, summary)


def entry_host_clicks(found: DataFrame) -> DataFrame:
    """Course clicks and visits by the host that first referred each visit's visitor, and course.

    ``found`` are requests with their referring ``host``. The earliest request of a visit that has a
    host decides, by time, then by topic, partition and offset; a visit without any is counted under
    the empty host.
    """
    place = F.struct("at", *C.RECORD_KEY, "host")
    slots = slot_courses(found, referred=F.min(F.when(F.col("host") != "", place)))
    visit = ["ip", "date", "started"]

    def summary(rows: DataFrame) -> DataFrame:
        by_course = rows.groupBy(*visit, "course_id").agg(
            F.sum("requests").alias("requests"), F.min("referred").alias("referred"))
        entry = F.min("referred").over(Window.partitionBy(*visit))["host"]
        return by_course.withColumn("host", F.coalesce(entry, F.lit(""))).where("course_id != 0").select(
            "host", "course_id", "requests")

    return per_visit(slots, summary).groupBy("host", "course_id").agg(
        F.sum("requests").alias("click_count"), F.count("*").alias("visits"))
