"""Batch backfills and reports over the stored access-log records (``click_messages``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions import clicklog as L
from coursepulse.operators import audience as A
from coursepulse.operators import clickstream as C
from coursepulse.operators import reports as R
from coursepulse.operators import visits as V
from coursepulse.operators.counters import counter_lookup, day_course_keys, day_keys_for
from coursepulse.plans.text import parsed_course_ratings
from coursepulse.session import read_table, run_folder, use_utc

CLICKS, ENCODED_CLICKS = "click_messages", "encoded_click_messages"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, CLICKS)


def clean_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned course clicks: record identity, address, compact time, course, status, referrer."""
    return C.clean_course_clicks(_raw(spark, tables_dir))


def malformed_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that fail validation, with their decoded line."""
    return C.malformed_click_lines(_raw(spark, tables_dir))


def daily_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day and course over the whole stored history."""
    clicks = C.course_click_events(_raw(spark, tables_dir), "day", "course_id")
    return C.daily_course_clicks(clicks)


def daily_referrer_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day, referring host and course over the whole stored history."""
    return C.daily_host_clicks(C.referred_click_events(_raw(spark, tables_dir), "day", "course_id"))


def course_counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increments the streaming job adds to the course counters in each 60-second batch."""
    clicks = C.course_click_events(_raw(spark, tables_dir), "day", "course_id", "published_at")
    return C.course_counter_deltas(clicks)


def referrer_counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increments the streaming job adds to the referrer counters in each 60-second batch."""
    clicks = C.referred_click_events(_raw(spark, tables_dir), "day", "course_id", "published_at")
    return C.referrer_counter_deltas(clicks)


def top_courses_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-clicked courses of each day."""
    return C.top_courses_per_day(daily_course_clicks(spark, tables_dir))


def referrer_host_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per referring host over the whole history."""
    return C.referrer_host_totals(C.referred_click_events(_raw(spark, tables_dir)))


def course_click_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per course over the whole history, with its number of active days."""
    return C.course_click_totals(daily_course_clicks(spark, tables_dir))


def messages_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records received in each 60-second batch."""
    return C.messages_per_batch(_raw(spark, tables_dir))


def republish_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyless messages the republishing job sends for each cleaned course click."""
    return C.click_messages(C.clean_course_clicks(_raw(spark, tables_dir)))


def daily_course_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses that clicked each course on each day."""
    clicks = C.course_clicks(C.parsed_records(_raw(spark, tables_dir)))
    return C.daily_visitors(clicks)


def course_visitors_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated visitors of each course over the 7 and 28 days up to each day, from stored daily summaries."""
    folder = f"{run_folder(spark, 'course_visitors_by_range')}/summaries"
    A.store_summaries(C.course_clicks(C.parsed_records(_raw(spark, tables_dir))), folder)
    return A.visitors_by_range(A.stored_summaries(spark, folder))


def course_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and course: clicks, clicks answered with an error status (400 or more) and their share."""
    clicks = C.course_click_events(_raw(spark, tables_dir), "day", "course_id", "status_code")
    return C.error_rates(clicks)


def hourly_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per course and hour of the line's time: intraday load and trending courses."""
    return R.hourly_course_clicks(C.course_click_events(_raw(spark, tables_dir), "time", "course_id"))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's visits: how long people stay and how many courses they look at."""
    return V.sessions(V.slot_courses(V.requests(_raw(spark, tables_dir))))


def visit_entry_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks by the host that first referred the visitor in each visit."""
    hosted = C.parsed_records(_raw(spark, tables_dir)).where("well_formed").select(
        *C.RECORD_KEY, "ip", V.line_seconds(F.col("time")).alias("at"), "course_id",
        L.referrer_host(F.col("referer")).alias("host"))
    return V.entry_host_clicks(C.distinct_records(hosted))


def courses_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten courses that most visitors of each course viewed too: recommendations without ratings."""
    return R.courses_viewed_together(C.course_clicks(C.parsed_records(_raw(spark, tables_dir))))


def course_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, visitors and ratings of every course side by side."""
    clicks = C.course_click_events(_raw(spark, tables_dir), "course_id", "ip")
    return R.course_scorecard(clicks, parsed_course_ratings(spark, tables_dir))


def _all_click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all click topics, with and without percent-encoded referrers."""
    return _raw(spark, tables_dir).unionByName(read_table(spark, tables_dir, ENCODED_CLICKS))


def referrer_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded search texts that brought visitors to each course, with their clicks."""
    clicks = C.course_clicks(C.parsed_records(_all_click_records(spark, tables_dir)))
    terms = clicks.select(*C.RECORD_KEY, "course_id", R.search_text(F.col("referer")).alias("term")).where("term != ''")
    return R.search_terms(C.distinct_records(terms))


def course_click_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a course drew far more clicks than in the week before: campaigns and robots."""
    return R.click_spikes(hourly_course_clicks(spark, tables_dir))


def clicks_with_cell_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every course click with the page title that was valid at its time."""
    clicks = C.course_click_events(_raw(spark, tables_dir), "day", "course_id", "time").select(
        *C.RECORD_KEY, L.row_key(F.col("day"), F.col("course_id")).alias("row_key"),
        (1000 * V.line_seconds(F.col("time"))).alias("at"))
    puts = read_table(spark, tables_dir, "cell_puts").where("family = 'info' AND qualifier = 'title'")
    return R.clicks_with_titles(clicks, puts).select(*C.RECORD_KEY, "row_key", "title", "version")


def click_publish_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late access-log records are published, per topic and day: how long streaming jobs must wait for them."""
    parsed = C.parsed_records(_all_click_records(spark, tables_dir)).where("well_formed")
    delay = F.unix_seconds("published_at") - V.line_seconds(F.col("time"))
    return R.publish_delays(C.distinct_records(parsed.select(*C.RECORD_KEY, "day", delay.alias("delay"))))


def retried_click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks that a producer sent again under a new offset, which every counter counts twice."""
    digest = F.sha2("value", 256).alias("digest")
    raw = _raw(spark, tables_dir).select(*C.RECORD_KEY, "published_at", "value")
    clicks = C.course_clicks(C.parse_click_log(C.message_values(raw))).select(*C.RECORD_KEY, "published_at", digest)
    return R.retried_clicks(C.distinct_records(clicks))


# Days the counter point reads cover, and the course ids asked for on each day.
LOOKUP_FIRST_DAY = dt.date(2026, 3, 1)
LOOKUP_LAST_DAY = dt.date(2026, 3, 28)
LOOKUP_COURSES = (1, 2400)
LOOKUP_REFERRED_COURSE = 145


def course_counter_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter reads for every day of March 1-28, 2026 and course ids 1-2400; 0 when absent."""
    totals = daily_course_clicks(spark, tables_dir)
    keys = day_course_keys(spark, LOOKUP_FIRST_DAY, LOOKUP_LAST_DAY, *LOOKUP_COURSES)
    return counter_lookup(totals, keys, ["day", "course_id"])


def referrer_counter_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referrer counter reads for course 145 on every day of March 1-28 and every counted host.

    One pass over the counters: each host gathers its course-145 counts by day (at most one
    entry per day, so the gathered map stays small however many clicks a host brings) and is
    then expanded over the requested days, with 0 where the host has no counter.
    """
    totals = daily_referrer_clicks(spark, tables_dir)
    wanted = F.when(F.col("course_id") == LOOKUP_REFERRED_COURSE, F.struct("day", "click_count"))
    per_host = totals.groupBy("host").agg(F.map_from_entries(F.collect_list(wanted)).alias("_by_day"))
    keys = day_keys_for(per_host, LOOKUP_FIRST_DAY, LOOKUP_LAST_DAY)
    return keys.select(
        "day",
        "host",
        F.lit(LOOKUP_REFERRED_COURSE).alias("course_id"),
        F.coalesce(F.try_element_at("_by_day", F.col("day")), F.lit(0)).cast("bigint").alias("click_count"),
    )
