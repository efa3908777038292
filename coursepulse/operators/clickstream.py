"""Access-log records to cleaned course clicks and click counters.

Input records carry ``topic, partition, offset, value (bytes), published_at``. A record is
identified by ``(topic, partition, offset)``; redelivered copies of a record are whole-row
equal, so removing them after parsing and projecting gives the same result as removing them
first, while the shuffle that removes them carries only a few narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions import clicklog as L
from coursepulse.functions.text import decode_utf8, split_keep_leading
from coursepulse.functions.times import interval_start
from coursepulse.session import spread_small_input

RECORD_KEY = ["topic", "partition", "offset"]
CLEAN_COLUMNS = ["ip", "time", "course_id", "status_code", "referer"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record identity; redelivered copies count once.

    ``df`` must hold the record identity and columns derived from the record alone. Copies
    are whole-row equal, so a plain ``distinct`` on those columns removes them with a hash
    aggregate (partial on the map side) rather than a sort-based first-value aggregate.
    """
    return df.distinct()


def message_values(records: DataFrame) -> DataFrame:
    """Records with a value, decoded as UTF-8 into ``line``; tombstones (NULL values) are skipped."""
    return records.where(F.col("value").isNotNull()).withColumn("line", decode_utf8("value"))


def parse_click_log(lines: DataFrame, line: str = "line", on_error: str = "quarantine") -> DataFrame:
    """Parse each access-log line into ``ip, time, course_id, status_code, referer, day``.

    Adds ``well_formed``: at least five tab-separated fields, a valid zero-padded time, a
    status of digits forming a 32-bit integer, a request with a path, and a valid course id
    for ``/class`` paths. ``time`` is the compact ``yyyyMMddHHmmss`` form; ``day`` its first
    eight characters. ``ip`` and ``referer`` are kept untrimmed.

    ``on_error="fail"`` stops the job on the first malformed line instead of flagging it.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    split = lines.withColumn("_fields", split_keep_leading(F.col(line), "\t"))
    parts = split.withColumns(
        {
            "_n": F.size("_fields"),
            "_ip": F.get("_fields", 0),
            "_time": F.get("_fields", 1),
            "_path": L.request_path(F.get("_fields", 2)),
            "_status": L.status_code(F.get("_fields", 3)),
            "_referer": F.get("_fields", 4),
        }
    ).drop("_fields")
    parts = parts.withColumn("_course", L.course_id(F.col("_path")))
    ok = (
        (F.col("_n") >= 5)
        & L.valid_time(F.col("_time"))
        & F.col("_status").isNotNull()
        & F.col("_path").isNotNull()
        & F.col("_course").isNotNull()
    )
    compact = L.compact_time(F.col("_time"))
    record = F.struct(
        F.col("_ip").alias("ip"),
        compact.alias("time"),
        F.col("_course").alias("course_id"),
        F.col("_status").alias("status_code"),
        F.col("_referer").alias("referer"),
        L.day_key(compact).alias("day"),
        F.coalesce(ok, F.lit(False)).alias("well_formed"),
    )
    # Emit the parsed fields through a one-row generator. Filters on them then stop here
    # instead of being pushed into the scan with every intermediate step inlined again.
    kept = [c for c in parts.columns if not c.startswith("_")]
    parsed = parts.select(*kept, F.inline(F.array(record)))
    if on_error == "fail":
        parsed = parsed.where(
            F.when(F.col("well_formed"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed access-log line: "), F.col(line)))
            )
        )
    return parsed


def course_clicks(parsed: DataFrame) -> DataFrame:
    """Well-formed clicks on a course page (course id not 0), whatever the status."""
    return parsed.where(F.col("well_formed") & (F.col("course_id") != 0))


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Records that failed validation, course page or not."""
    return parsed.where(~F.col("well_formed"))


def parsed_records(raw: DataFrame) -> DataFrame:
    """Decode and parse raw topic records (tombstones skipped, copies not yet removed)."""
    records = raw.select(*RECORD_KEY, "value", "published_at")
    return parse_click_log(message_values(spread_small_input(records)))


def clean_course_clicks(raw: DataFrame) -> DataFrame:
    """One row per distinct course-click record: identity and cleaned fields."""
    clicks = course_clicks(parsed_records(raw)).select(*RECORD_KEY, *CLEAN_COLUMNS)
    return distinct_records(clicks)


def malformed_click_lines(raw: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct record that fails validation, with its decoded line."""
    bad = malformed_lines(parsed_records(raw)).select(*RECORD_KEY, "line")
    return distinct_records(bad)


def landed_clicks(clean: DataFrame) -> DataFrame:
    """Cleaned clicks read back from a landed table, with ``day`` for the reports.

    The landed table holds each record once, so reports over it need no copy-removing shuffle:
    ``daily_course_clicks(landed_clicks(spark.read.parquet(path)))``.
    """
    return clean.withColumn("day", L.day_key(F.col("time")))


def course_click_events(raw: DataFrame, *columns: str) -> DataFrame:
    """Distinct course-click records projected to their identity and ``columns``."""
    clicks = course_clicks(parsed_records(raw)).select(*RECORD_KEY, *columns)
    return distinct_records(clicks)


def with_host(clicks: DataFrame) -> DataFrame:
    """Add the referring ``host`` and keep only clicks that have one."""
    return clicks.withColumn("host", L.referrer_host(F.col("referer"))).where(F.col("host") != "")


def referred_click_events(raw: DataFrame, *columns: str) -> DataFrame:
    """Distinct course-click records that have a referring host: their identity, ``host`` and ``columns``.

    The host is taken before copies are removed, so the shuffle never carries whole referrers.
    """
    clicks = with_host(course_clicks(parsed_records(raw)))
    return distinct_records(clicks.select(*RECORD_KEY, "host", *columns))


def daily_course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, course_id)."""
    return clicks.groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("click_count"))


def daily_referrer_clicks(clicks: DataFrame) -> DataFrame:
    """Referred clicks per (day, host, course_id); clicks with no host are left out."""
    return daily_host_clicks(with_host(clicks))


def daily_host_clicks(hosted: DataFrame) -> DataFrame:
    """Clicks per (day, host, course_id) of clicks that already carry a non-empty ``host``."""
    return hosted.groupBy("day", "host", "course_id").agg(F.count(F.lit(1)).alias("click_count"))


def click_facts(records: DataFrame) -> DataFrame:
    """Narrow per-record facts, for jobs that remove copies after parsing.

    One row per record (copies included) with its identity, ``published_at``, ``has_value``,
    ``well_formed``, ``day`` and ``course_id``; ``host`` (referring host) for course clicks; and
    ``bad_line``, the decoded line of a malformed record. Long lines and referrers of good
    records are dropped here, so a later shuffle moves only a few short columns.
    """
    lines = records.select(*RECORD_KEY, "published_at", "value").withColumn(
        "line", F.when(F.col("value").isNotNull(), decode_utf8("value"))
    )
    parsed = parse_click_log(lines)
    has_value = F.col("value").isNotNull()
    click = F.col("well_formed") & (F.col("course_id") != 0)
    return parsed.select(
        *RECORD_KEY,
        "published_at",
        has_value.alias("has_value"),
        "well_formed",
        "day",
        "course_id",
        F.when(click, L.referrer_host(F.col("referer"))).alias("host"),
        F.when(has_value & ~F.col("well_formed"), F.col("line")).alias("bad_line"),
    )


def daily_click_totals(clicks: DataFrame) -> DataFrame:
    """Clicks per day over all courses."""
    return clicks.groupBy("day").agg(F.count(F.lit(1)).alias("click_count"))


def course_counter_deltas(clicks: DataFrame, seconds: int = 60, time_col: str = "published_at") -> DataFrame:
    """Per-batch increments of the course counters, keyed ``<day>_<course>``.

    A batch is the epoch-aligned interval of ``seconds`` holding ``time_col``. Counting by
    (batch, day, course) first and building the string key afterwards keeps the per-row work
    to the aggregation.
    """
    return (
        clicks.withColumn("batch_start", interval_start(F.col(time_col), seconds))
        .groupBy("batch_start", "day", "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select("batch_start", L.row_key(F.col("day"), F.col("course_id")).alias("row_key"), "click_count")
    )


def referrer_counter_deltas(hosted: DataFrame, seconds: int = 60, time_col: str = "published_at") -> DataFrame:
    """Per-batch increments of the referrer counters, keyed ``<day>_<host>_<course>``, of clicks with a ``host``."""
    return (
        hosted.withColumn("batch_start", interval_start(F.col(time_col), seconds))
        .groupBy("batch_start", "day", "host", "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(
            "batch_start",
            L.row_key(F.col("day"), F.col("host"), F.col("course_id")).alias("row_key"),
            "click_count",
        )
    )


def top_courses_per_day(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-clicked courses of each day, ties broken by the smaller course id.

    ``rank <= n`` over a ``row_number`` window lets Spark keep only the top rows of each day
    before the shuffle (window group limit), so a day's full course list is never moved.
    """
    w = Window.partitionBy("day").orderBy(F.col("click_count").desc(), F.col("course_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("day", F.col("rank").cast("int").alias("rank"), "course_id", "click_count")
    )


def referrer_host_totals(hosted: DataFrame) -> DataFrame:
    """Course clicks per referring host over all days and courses, of clicks that carry a non-empty ``host``."""
    return hosted.groupBy("host").agg(F.count(F.lit(1)).alias("click_count"))


def course_click_totals(daily: DataFrame) -> DataFrame:
    """Clicks per course over all days, with the number of days it was clicked."""
    return daily.groupBy("course_id").agg(
        F.sum("click_count").cast("bigint").alias("click_count"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
    )


def daily_visitors(clicks: DataFrame) -> DataFrame:
    """Distinct client addresses per (day, course_id).

    Redelivered copies cannot change a distinct count, so no record dedup is needed; the
    distinct (day, course, address) triples are shuffled by all three columns, which spreads
    a hot course over many tasks before the per-course count.
    """
    return (
        clicks.select("day", "course_id", "ip").distinct()
        .groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("visitors"))
    )


def error_rates(clicks: DataFrame) -> DataFrame:
    """Per (day, course_id): clicks, clicks answered with a status of 400 or more, and their share."""
    return clicks.groupBy("day", "course_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("status_code") >= 400, F.lit(1))).alias("error_clicks"),
    ).withColumn("error_share", F.col("error_clicks") / F.col("clicks"))


def messages_per_batch(raw: DataFrame, seconds: int = 60, time_col: str = "published_at") -> DataFrame:
    """Distinct records received per epoch-aligned batch, whatever their content."""
    records = distinct_records(raw.select(*RECORD_KEY, time_col))
    return (
        records.withColumn("batch_start", interval_start(F.col(time_col), seconds))
        .groupBy("batch_start")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def click_messages(clean: DataFrame, topic: str = "course-clicks-clean") -> DataFrame:
    """Cleaned clicks as keyless text messages: the five cleaned fields joined by tabs."""
    value = F.concat_ws("\t", *[F.col(c).cast("string") for c in CLEAN_COLUMNS])
    return clean.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), value.alias("value")
    )
