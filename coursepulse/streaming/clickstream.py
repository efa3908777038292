"""The streaming clickstream job: topic records to replay-safe click counters.

One query reads the click topics, removes redelivered copies, and hands each micro-batch to
a fan-out that parses it once and writes every output from that single parse:

* ``quarantine``: malformed records with their identity and decoded line;
* ``course_counters``: clicks per (day, course_id);
* ``referrer_counters``: clicks per (day, host, course_id);
* ``daily_counters``: clicks per day over all courses;
* ``messages``: distinct records per 60-second batch of broker time.

The day comes from the line itself and counters only add, so a click of any lateness is
credited to its own day; there is no watermark on the line's time, and none on broker time
unless bounded dedup is asked for. Each output stores a batch's increments in that batch's
own partition, so a batch replayed after a failure or a restart finds its first attempt in
place, adds nothing, and the totals stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators import clickstream as C
from coursepulse.operators.counters import counter_totals, read_ledger, write_batch, writer_id
from coursepulse.operators.ledger import compact, merged
from coursepulse.sinks import topic_publish_stream
from coursepulse.functions.times import interval_start
from coursepulse.sources.streams import topic_stream
from coursepulse.streaming.runner import AVAILABLE_NOW, start_batches

OUTPUTS = ("quarantine", "course_counters", "referrer_counters", "daily_counters", "messages")

SCHEMAS = {
    "quarantine": T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("line", T.StringType()),
    ]),
    "course_counters": T.StructType([
        T.StructField("day", T.StringType()), T.StructField("course_id", T.IntegerType()),
        T.StructField("click_count", T.LongType()),
    ]),
    "referrer_counters": T.StructType([
        T.StructField("day", T.StringType()), T.StructField("host", T.StringType()),
        T.StructField("course_id", T.IntegerType()), T.StructField("click_count", T.LongType()),
    ]),
    "daily_counters": T.StructType([
        T.StructField("day", T.StringType()), T.StructField("click_count", T.LongType()),
    ]),
    "messages": T.StructType([
        T.StructField("batch_start", T.TimestampType()), T.StructField("messages", T.LongType()),
    ]),
}
KEYS = {
    "course_counters": ["day", "course_id"],
    "referrer_counters": ["day", "host", "course_id"],
    "daily_counters": ["day"],
}


def distinct_stream(facts: DataFrame) -> DataFrame:
    """Drop redelivered copies of a record (same topic, partition and offset).

    The state keeps every record id seen (ids only; use the RocksDB state store for long
    streams), so this is exact whatever the order and delay of copies. A query that reads a
    topic itself gets each offset once and doesn't need it.
    """
    return facts.dropDuplicates(C.RECORD_KEY)


def _batch_outputs(facts: DataFrame, outputs: tuple[str, ...]) -> dict[str, DataFrame]:
    def clicks() -> DataFrame:
        return facts.where(F.col("well_formed") & (F.col("course_id") != 0))

    frames = {
        "quarantine": lambda: facts.where(F.col("bad_line").isNotNull()).select(
            *C.RECORD_KEY, F.col("bad_line").alias("line")),
        "course_counters": lambda: C.daily_course_clicks(clicks()),
        "referrer_counters": lambda: C.daily_host_clicks(clicks().where(F.col("host") != "")),
        "daily_counters": lambda: C.daily_click_totals(clicks()),
        "messages": lambda: facts.withColumn("batch_start", interval_start(F.col("published_at"), 60))
        .groupBy("batch_start").agg(F.count(F.lit(1)).alias("messages")),
    }
    return {name: frames[name]() for name in outputs}


def clickstream_job(records: DataFrame, out: str, checkpoint: str,
                    outputs: tuple[str, ...] = ("quarantine", "course_counters", "referrer_counters"),
                    dedup: bool = True,
                    trigger: str | None = AVAILABLE_NOW,
                    state_partitions: int | None = None,
                    settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start the clickstream query over a stream of topic records, writing ``outputs`` under ``out``.

    ``dedup`` drops redelivered copies; leave it out for records that are read from a topic.
    ``state_partitions`` sizes the dedup state and ``settings`` holds further SQL settings
    for this query (see :func:`~coursepulse.streaming.runner.start_batches`).
    """
    unknown = set(outputs) - set(OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs: {sorted(unknown)}")
    writer = writer_id(checkpoint)
    if set(outputs) == {"messages"}:  # counting records needs none of their content
        facts = records.select(*C.RECORD_KEY, "published_at")
    else:
        facts = C.click_facts(records)
    distinct = distinct_stream(facts) if dedup else facts

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = batch.persist()
        for name, frame in _batch_outputs(facts, outputs).items():
            write_batch(frame, f"{out}/{name}", writer, batch_id)
        facts.unpersist()

    return start_batches(distinct, handle, checkpoint, trigger, state_partitions=state_partitions,
                         settings=settings)


def clickstream_from_topics(spark: SparkSession, brokers: str, topics: str, group: str,
                            out: str, checkpoint: str, interval: str = "60 seconds",
                            max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """The production entry: subscribe to ``topics`` and keep the counters every ``interval``.

    Clicks per day are kept too, by the day in the line. A query reads each offset of a topic
    once, so no record comes twice and none is ever late: a partition may lag behind the others
    by any time.
    """
    records = topic_stream(spark, brokers, topics, group=group,
                           max_offsets_per_trigger=max_offsets_per_trigger)
    return clickstream_job(records, out, checkpoint, trigger=interval, dedup=False,
                           outputs=("course_counters", "referrer_counters", "daily_counters", "quarantine"))


def counters(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Current totals of one counter table of the job (newest snapshot plus newer increments)."""
    return merged(spark, f"{out}/{name}", SCHEMAS[name], lambda rows: counter_totals(rows, KEYS[name]))


def compact_counters(spark: SparkSession, out: str, name: str) -> int:
    """Roll one counter table's increments into a new snapshot generation (see :mod:`~coursepulse.operators.ledger`)."""
    return compact(spark, f"{out}/{name}", SCHEMAS[name], lambda rows: counter_totals(rows, KEYS[name]))


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Malformed records set aside by the job (each batch's rows stored once)."""
    return read_ledger(spark, f"{out}/quarantine", SCHEMAS["quarantine"]).select(*C.RECORD_KEY, "line")


def messages_per_batch(spark: SparkSession, out: str) -> DataFrame:
    """Distinct records per 60-second batch of broker time, summed over micro-batches."""
    ledger = read_ledger(spark, f"{out}/messages", SCHEMAS["messages"])
    return ledger.groupBy("batch_start").agg(F.sum("messages").cast("bigint").alias("messages"))


def clean_click_messages(records: DataFrame, topic: str = "course-clicks-clean",
                         dedup: bool = True) -> DataFrame:
    """Stream of keyless tab-separated messages, one per distinct cleaned course click."""
    parsed = C.parse_click_log(C.message_values(records))
    clicks = C.course_clicks(parsed).select(*C.RECORD_KEY, "published_at", *C.CLEAN_COLUMNS)
    return C.click_messages(distinct_stream(clicks) if dedup else clicks, topic)


def republish_clicks(records: DataFrame, brokers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish every cleaned course click as a keyless tab-separated message to ``topic``,
    with leader-only acknowledgement. ``records`` come from a topic, whose offsets are read once each."""
    messages = clean_click_messages(records, topic, dedup=False)
    return topic_publish_stream(messages.drop("topic"), brokers, checkpoint, topic, acks="1")
