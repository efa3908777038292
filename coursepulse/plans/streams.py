"""Streaming jobs run over stored tables replayed as streams.

Each query starts the real streaming job on a stored table, read as a file stream, runs it
until every stored row has been processed, and returns what the job wrote. Outputs and
checkpoints go to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.text import decode_body
from coursepulse.ml.sentiment import fit_sentiment
from coursepulse.session import read_table, run_folder, use_utc
from coursepulse.sources.streams import table_stream
from coursepulse.streaming import clickstream as CS
from coursepulse.streaming import sentiment as SS
from coursepulse.streaming import tables as TS
from coursepulse.streaming import visits as VS
from coursepulse.streaming import wordcount as WS
from coursepulse.streaming.runner import NO_DATA_BATCHES, finish

#: Counts that the word-count jobs print of every batch.
SHOWN_ROWS = 10


def _lines(spark: SparkSession, tables_dir: str, channel: str) -> DataFrame:
    use_utc(spark)
    lines = table_stream(spark, tables_dir, "text_lines")
    return lines.where(F.col("channel") == channel)


def _per_batch(spark: SparkSession, lines: DataFrame, job: str, seconds: int,
               time_col: str = "arrived_at", use_sql: bool = False, value: str = "count") -> DataFrame:
    run = run_folder(spark, job)
    finish(WS.per_batch_word_count(lines, f"{run}/out", f"{run}/checkpoint", seconds=seconds,
                                   time_col=time_col, use_sql=use_sql, show_rows=SHOWN_ROWS))
    return WS.per_batch_totals(spark, f"{run}/out", value=value)


def network_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count per 5-second batch of socket lines, each batch on its own."""
    lines = _lines(spark, tables_dir, "socket").select("value", "arrived_at")
    return _per_batch(spark, lines, "network_word_count", 5)


def sql_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch word count of socket lines, computed by SQL over each batch's ``words`` view."""
    lines = _lines(spark, tables_dir, "socket").select("value", "arrived_at")
    return _per_batch(spark, lines, "sql_word_count", 5, use_sql=True, value="total")


def topic_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count per 5-second batch of topic message values."""
    lines = _lines(spark, tables_dir, "topic").select("value", "arrived_at")
    return _per_batch(spark, lines, "topic_word_count", 5)


def file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count per 5-second batch of landed files, each file counted whole in the batch of its arrival."""
    lines = _lines(spark, tables_dir, "file").select("value", "file_name", "arrived_at")
    run = run_folder(spark, "file_word_count")
    finish(WS.file_batch_word_count(lines, f"{run}/out", f"{run}/checkpoint", seconds=5, show_rows=SHOWN_ROWS))
    return WS.per_batch_totals(spark, f"{run}/out")


def _agent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    events = table_stream(spark, tables_dir, "agent_events")
    return events.select(decode_body(F.col("body")).alias("value"), "received_at")


def agent_event_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count per 10-second batch of decoded, trimmed agent event bodies."""
    lines = _agent_lines(spark, tables_dir)
    return _per_batch(spark, lines, "agent_event_word_count", 10, time_col="received_at")


def agent_push_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count per 5-second batch of decoded, trimmed event bodies pushed by the agent."""
    lines = _agent_lines(spark, tables_dir)
    return _per_batch(spark, lines, "agent_push_word_count", 5, time_col="received_at")


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a replayed table: one per task slot of this session."""
    return spark.sparkContext.defaultParallelism


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of every socket word over all batches, as the running count emits them."""
    lines = _lines(spark, tables_dir, "socket").select("value")
    run = run_folder(spark, "running_word_count")
    finish(WS.running_word_count(lines, f"{run}/out", f"{run}/checkpoint",
                                 state_partitions=_state_partitions(spark)))
    return WS.running_totals(spark, f"{run}/out", complete=True)


def resumable_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals kept in a checkpoint; the query is stopped and started again on it.

    The first run processes the stored lines; the second starts from the same checkpoint,
    finds nothing new and must keep every total unchanged.
    """
    lines = _lines(spark, tables_dir, "socket").select("value")
    run = run_folder(spark, "resumable_word_count")
    for _ in range(2):
        finish(WS.running_word_count(lines, f"{run}/out", f"{run}/checkpoint", output_mode="update",
                                     state_partitions=_state_partitions(spark)))
    return WS.running_totals(spark, f"{run}/out")


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def word_count_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch socket word counts appended to ``wordcount(word, wordcount)`` and read back.

    Uses an embedded in-memory database that only this Spark process can see.
    """
    lines = _lines(spark, tables_dir, "socket").select("value", "arrived_at")
    run = run_folder(spark, "word_count_to_database")
    url = f"jdbc:derby:memory:wordcount_{uuid.uuid4().hex};create=true"
    props = {"driver": DERBY_DRIVER}
    finish(WS.word_count_to_database(lines, url, "wordcount", props, f"{run}/checkpoint"))
    WS.insert_last_interval(spark, url, "wordcount", props, f"{run}/checkpoint")
    table = spark.read.jdbc(url, "wordcount", properties=props)
    return table.select("word", F.col("wordcount").cast("bigint").alias("wordcount"))


def live_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every text line, scored by the stream with a model fitted on the stored reviews and saved."""
    run = run_folder(spark, "live_sentiment_scores")
    fit_sentiment(read_table(spark, tables_dir, "review_texts")).save(f"{run}/model")
    finish(SS.score_lines(table_stream(spark, tables_dir, "text_lines"), f"{run}/model", f"{run}/out", f"{run}/checkpoint"))
    return SS.scored_lines(spark, f"{run}/out")


def blocklist_filter_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor lines passed by the streaming blocklist filter."""
    lines = table_stream(spark, tables_dir, "visitor_lines").select("line_id", "value")
    blocked = read_table(spark, tables_dir, "blocked_names")
    run = run_folder(spark, "blocklist_filter_stream")
    finish(TS.blocklist_filter_stream(lines, blocked, f"{run}/out", f"{run}/quarantine", f"{run}/checkpoint"))
    return TS.passed_lines(spark, f"{run}/out")


def cell_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table after merging the stream of stored puts."""
    puts = table_stream(spark, tables_dir, "cell_puts")
    run = run_folder(spark, "cell_upsert_stream")
    finish(TS.cell_upsert_stream(puts, f"{run}/out", f"{run}/checkpoint"))
    return TS.cell_table(spark, f"{run}/out")


def _clickstream(spark: SparkSession, tables_dir: str, job: str, outputs: tuple[str, ...]) -> str:
    use_utc(spark)
    records = table_stream(spark, tables_dir, "click_messages")
    run = run_folder(spark, job)
    # The replay stops once the stored rows are in; a batch that would only advance time after
    # the last rows is skipped.
    finish(CS.clickstream_job(records, f"{run}/out", f"{run}/checkpoint", outputs=outputs,
                              state_partitions=_state_partitions(spark),
                              settings={NO_DATA_BATCHES: "false"}))
    return f"{run}/out"


def clickstream_course_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day course counters kept by the streaming clickstream job."""
    out = _clickstream(spark, tables_dir, "clickstream_course_counters",
                       ("quarantine", "course_counters", "referrer_counters"))
    return CS.counters(spark, out, "course_counters")


def clickstream_referrer_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day referrer counters kept by the streaming clickstream job."""
    out = _clickstream(spark, tables_dir, "clickstream_referrer_counters",
                       ("quarantine", "course_counters", "referrer_counters"))
    return CS.counters(spark, out, "referrer_counters")


def late_click_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day click totals kept by the stream; late clicks count on their own day."""
    out = _clickstream(spark, tables_dir, "late_click_daily_totals", ("daily_counters",))
    return CS.counters(spark, out, "daily_counters")


def live_visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits as the stream keeps them, each closed after half an hour without a request."""
    use_utc(spark)
    run = run_folder(spark, "live_visitor_sessions")
    finish(VS.keep_visits(table_stream(spark, tables_dir, "click_messages"), f"{run}/out", f"{run}/checkpoint",
                          state_partitions=_state_partitions(spark), settings={NO_DATA_BATCHES: "false"}))
    return VS.visits(spark, f"{run}/out")


def messages_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records received per 60-second batch of broker time, as the stream's monitor counts them."""
    out = _clickstream(spark, tables_dir, "messages_per_batch", ("messages",))
    return CS.messages_per_batch(spark, out)
