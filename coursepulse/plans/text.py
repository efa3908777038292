"""Batch queries over text lines, agent events, visitor lines and cell writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import blocklist as B
from coursepulse.operators import counters as K
from coursepulse.operators import records as R
from coursepulse.operators import wordcount as W
from coursepulse.session import read_table, use_utc


def text_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over every stored text line of every channel."""
    return W.word_count(read_table(spark, tables_dir, "text_lines").select("value"))


def decoded_agent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent events landed as text: body decoded and trimmed; agent and arrival time kept."""
    use_utc(spark)
    events = read_table(spark, tables_dir, "agent_events").select("agent", "received_at", "body")
    return R.decoded_events(events).select("agent", "received_at", "value")


def _visitor_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.key_by_field(read_table(spark, tables_dir, "visitor_lines").select("line_id", "value"))


def blocked_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor lines the blocklist removes, per blocked name."""
    blocked = read_table(spark, tables_dir, "blocked_names")
    return B.blocked_line_counts(_visitor_keys(spark, tables_dir), blocked)


def blocklist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor lines that pass the blocklist, as read (batch form of the streaming filter)."""
    blocked = read_table(spark, tables_dir, "blocked_names")
    return B.blocklist_filter(_visitor_keys(spark, tables_dir), blocked).select("line_id", "value")


def cell_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every cell after applying all stored puts; the last version wins."""
    puts = read_table(spark, tables_dir, "cell_puts")
    return K.latest_cells(puts).select(*K.CELL_KEY, "value", "version")


def parsed_course_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed rating lines as ``user_id, course_id, rating``."""
    parsed = R.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    return parsed.where("well_formed").select("user_id", "course_id", "rating")


BODY_LABELS = {"male": 1, "female": 2}


def body_measurement_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Height and weight pairs of the per-class text lines, labelled 1 (male) or 2 (female)."""
    groups = R.measurement_groups(read_table(spark, tables_dir, "body_lines"))
    pairs = R.label_by_source(groups.where("well_formed"), "source", BODY_LABELS)
    return pairs.select("source", "line_no", "pair_no", "height", "weight", "category")


def review_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The negative reviews and all reviews, counted in one pass."""
    reviews = read_table(spark, tables_dir, "review_texts").select("polarity")
    return reviews.agg(
        F.count(F.when(F.col("polarity") == "neg", F.lit(1))).alias("negatives"),
        F.count(F.lit(1)).alias("total"),
    )
