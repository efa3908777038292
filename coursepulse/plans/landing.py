"""Batch jobs that land cleaned tables next to the rows they set aside.

Each job reads stored tables, writes the usable rows to one Parquet table and the rejected
rows (with enough identity to find them again) to a quarantine table, so bad input is kept
rather than lost. Outputs go to new folders: a job refuses to write over existing data,
so give a rerun a fresh ``out``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.ml import prepare as PR
from coursepulse.operators import clickstream as C
from coursepulse.operators import counters as K
from coursepulse.operators import records as R
from coursepulse.plans.text import BODY_LABELS
from coursepulse.session import read_table, use_utc


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def land_clean_clicks(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``out/clean_clicks``: cleaned course clicks; ``out/malformed_clicks``: records that fail validation."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, "click_messages")
    _write(C.clean_course_clicks(raw), f"{out}/clean_clicks")
    _write(C.malformed_click_lines(raw), f"{out}/malformed_clicks")


def land_agent_events(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``out/agent_lines``: agent, arrival time and decoded, trimmed body of every event."""
    use_utc(spark)
    events = read_table(spark, tables_dir, "agent_events").select("agent", "received_at", "body")
    _write(R.decoded_events(events).select("agent", "received_at", "value"), f"{out}/agent_lines")


def land_cell_table(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``out/cells``: the current value and version of every cell."""
    puts = read_table(spark, tables_dir, "cell_puts")
    _write(K.latest_cells(puts).select(*K.CELL_KEY, "value", "version"), f"{out}/cells")


def land_ratings(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``out/ratings``: typed ratings; ``out/malformed_ratings``: lines that do not parse."""
    parsed = R.parse_rating_lines(read_table(spark, tables_dir, "rating_lines")).persist()
    _write(parsed.where("well_formed").select("user_id", "course_id", "rating"), f"{out}/ratings")
    _write(parsed.where(~F.col("well_formed")).select("line"), f"{out}/malformed_ratings")
    parsed.unpersist()


def land_body_pairs(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``out/body_pairs``: labelled height and weight pairs; ``out/malformed_pairs``: groups that do not parse."""
    groups = R.measurement_groups(read_table(spark, tables_dir, "body_lines")).persist()
    pairs = R.label_by_source(groups.where("well_formed"), "source", BODY_LABELS)
    _write(pairs.select("source", "line_no", "pair_no", "height", "weight", "category"), f"{out}/body_pairs")
    _write(groups.where(~F.col("well_formed")).select("source", "line_no", "pair_no", "group_text"),
           f"{out}/malformed_pairs")
    groups.unpersist()


def land_flowers(spark: SparkSession, tables_dir: str, out: str) -> None:
    """``out/flowers``: labelled usable samples; ``out/rejected_flowers``: the rows set aside."""
    flowers = read_table(spark, tables_dir, "flower_samples")
    _write(PR.clean_flowers(flowers), f"{out}/flowers")
    _write(PR.rejected_flowers(flowers), f"{out}/rejected_flowers")
