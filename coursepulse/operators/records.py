"""Parsing of text records: rating lines, measurement pairs and agent events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.numbers import decimal, signed_long
from coursepulse.functions.text import decode_body, split_keep_leading

# A bracketed group, shortest match: `[` up to the first following `]`.
_BRACKETED = r"\[(.*?)\]"


def decoded_events(events: DataFrame, body: str = "body") -> DataFrame:
    """Agent events with ``value``: the body decoded as UTF-8 and trimmed of edge control characters."""
    return events.withColumn("value", decode_body(F.col(body)))


def parse_rating_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``user_id, course_id, rating`` from tab-separated lines, with ``well_formed``.

    A line needs at least three fields: two optionally signed 64-bit integers and a decimal
    rating; later fields are ignored.
    """
    parts = lines.withColumn("_f", split_keep_leading(F.col(line), "\t"))
    parsed = parts.select(
        *[c for c in lines.columns],
        signed_long(F.get("_f", 0)).alias("user_id"),
        signed_long(F.get("_f", 1)).alias("course_id"),
        decimal(F.get("_f", 2)).cast("float").alias("rating"),
    )
    ok = F.col("user_id").isNotNull() & F.col("course_id").isNotNull() & F.col("rating").isNotNull()
    return parsed.withColumn("well_formed", F.coalesce(ok, F.lit(False)))


def rating_times(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``rated_at``, the fourth field of a rating line: digits that form a 64-bit integer, else NULL."""
    field = F.get(split_keep_leading(F.col(line), "\t"), 3)
    return lines.withColumn("rated_at", F.when(field.rlike(r"^[0-9]+\z"), field.try_cast("bigint")))


def measurement_groups(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every bracketed group of each line, spaces deleted, with its 1-based ``pair_no``.

    Adds ``height`` and ``weight`` (the first two comma-separated decimals of the group) and
    ``well_formed``. Integers read as doubles; other groups of the same line still count when
    one is malformed.
    """
    groups = F.regexp_extract_all(F.replace(F.col(line), F.lit(" "), F.lit("")), F.lit(_BRACKETED), 1)
    exploded = lines.select("*", F.posexplode(groups).alias("_pos", "_inside"))
    fields = exploded.withColumn("_parts", F.split(F.col("_inside"), ",", -1))
    out = fields.select(
        *lines.columns,
        (F.col("_pos") + 1).cast("int").alias("pair_no"),
        F.col("_inside").alias("group_text"),
        decimal(F.get("_parts", 0)).alias("height"),
        decimal(F.get("_parts", 1)).alias("weight"),
    )
    ok = F.col("height").isNotNull() & F.col("weight").isNotNull()
    return out.withColumn("well_formed", F.coalesce(ok, F.lit(False)))


def label_by_source(df: DataFrame, source: str, labels: dict[str, int], name: str = "category") -> DataFrame:
    """Constant label per source file (``{"male": 1, "female": 2}``); other sources get NULL."""
    expr = None
    for key, value in labels.items():
        cond = F.col(source) == key
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return df.withColumn(name, expr.cast("int"))
