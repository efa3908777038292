"""Keyed visitor lines and the blocklist filter.

A visitor line is ``id,name[,city]``; its key is the second comma-separated field, untrimmed
and case-sensitive (`` mq`` and ``MQ`` are not ``mq``). Lines without a second field are
malformed and set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.text import field
from coursepulse.session import broadcast_if_small


def key_by_field(lines: DataFrame, text: str = "value", sep: str = ",", index: int = 1) -> DataFrame:
    """Add ``key``: the ``index``-th field of the line (NULL when the line has fewer fields)."""
    return lines.withColumn("key", field(F.col(text), sep, index))


def well_formed_keys(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("key").isNotNull())


def malformed_keys(keyed: DataFrame) -> DataFrame:
    return keyed.where(F.col("key").isNull())


def blocked_set(blocked: DataFrame, name: str = "name") -> DataFrame:
    """Distinct blocked names."""
    return blocked.select(F.col(name).alias("key")).where(F.col("key").isNotNull()).distinct()


def blocklist_filter(keyed: DataFrame, blocked: DataFrame, name: str = "name") -> DataFrame:
    """Well-formed lines whose key is not blocked, as they were read.

    The blocklist is broadcast after its size has been checked, so a stream or a large table
    of lines is filtered without a shuffle; an unexpectedly large list falls back to a
    shuffled anti join.
    """
    names = broadcast_if_small(blocked_set(blocked, name))
    return well_formed_keys(keyed).join(names, "key", "left_anti")


def blocked_line_counts(keyed: DataFrame, blocked: DataFrame, name: str = "name") -> DataFrame:
    """Lines removed per blocked name, including names that removed nothing.

    Only lines of blocked names are counted, and they are counted per key before the last join.
    """
    names = blocked_set(blocked, name)
    removed = well_formed_keys(keyed).join(broadcast_if_small(names), "key", "left_semi")
    per_key = removed.groupBy("key").agg(F.count(F.lit(1)).alias("removed_lines"))
    return (
        names.join(per_key, "key", "left")
        .select(
            F.col("key").alias("name"),
            F.coalesce(F.col("removed_lines"), F.lit(0)).cast("bigint").alias("removed_lines"),
        )
    )
