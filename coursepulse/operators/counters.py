"""Replay-safe counter and cell tables.

A counter table is a ledger of per-batch increments stored as Parquet partitions
``writer=<w>/batch=<b>``. A batch's partition appears whole or not at all, and a replayed
batch (same writer, same batch id) finds it in place and adds nothing, so the totals stay
exact; a late click simply adds to its own day. Totals are the sum of all increments per key.

A cell table keeps, per ``(row_key, family, qualifier)``, the value of the put with the
highest ``(version, put_id)``. Taking that maximum is order-free and idempotent, so cells can
be stored the same way as counters and merged on read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.session import hadoop_path, rename_new

CELL_KEY = ["row_key", "family", "qualifier"]


def writer_id(checkpoint: str) -> str:
    """Stable writer id tied to a streaming checkpoint, so batch ids never collide across queries."""
    return "w" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def write_batch(df: DataFrame, root: str, writer: str, batch_id: int) -> bool:
    """Store one batch of rows as partition ``writer=<writer>/batch=<batch_id>`` of a ledger.

    The rows are written to a fresh staging folder under ``<root>/_staging`` and then renamed
    into place, so a partition is either complete or absent. A partition that already exists
    was committed by an earlier attempt of the same batch, whose rows a replay reproduces,
    so the replay is skipped. Nothing already stored is ever removed; a staging folder left
    by an interrupted attempt is ignored by readers, like every name starting with ``_``.
    Returns True when this call stored the batch.
    """
    spark = df.sparkSession
    final, fs = hadoop_path(spark, f"{root}/writer={writer}/batch={int(batch_id)}")
    if fs.exists(final):
        return False
    staging_path = f"{root}/_staging/{writer}-{int(batch_id)}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging_path)
    staging, _ = hadoop_path(spark, staging_path)
    fs.mkdirs(final.getParent())
    if rename_new(spark, staging, final):
        return True
    fs.delete(staging, True)  # a concurrent attempt committed first; drop this run's own copy
    return False


def read_ledger(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of a ledger (``schema`` without the partition columns); empty when none exist."""
    full = T.StructType(
        list(schema.fields)
        + [T.StructField("writer", T.StringType()), T.StructField("batch", T.LongType())]
    )
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as err:  # a ledger with no batch yet has no folder
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def newest_batches(spark: SparkSession, root: str) -> dict[str, int]:
    """The highest stored batch id of each writer of a ledger, from the folder names alone."""
    pattern, fs = hadoop_path(spark, f"{root}/writer=*/batch=*")
    newest: dict[str, int] = {}
    for status in fs.globStatus(pattern) or []:
        batch = int(status.getPath().getName()[len("batch="):])
        writer = status.getPath().getParent().getName()[len("writer="):]
        newest[writer] = max(batch, newest.get(writer, batch))
    return newest


def counter_totals(ledger: DataFrame, keys: list[str], value: str = "click_count") -> DataFrame:
    """Current counter values: the sum of all increments per key."""
    return ledger.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def counter_lookup(totals: DataFrame, keys_df: DataFrame, keys: list[str],
                   value: str = "click_count") -> DataFrame:
    """Point reads: each requested key with its counter, or 0 when no counter exists."""
    return keys_df.select(*keys).join(totals.select(*keys, value), keys, "left").select(
        *keys, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value)
    )


def _day_strings(first: dt.date, last: dt.date):
    days = F.sequence(F.lit(first), F.lit(last))
    return F.explode(F.transform(days, lambda d: F.date_format(d, "yyyyMMdd")))


def day_keys_for(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each row of ``df`` once per day from ``first`` to ``last``, as ``day`` (``yyyyMMdd``)."""
    return df.select(_day_strings(first, last).alias("day"), "*")


def day_course_keys(spark: SparkSession, first: dt.date, last: dt.date,
                    first_course: int, last_course: int) -> DataFrame:
    """Keys ``(day, course_id)`` for every day in a range and every course id in a range."""
    courses = spark.range(first_course, last_course + 1).select(F.col("id").cast("int").alias("course_id"))
    return day_keys_for(courses, first, last).select("day", "course_id")


def latest_cells(puts: DataFrame) -> DataFrame:
    """Current value of every cell: the put with the highest version, then the highest put_id.

    A NULL value is an ordinary value. Repeated put rows act once, since they tie on
    ``(version, put_id)`` with themselves.
    """
    best = F.max(F.struct("version", "put_id", "value")).alias("_best")
    return puts.groupBy(*CELL_KEY).agg(best).select(
        *CELL_KEY, F.col("_best.value").alias("value"), F.col("_best.version").alias("version"),
        F.col("_best.put_id").alias("put_id"),
    )


def cell_upsert(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply new puts to a cell table (both ``row_key, family, qualifier, value, version, put_id``)."""
    return latest_cells(cells.unionByName(updates))
