"""Streaming jobs that keep tables: the blocklist filter and the cell merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators import blocklist as B
from coursepulse.operators.counters import CELL_KEY, latest_cells, read_ledger, write_batch, writer_id
from coursepulse.operators.ledger import compact, merged
from coursepulse.session import broadcast_if_small
from coursepulse.streaming.runner import AVAILABLE_NOW, start_batches

PASSED_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])
CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("put_id", T.LongType()),
])


def blocklist_filter_stream(lines: DataFrame, blocked: DataFrame, out: str, quarantine: str,
                            checkpoint: str, text: str = "value",
                            trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Pass on visitor lines whose name is not blocked; set malformed lines aside.

    The distinct blocked names are size-checked once and broadcast to every batch. Passed
    lines go to ``out`` and lines without a second field to ``quarantine``, each batch to
    its own partition.
    """
    names = broadcast_if_small(B.blocked_set(blocked))
    writer = writer_id(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = B.key_by_field(batch, text).persist()
        passed = B.well_formed_keys(keyed).join(names, "key", "left_anti").drop("key")
        write_batch(passed, out, writer, batch_id)
        write_batch(B.malformed_keys(keyed).drop("key"), quarantine, writer, batch_id)
        keyed.unpersist()

    return start_batches(lines, handle, checkpoint, trigger)


def passed_lines(spark: SparkSession, out: str, schema: T.StructType = PASSED_SCHEMA) -> DataFrame:
    """Lines the filter passed, with the columns they were read with (``schema``)."""
    return read_ledger(spark, out, schema).select(*schema.fieldNames())


def cell_upsert_stream(puts: DataFrame, out: str, checkpoint: str,
                       trigger: str | None = AVAILABLE_NOW) -> StreamingQuery:
    """Merge every batch of cell puts into the stored cell table under ``out``.

    Each batch is reduced to its winning put per cell and stored in its own partition; the
    table's value of a cell is the winner over all partitions. The winner is a maximum, so
    replays, restarts and out-of-order versions leave the table as if every put had been
    applied once, in version order.
    """
    writer = writer_id(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_cells(batch), out, writer, batch_id)

    return start_batches(puts, handle, checkpoint, trigger)


def _winners(rows: DataFrame) -> DataFrame:
    return latest_cells(rows).select(*CELL_SCHEMA.fieldNames())


def cell_table(spark: SparkSession, out: str) -> DataFrame:
    """Current cell values: ``row_key, family, qualifier, value, version``."""
    return merged(spark, out, CELL_SCHEMA, _winners).select(*CELL_KEY, "value", "version")


def compact_cells(spark: SparkSession, out: str) -> int:
    """Roll the stored cell batches into a new snapshot generation."""
    return compact(spark, out, CELL_SCHEMA, _winners)
