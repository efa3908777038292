"""Starting and finishing ``foreachBatch`` queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "availableNow"


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: str | None = AVAILABLE_NOW, output_mode: str = "append",
                  name: str | None = None, state_partitions: int | None = None,
                  settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handle(batch, batch_id)``.

    ``trigger`` is ``"availableNow"`` (process what is there, then stop), a processing-time
    interval such as ``"5 seconds"``, or None for back-to-back batches. Progress and state
    live in ``checkpoint``; restarting with the same folder resumes after the last
    committed batch.

    ``state_partitions`` sets how many partitions the query's state (dedup ids, running
    totals) is kept in; ``settings`` are further SQL settings for this query only. A query
    takes its own copy of the session settings when it starts (and records the state
    partition count in its checkpoint on the first batch), so the session's own values are
    changed only while the query starts and are restored at once.
    """
    spark = stream.sparkSession
    wanted = dict(settings or {})
    if state_partitions:
        wanted[SHUFFLE_PARTITIONS] = str(state_partitions)
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return _start(stream, handle, checkpoint, trigger, output_mode, name)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(stream: DataFrame, handle, checkpoint: str, trigger: str | None, output_mode: str,
           name: str | None) -> StreamingQuery:
    writer = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query to stop and raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
