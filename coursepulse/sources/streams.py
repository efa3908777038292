"""Streaming sources.

Every source returns a streaming DataFrame with named, typed columns, so the operators of
:mod:`coursepulse.operators` apply to it unchanged:

* lines: ``value STRING`` plus an arrival time (and ``file_name`` for landed files);
* topic records: ``topic, partition, offset, key, value, published_at``;
* agent events: ``agent, headers, body, received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.text import decode_utf8
from coursepulse.session import SPREAD_BYTES, hadoop_path, plan_bytes, table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored Parquet table of a table folder as a stream of its rows.

    A table that is a folder of part files is watched itself; for one in a single file, the
    folder around it is, with a file-name filter. The schema is taken from the stored table, and
    a missing table is an error. A small table stored as fewer scan partitions than task slots
    is spread round-robin, so per-row work in the batches does not run in a single task.
    """
    stored = spark.read.parquet(table_path(tables_dir, name))
    path, files = hadoop_path(spark, table_path(tables_dir, name))
    reader = spark.readStream.schema(stored.schema)
    folder = files.getFileStatus(path).isDirectory()
    if not folder:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(table_path(tables_dir, name) if folder else tables_dir)
    slots = spark.sparkContext.defaultParallelism
    if plan_bytes(stored) <= SPREAD_BYTES and stored.rdd.getNumPartitions() < slots:
        stream = stream.repartition(slots)
    return stream


def landed_table_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of files of format ``fmt`` landing in ``folder``; each new file is read once."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def agent_event_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Events a log-collecting agent lands in ``folder``: ``agent, headers, body, received_at``."""
    return landed_table_stream(spark, folder, schema, fmt, max_files_per_trigger)


def file_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder``: ``value, file_name, arrived_at``.

    A file's arrival time is its modification time, so all its lines share one batch.
    Files already in the folder when the query first starts are read too.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP server: ``value, arrived_at``.

    The socket source keeps no replayable offsets, so a restarted query cannot re-read lost
    lines; use it for demos and monitoring, and a file or topic source for counted jobs.
    """
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
        .select("value", F.col("timestamp").alias("arrived_at"))
    )


def topic_stream(spark: SparkSession, brokers: str, topics: str, group: str | None = None,
                 starting_offsets: str = "earliest", min_partitions: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of comma-separated ``topics``: ``topic, partition, offset, key, value, published_at``.

    ``group`` prefixes the consumer group ids the source uses; offsets themselves are kept in
    the query's checkpoint, which is what makes restarts resume where they stopped.
    ``min_partitions`` splits large topic partitions over more tasks, and
    ``max_offsets_per_trigger`` caps a micro-batch, so catching up after an outage proceeds
    in bounded batches instead of one that holds the whole backlog.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if group:
        reader = reader.option("groupIdPrefix", group)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic", "partition", "offset", "key", "value", F.col("timestamp").alias("published_at")
    )


def topic_line_stream(records: DataFrame) -> DataFrame:
    """Message values as text lines (``value, arrived_at``); keys are ignored, bytes that aren't UTF-8 are replaced."""
    return records.select(decode_utf8("value").alias("value"),
                          F.col("published_at").alias("arrived_at"))


def agent_push_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Event bodies an agent sends as newline-delimited text to ``host:port``.

    Spark has no receiver for the agent's own RPC protocol; an agent configured with a
    line-oriented sink is read through the socket source. Returns ``body, received_at``.
    """
    lines = socket_line_stream(spark, host, port)
    return lines.select(F.encode("value", "UTF-8").alias("body"), F.col("arrived_at").alias("received_at"))
