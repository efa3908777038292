"""Sinks: console previews, relational tables, topics and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20, title: str | None = None, truncate: bool = False) -> None:
    """Print the first ``n`` rows, under an optional banner such as the batch time."""
    if title:
        print("-" * 40 + f"\n{title}\n" + "-" * 40)
    df.show(n, truncate=truncate)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str | None = None) -> None:
    """Insert the rows of ``df`` into a relational table; rows are never updated.

    Spark's writer binds every value as a statement parameter, so quotes and apostrophes are
    stored intact. ``properties`` carries the driver class and credentials from the caller;
    ``column_types`` sets column types for a table created by the first write.
    """
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


def topic_publish(df: DataFrame, brokers: str, topic: str | None = None, acks: str = "1") -> None:
    """Publish rows ``[topic,] key, value`` to a topic with leader-only acknowledgement."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("kafka.acks", acks)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def topic_publish_stream(df: DataFrame, brokers: str, checkpoint: str, topic: str | None = None,
                         acks: str = "1"):
    """Streaming form of :func:`topic_publish`; returns the started query."""
    writer = (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("kafka.acks", acks)
        .option("checkpointLocation", checkpoint)
    )
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()
