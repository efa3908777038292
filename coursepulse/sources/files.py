"""Batch scans of delimited and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def delimited_scan(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = True, quote: str = '"') -> DataFrame:
    """Delimited text with an explicit schema (names with dots, as in ``Sepal.Length``, are
    replaced by the schema's names, so no column needs back-quoting later)."""
    return spark.read.csv(path, schema=schema, sep=sep, header=header, quote=quote,
                          enforceSchema=True, mode="PERMISSIVE")


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``value``."""
    return spark.read.text(path)


def inline_table(spark: SparkSession, rows: list, schema: str | T.StructType) -> DataFrame:
    """A small literal table, such as a list of users to recommend for."""
    return spark.createDataFrame(rows, schema)


def ratings_scan(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated rating text files as ``user_id, course_id, rating``; malformed lines dropped.

    Use :func:`coursepulse.operators.records.parse_rating_lines` directly to keep them.
    """
    from coursepulse.operators.records import parse_rating_lines

    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_rating_lines(lines).where("well_formed").select("user_id", "course_id", "rating")
