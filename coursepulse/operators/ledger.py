"""Snapshots that keep ledger reads short.

A ledger (see :mod:`coursepulse.operators.counters`) gains one partition per micro-batch.
:func:`compact` rolls every partition written so far into a snapshot generation under
``<root>/_snapshots/gen=<n>``: the merged rows, and for each writer the highest batch they
include. A generation counts only once its ``_COMMITTED`` marker exists. Readers take the
newest committed generation plus the partitions above its marks, a filter on partition
columns that Spark prunes before reading any file. Nothing is deleted: partitions absorbed
into a snapshot can be expired by the storage's own retention rules.

Merges must be associative over the rows they combine (sums of increments per batch
partition, maxima of cell versions). A stored partition never changes (a replayed batch
finds it in place), so what a snapshot absorbed stays exactly what it read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.operators.counters import read_ledger
from coursepulse.session import hadoop_path

SNAPSHOTS = "_snapshots"
COMMITTED = "_COMMITTED"
MARKS_SCHEMA = T.StructType([T.StructField("writer", T.StringType()), T.StructField("upto", T.LongType())])


def _generations(spark: SparkSession, root: str, committed_only: bool) -> list[int]:
    hpath, fs = hadoop_path(spark, f"{root}/{SNAPSHOTS}")
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    gens = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("gen="):
            continue
        if committed_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMITTED)):
            continue
        gens.append(int(name[len("gen="):]))
    return sorted(gens)


def committed_generations(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the snapshot generations whose commit marker exists, ascending."""
    return _generations(spark, root, committed_only=True)


def _latest(spark: SparkSession, root: str, schema: T.StructType):
    gens = committed_generations(spark, root)
    if not gens:
        return spark.createDataFrame([], schema), {}, 0
    gen = gens[-1]
    base = spark.read.schema(schema).parquet(f"{root}/{SNAPSHOTS}/gen={gen}/data")
    marks = {r["writer"]: r["upto"] for r in spark.read.schema(MARKS_SCHEMA)
             .parquet(f"{root}/{SNAPSHOTS}/gen={gen}/marks").collect()}  # one row per writer
    return base, marks, gen


def _above(ledger: DataFrame, marks: dict[str, int]) -> DataFrame:
    """Partitions newer than the marks (every partition of a writer without a mark)."""
    absorbed = F.lit(False)
    for writer, upto in marks.items():
        absorbed = absorbed | ((F.col("writer") == writer) & (F.col("batch") <= upto))
    return ledger.where(~absorbed)


def merged(spark: SparkSession, root: str, schema: T.StructType,
           merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Current merged rows: newest snapshot plus newer ledger partitions, merged by ``merge``."""
    base, marks, _ = _latest(spark, root, schema)
    pending = _above(read_ledger(spark, root, schema), marks).select(*schema.fieldNames())
    return merge(base.unionByName(pending))


def compact(spark: SparkSession, root: str, schema: T.StructType,
            merge: Callable[[DataFrame], DataFrame]) -> int:
    """Write the next snapshot generation and return its number (0 when there was nothing new).

    Generations are numbered past every existing one, so nothing stored is overwritten.

    The marks are read first and the snapshot covers exactly the partitions up to them, so
    batches landing while compaction runs are left for the next generation.
    """
    base, old_marks, gen = _latest(spark, root, schema)
    ledger = read_ledger(spark, root, schema)
    fresh = _above(ledger, old_marks)
    tops = {r["writer"]: r["upto"] for r in fresh.groupBy("writer").agg(F.max("batch").alias("upto")).collect()}
    if not tops:
        return 0
    marks = {**old_marks, **tops}
    upto = F.lit(False)
    for writer, top in tops.items():
        upto = upto | ((F.col("writer") == writer) & (F.col("batch") <= top))
    rows = merge(base.unionByName(fresh.where(upto).select(*schema.fieldNames())))
    # A generation left without its marker by an interrupted compaction keeps its number.
    new_gen = max([gen, *_generations(spark, root, committed_only=False)]) + 1
    target = f"{root}/{SNAPSHOTS}/gen={new_gen}"
    rows.write.mode("errorifexists").parquet(f"{target}/data")
    spark.createDataFrame(list(marks.items()), MARKS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        f"{target}/marks")
    marker, fs = hadoop_path(spark, f"{target}/{COMMITTED}")
    fs.create(marker, False).close()
    return new_gen
