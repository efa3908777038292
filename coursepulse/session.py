"""Session settings, shared folders and small planning helpers."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest static side, in rows, that operators broadcast without asking the caller.
BROADCAST_ROW_LIMIT = 100_000

#: Largest input, in bytes, that is redistributed to give every task slot a share.
SPREAD_BYTES = 1 << 30


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system, for metadata operations on the driver."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def rename_new(spark: SparkSession, source, target) -> bool:
    """Rename a Hadoop path unless the target exists. Returns False, with nothing moved, when it does."""
    context = spark.sparkContext
    fs = context._jvm.org.apache.hadoop.fs
    files = fs.FileContext.getFileContext(source.toUri(), context._jsc.hadoopConfiguration())
    options = context._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    options[0] = getattr(fs, "Options$Rename").NONE
    try:
        files.rename(source, target, options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    return True


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; every time rule in this package is stated in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, ledgers and cut lineage.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. When that is unset (as in
    a local test session) it falls back to a folder under the SQL warehouse and registers it
    as the context's checkpoint folder. On a cluster an unset folder is an error, as the
    warehouse may be on each machine's own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; scans at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size; otherwise leave the join to Spark."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def plan_bytes(df: DataFrame) -> int:
    """Spark's own estimate of the size of ``df``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input read as fewer partitions than there are task slots.

    A table stored as one file with one row group is scanned by a single task, which would
    then also do all the per-row parsing. Such an input is redistributed round-robin first. An
    input of more than ``SPREAD_BYTES`` is never shuffled for this, however many slots there
    are. Only the plan is inspected, nothing is run.
    """
    if plan_bytes(df) > SPREAD_BYTES:
        return df
    try:
        slots = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without a local view of the plan's partitions
        return df
    return df.repartition(slots) if partitions < slots else df
