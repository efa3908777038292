"""Dense integer ids for large id values, computed without a single-task step.

``dense_index`` numbers the distinct values of a column 0, 1, 2, ... in ascending order. The
values are range-partitioned and sorted within each partition; each partition's row count is
summed up over the earlier ones (one row per partition), and a value's index is the number of values in earlier
partitions plus its position in its own. No task ever holds more than one partition's range.
The ranged values are checkpointed to the shared checkpoint folder first: range boundaries
come from sampling, so a recomputation could place values differently from the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the position in the low 33 bits


def dense_index(values: DataFrame, col: str, out: str, partitions: int | None = None) -> DataFrame:
    """Map every distinct non-NULL ``col`` of ``values`` to a dense index ``out`` (int)."""
    spark = values.sparkSession
    checkpoint_root(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = (
        values.select(col).where(F.col(col).isNotNull()).distinct()
        .repartitionByRange(n, col).sortWithinPartitions(col)
        .select(col, F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_mono"))
    ).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = ranged.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)
    return ranged.join(F.broadcast(offsets), "_part").select(col, (F.col("_before") + position).cast("int").alias(out))
