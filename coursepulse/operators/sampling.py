"""Reproducible shuffles and train/test splits.

A row's place in a split depends only on a seeded hash of its key columns, never on row order
or partitioning, so the same seed and input always give the same assignment. To hit the
requested test share closely even on small inputs, rows are hashed into 4,096 buckets; a
histogram of bucket sizes (at most 4,096 rows per stratum, gathered to the driver) fixes how
many of the lowest buckets form the test set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 12


def key_hash(seed: int, key_cols: list[str]) -> Column:
    """Unsigned 32-bit hash of ``"<seed>:<key...>"``: the first eight hex digits of its MD5."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in key_cols]
    text = F.concat_ws(":", F.lit(str(seed)), *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def shuffle_rows(df: DataFrame, seed: int, key_cols: list[str] | None = None) -> DataFrame:
    """Rows in a random order: by a seeded hash of ``key_cols``, or by ``rand(seed)``."""
    order = key_hash(seed, key_cols) if key_cols else F.rand(seed)
    return df.orderBy(order)


def assign_split(df: DataFrame, key_cols: list[str], test_fraction: float, seed: int,
                 strata: list[str] | None = None, name: str = "is_test") -> DataFrame:
    """Add boolean ``name``: True for the test set, False for training.

    With ``strata`` the share is met within each stratum (for example within each class).
    """
    strata = strata or []
    bucket = F.shiftright(key_hash(seed, key_cols), 32 - BUCKET_BITS)
    tagged = df.withColumn("_bucket", bucket)
    histogram = tagged.groupBy(*strata, "_bucket").count().collect()
    by_stratum: dict[tuple, list[tuple[int, int]]] = {}
    for row in histogram:
        key = tuple(row[c] for c in strata)
        by_stratum.setdefault(key, []).append((row["_bucket"], row["count"]))
    test = F.lit(False)
    for key, buckets in by_stratum.items():
        cutoff = _cutoff(sorted(buckets), test_fraction)
        in_stratum = F.lit(True)
        for c, v in zip(strata, key):
            in_stratum = in_stratum & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
        test = test | (in_stratum & (F.col("_bucket") < cutoff))
    return tagged.withColumn(name, test).drop("_bucket")


def _cutoff(buckets: list[tuple[int, int]], fraction: float) -> int:
    """Smallest bucket bound whose cumulative count is closest to ``fraction`` of the total."""
    total = sum(n for _, n in buckets)
    target = fraction * total
    best, best_gap, running = 0, target, 0
    for b, n in buckets:
        running += n
        gap = abs(running - target)
        if gap < best_gap:
            best, best_gap = b + 1, gap
    return best


def train_test_split(df: DataFrame, key_cols: list[str], test_fraction: float = 0.2, seed: int = 1234,
                     strata: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint ``(train, test)`` covering every row; see :func:`assign_split`."""
    tagged = assign_split(df, key_cols, test_fraction, seed, strata)
    return tagged.where(~F.col("is_test")).drop("is_test"), tagged.where(F.col("is_test")).drop("is_test")
