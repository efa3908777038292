"""Connected components of a graph of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.session import checkpoint_root

#: Links that one task handles at least; few links don't need a task for every shuffle partition.
LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has ids ``a`` and ``b``. In every round each id hands the smallest of its
    neighbours to its larger ones, then to its smaller ones, until all links of a component lead
    straight to its smallest id; the number of rounds grows with the logarithm of the longest
    path. An id with very many links is only ever reduced to a minimum and joined back. Returns
    ``id`` and ``component``, without the smallest ids themselves.
    """
    checkpoint_root(links.sparkSession)

    def handed_on(edges: DataFrame, larger: bool) -> DataFrame:
        ways = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        if larger:
            ways = ways.unionByName(edges.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")))
        least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        joined = ways.join(least, "u")
        if larger:
            moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
                least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return moved.where("a != b").coalesce(tasks).distinct().coalesce(tasks)

    def state(edges: DataFrame):
        return edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        tasks = 1 + now["n"] // LINKS_PER_TASK
        edges = handed_on(handed_on(edges.coalesce(tasks), larger=True), larger=False).checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``groups`` after some more ``links`` between them; only these links are followed."""
    one = groups.select(F.col("id").alias("a"), F.col("component").alias("x"))
    two = groups.select(F.col("id").alias("b"), F.col("component").alias("y"))
    between = links.join(one, "a", "left").join(two, "b", "left").select(
        F.coalesce("x", "a").alias("a"), F.coalesce("y", "b").alias("b"))
    merged = connected_components(between)
    moved = groups.join(merged.select(F.col("id").alias("component"), F.col("component").alias("_to")), "component", "left")
    return moved.select("id", F.coalesce("_to", "component").alias("component")).unionByName(merged).checkpoint()
