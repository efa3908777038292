"""Group near-duplicate texts with a chosen-path similarity join over their word shingles.

Texts with the same set of shingles form a class at once, and only one of each class goes on.
The join sends classes down several independent trees. At the root a class follows its smallest
shingle under the tree's first hash function; at each further level, the smallest under the next.
Two classes whose sets overlap by a share J stay together with chance J at every level, so all
but a vanishing part of similar pairs meet in some tree. In a node of few classes all pairs are
compared. A larger node is split further, and meanwhile every class in it is compared with one
pivot, so a large group of near copies is tied together without making all its pairs. What is
still crowded at the last level is settled exactly: classes with too many shingles of their own
can't have links and are left out, the others are compared with the node's most central class,
and any that then stand outside the node's largest group with every class of the other groups whose
shingles are spread alike enough for a link.

Candidates are screened by short sketches, then by how their shingles are spread, and confirmed
on the full shingle sets. Links that can't change a group any more, as both ends are already in
it, aren't confirmed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.llm.components import connected_components, joined_components
from coursepulse.llm.words import hash_words, mix, shingles, text_slices
from coursepulse.session import broadcast_if_small, checkpoint_root

#: Trees, their levels, and the classes of a node that are all compared with each other.
#: At an overlap of 0.8 a pair is missed by all trees with a chance of 0.2 ** 12 in nodes that
#: are small at the root, and of 0.36 ** 12 one level below.
TREES, LEVELS, SMALL_NODE = 12, 4, 32

#: Buckets over which a shingle set is spread to bound its common part with others.
BUCKETS = 512

#: Bytes of text whose shingles a task holds at a time.
SLICE_BYTES = 1 << 20

#: Keys that are sent to all tasks at most; more are joined by shuffling the texts.
BROADCAST_KEYS = 500_000

_HASHES = TREES * LEVELS
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, (2, _HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _smallest(found: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each hash function."""
    best = np.full(_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(found), 4096):
        np.minimum(best, (found[i:i + 4096, None] * _FACTORS[0] + _FACTORS[1]).min(axis=0), out=best)
    return mix(best)


def _signer(size: int):
    """A function that sums up each text's set of ``size``-word shingles."""
    fields = [("n", T.LongType()), ("id", T.LongType()), ("sketch", T.ArrayType(T.LongType())),
              ("least", T.ArrayType(T.IntegerType()))]

    @F.arrow_udf(T.StructType([T.StructField(*f) for f in fields]))
    def signed(texts: pa.Array) -> pa.Array:
        n, sums, marks = [], [], []
        for part in text_slices(texts, SLICE_BYTES):
            runs = shingles(hash_words(part), size)
            for a, b in zip(runs.splits, runs.splits[1:]):
                found = np.unique(runs.hashes[a:b])
                n.append(len(found))
                sums.append(found.sum(dtype=np.uint64))
                marks.append(_smallest(found))
        least = np.array(marks, dtype=np.uint64).reshape(-1, _HASHES)
        pairs = np.zeros((len(n), 64), dtype=np.uint64)
        pairs[:, :_HASHES] = least & np.uint64(3)
        sketch = (pairs.reshape(-1, 2, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
        ids = np.array(sums, dtype=np.uint64).view(np.int64)

        def lists(values: np.ndarray) -> pa.Array:
            rows, width = values.shape
            return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(values.ravel()))

        keys = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids), lists(sketch.view(np.int64)), lists(keys)],
            [f[0] for f in fields])

    return signed


def _spread(found: np.ndarray) -> np.ndarray:
    """How a shingle set spreads over ``BUCKETS`` buckets, from which ``_may_overlap`` bounds its common part with another.

    One bit a bucket tells whether it has a shingle, another whether it has a second one; the
    last number counts the shingles beyond these.
    """
    held = np.bincount((found % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    bits = np.concatenate([held > 0, held > 1])
    return np.append(np.packbits(bits).view(np.int64), len(found) - bits.sum())


def _may_overlap(n: Column, a: Column, m: Column, b: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles, spread as ``a`` and ``b``, can have the wanted overlap. Never wrong about a no."""
    last = 2 * BUCKETS // 64
    common = F.least(a[last], b[last])
    for i in range(last):
        common = common + F.bit_count(a[i].bitwiseAND(b[i]))
    return (100 + percent) * common >= percent * (n + m)


def _shingle_sets(size: int):
    """A function that gives each text's shingle set and its spread, with the number by which its class is known."""

    @F.arrow_udf(T.StructType([T.StructField("id", T.LongType()), T.StructField("found", T.ArrayType(T.LongType())),
                               T.StructField("spread", T.ArrayType(T.LongType()))]))
    def sets(texts: pa.Array) -> pa.Array:
        ids, found = [], []
        for part in text_slices(texts, SLICE_BYTES):
            runs = shingles(hash_words(part), size)
            found += [np.unique(runs.hashes[a:b]) for a, b in zip(runs.splits, runs.splits[1:])]
        ids = np.array([f.sum(dtype=np.uint64) for f in found], dtype=np.uint64).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(ids), pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64())),
             pa.array([_spread(f) for f in found], pa.list_(pa.int64()))], ["id", "found", "spread"])

    return sets


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two sketches could belong to sets with the wanted overlap; wrong about once in 10 million times."""
    apart = _HASHES * (1 - percent / 100)
    limit = apart + 5.7 * (apart / 2 + apart * percent / 100) ** 0.5
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1])) <= int(limit)


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def _candidates(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame | None]:
    """Pairs of classes that meet in a node and look alike, and what is still crowded at the last level."""
    paths = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        F.xxhash64(t, F.get("least", t * LEVELS)).alias("node"), F.slice("least", t * LEVELS + 2, LEVELS - 1).alias("rest")))
    rows = classes.select("id", "sketch", F.explode(paths).alias("path")).select("id", "sketch", "path.*")
    pairs, crowded = [], None
    order = F.xxhash64("id", "node")
    for level in range(LEVELS):
        nodes = rows.groupBy("node").agg(F.count("*").alias("n"), F.min(order).alias("pivot")).where("n > 1")
        shared = rows.join(nodes, "node").checkpoint()
        few, many = shared.where(F.col("n") <= SMALL_NODE), shared.where(F.col("n") > SMALL_NODE)
        one = few.select("node", F.col("id").alias("a"), F.col("sketch").alias("x"))
        two = few.select("node", F.col("id").alias("b"), F.col("sketch").alias("y"))
        pairs.append(one.join(two, "node").where("a > b"))
        pivots = many.where(order == F.col("pivot")).select("node", F.col("id").alias("b"), F.col("sketch").alias("y"))
        pairs.append(many.select("node", F.col("id").alias("a"), F.col("sketch").alias("x")).join(pivots, "node").where("a != b"))
        if many.isEmpty():
            break
        if level == LEVELS - 1:
            crowded = many.select("node", "id")
        rows = many.select("id", "sketch", F.xxhash64("node", F.get("rest", F.lit(0))).alias("node"),
                           F.slice("rest", 2, LEVELS).alias("rest"))
    found = pairs[0]
    for more in pairs[1:]:
        found = found.unionByName(more)
    found = found.where(_alike(F.col("x"), F.col("y"), percent)).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), _distance(F.col("x"), F.col("y")).alias("apart"))
    return found.distinct().checkpoint(), crowded


def _sets_of(ids: DataFrame, classes: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of some classes, each read from one of its texts."""
    keys = classes.join(ids, "id", "left_semi").select("key").distinct()
    return (texts.join(broadcast_if_small(keys, BROADCAST_KEYS), "key", "left_semi")
            .select(_shingle_sets(size)("text").alias("s")).select("s.*")
            .join(ids, "id", "left_semi").dropDuplicates(["id"]).checkpoint())


def _fitting(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingles are spread alike enough for a link."""
    one = sets.select(F.col("id").alias("a"), F.size("found").alias("n"), F.col("spread").alias("x"))
    two = sets.select(F.col("id").alias("b"), F.size("found").alias("m"), F.col("spread").alias("y"))
    return pairs.join(one, "a").join(two, "b").where(
        _may_overlap(F.col("n"), F.col("x"), F.col("m"), F.col("y"), percent)).select(*pairs.columns).checkpoint()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes whose full shingle sets overlap enough."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("found").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("found").alias("y")), "b")
            .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b").checkpoint())


def _linkable(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Crowded classes that can have a link at all, with the share of their shingles that others there have too.

    A set with too many shingles of its own overlaps with none enough. Adds the sets' sizes and spreads.
    """
    sets = sets.join(crowded.select("id").distinct(), "id", "left_semi")
    parts = sets.select("id", F.size("found").alias("size"), F.explode("found").alias("shingle"))
    common = parts.groupBy("shingle").count().where("count > 1").select("shingle")
    shares = parts.join(common, "shingle").groupBy("id", "size").count().select("id", (F.col("count") / F.col("size")).alias("share"))
    linkable = shares.where(F.col("share") * 100 >= percent - 1e-9).join(sets.select("id", F.size("found").alias("size"), "spread"), "id")
    return crowded.join(linkable, "id").checkpoint()


def _central_pairs(crowded: DataFrame) -> DataFrame:
    """Each class of a crowded node with the one there that has the least of its own."""
    central = crowded.groupBy("node").agg(F.max(F.struct("share", "id")).alias("central"))
    return crowded.join(central, "node").where("id != central.id").select(
        F.greatest("id", "central.id").alias("a"), F.least("id", "central.id").alias("b")).distinct()


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends aren't in one group yet."""
    left = groups.select(F.col("id").alias("a"), F.col("component").alias("x"))
    right = groups.select(F.col("id").alias("b"), F.col("component").alias("y"))
    return pairs.join(left, "a", "left").join(right, "b", "left").where(
        F.coalesce("x", "a") != F.coalesce("y", "b")).select("a", "b").distinct()


def _crowded_pairs(crowded: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """In each crowded node, pairs of a class outside the largest group with classes of other groups that can overlap enough."""
    placed = crowded.join(groups, "id", "left").select("node", "id", "size", "spread", F.coalesce("component", "id").alias("group"))
    largest = placed.groupBy("node", "group").count().groupBy("node").agg(F.max_by("group", "count").alias("largest"))
    outside = placed.join(largest, "node").where("`group` != largest").select(
        "node", F.col("id").alias("i"), F.col("size").alias("n"), F.col("spread").alias("x"), F.col("group").alias("g"))
    fits = _may_overlap(F.col("n"), F.col("x"), F.col("size"), F.col("spread"), percent)
    return outside.join(placed, "node").where((F.col("group") != F.col("g")) & fits).select(
        F.greatest("i", "id").alias("a"), F.least("i", "id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of every row.

    Words are runs without white space, A-Z read as a-z; a text's set holds its distinct runs of
    ``size`` words, or all its words as one if it has fewer. Texts are linked when the common
    part of their sets is at least ``percent`` of both together. Returns ``key``,
    ``n_shingles``, ``component_id`` (the smallest key that links lead to, itself included) and
    ``kept`` (whether that is the row's own key), for every row. Null and empty texts, and rows
    with a null key, are linked with nothing and kept. Repeated rows are in one group, and rows
    that share a key but not the text are judged by their own texts.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sets = texts.select("key", _signer(size)("text").alias("s")).select("key", "s.*").checkpoint()
    classes = sets.where("n > 0 AND key IS NOT NULL").groupBy("id").agg(
        F.min("key").alias("key"), F.min("sketch").alias("sketch"), F.min("least").alias("least")).checkpoint()
    pairs, crowded = _candidates(classes, percent)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    if crowded is not None:
        ids = ids.unionByName(crowded.select("id"))
    full_sets = _sets_of(ids.distinct().checkpoint(), classes, texts, size)
    pairs = _fitting(pairs, full_sets, percent)
    links = _confirmed(pairs.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b")), full_sets, percent)
    groups = connected_components(links)
    pairs = pairs.select("a", "b")
    steps = [lambda: _between_groups(pairs, groups)]
    if crowded is not None:
        crowded = _linkable(crowded, full_sets, percent)
        pairs = pairs.unionByName(_central_pairs(crowded))
        steps.append(lambda: _crowded_pairs(crowded, groups, percent))
    for candidates in steps:
        more = _confirmed(candidates(), full_sets, percent)
        if not more.isEmpty():
            groups = joined_components(groups, more)
    placed = classes.select("id", "key").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = placed.groupBy("component").agg(F.min("key").alias("component_id"))
    found = placed.join(first, "component").select("id", "component_id")
    alone = F.col("n").isNull() | (F.col("n") == 0) | F.col("key").isNull()
    component = F.when(alone, F.col("key")).otherwise(F.col("component_id"))
    return sets.select("key", "n", "id").join(found, "id", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                            percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, with all its columns; rows that repeat its key go too.

    Rows with a null key are all kept.
    """
    gone = near_duplicates(docs, key, text, size, percent).where("NOT kept").select(key).distinct()
    left = docs.join(broadcast_if_small(gone, BROADCAST_KEYS), key, "left_anti")
    repeated = docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
    if repeated.isEmpty():
        return left
    return left.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(left.where(F.col(key).isNull()))
