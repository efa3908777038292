"""Mix sources to target weights out of fixed-length blocks of words.

The words of a source are laid end to end, in an order that depends only on the documents' keys,
and cut into blocks of equal length. The mix is a row of slots dealt over output shards: for
every slot of a shard a source is drawn by its share of the target, so a shard's counts are a
multinomial draw. Over all shards the draws of a source miss its target a little; surplus slots
are left out and missing ones are added to shards picked at random, so the totals are met. A
source's slots are numbered, and a pseudorandom permutation of its block numbers, a new one for
each pass over the source, says which block fills which slot. Blocks and slots are joined by
source and number; no task holds a whole source.

All random numbers are hashes of keys and numbers: the same input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.native import words
from coursepulse.session import checkpoint_root

#: Words of a block (at most), slots of an output shard, and passes over a source at most.
BLOCK_WORDS, SHARD_SLOTS, MAX_PASSES = 128, 4096, 3
#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
#: Documents whose places in their source are summed up in one task, on average.
BUCKET_DOCS = 50_000

#: Rounds of the permutation, and how often a number that falls outside the blocks is sent on at most.
_ROUNDS, _WALK = 3, 40


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """The target of every source: all words shared by weight, but no source more than ``max_passes`` times.

    Sources are ordered by code point, null last, and take the weights in turn. What a source
    can't take is shared by weight among the others. With sources ordered by their limit per
    weight, the level up to which all are filled follows from running sums, without iterating.
    ``sizes`` has ``source`` and ``size``; the result has one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * float(max_passes)
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    leveled = weighted.withColumn("level", level).withColumn("full", limit <= F.col("level") * F.col("weight"))
    final = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    return leveled.withColumn("target", F.when(F.col("full"), limit).otherwise(final * F.col("weight"))) \
        .select("source", "source_size", "target")


def _unit(*parts: Column) -> Column:
    """A pseudorandom number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def shuffled(number: Column, blocks: Column, *seed: Column) -> Column:
    """The number that takes the place of ``number`` in a pseudorandom order of all numbers from 0 to below ``blocks``.

    A Feistel network permutes the cells of the smallest near-square that holds all of them: each round turns a
    number's row by a hash of its column, then its column by a hash of its row. The few numbers that fall
    outside the blocks are sent on until they are inside; at most one in three does, so more than ``_WALK`` steps
    never happen in practice.
    """
    rows = F.ceil(F.sqrt(blocks.cast("double"))).cast("long")
    columns = F.ceil(blocks / rows).cast("long")

    def turn(x: Column, turn_number: Column) -> Column:
        column = x % columns
        row = (((x - column) / columns).cast("long") + F.pmod(F.xxhash64(*seed, turn_number, column), rows)) % rows
        return row * columns + (column + F.pmod(F.xxhash64(*seed, turn_number, row), columns)) % columns

    def sent_on(x: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), x, turn)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_WALK)), sent_on(number.cast("long")),
                       lambda x, _: F.when(x < blocks, x).otherwise(sent_on(x)))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
        max_passes: int = MAX_PASSES, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents.

    Returns two tables. The first has ``key``, ``source``, ``size`` (words), ``source_size`` and
    ``target`` for every row of ``docs``. The second lists what fills the mix: ``shard``,
    ``slot``, ``key``, ``first`` (a word's place in the document, from 0) and ``taken`` (words).
    Null and empty texts have no words and are never taken; a null source is a source of its
    own. Rows that share a key are laid out separately and their words counted together.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        F.size(words(F.col(text))).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, max_passes)
    blocks = F.ceil(F.col("source_size") / block_words)
    length = F.ceil(F.try_divide(F.col("source_size"), F.col("blocks"))).cast("long")
    plan = (targets.withColumn("id", F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0null"))))
            .withColumn("blocks", blocks).withColumn("length", length)
            .withColumn("words", F.round("target").cast("long"))
            .withColumn("slots", F.coalesce(F.ceil(F.try_divide("words", "length")), F.lit(0))).checkpoint())
    planned = sizes.join(F.broadcast(plan.select("source", "source_size", "target", "id", "length"))
                         if plan.count() <= 10_000 else plan, sizes["source"].eqNullSafe(plan["source"])) \
        .select("key", sizes["source"], "size", "source_size", "target", "id", "length")
    return planned, _filled(_slots(plan, seed), _pieces(planned, sizes.count() // BUCKET_DOCS + 1))


def _pieces(planned: DataFrame, buckets: int) -> DataFrame:
    """The parts of documents in each block: source id, block, place in the block, document, first word and words."""
    bucket = F.pmod(F.xxhash64("key", F.lit("bucket")), F.lit(buckets))
    placed = planned.where("size > 0").select("id", "key", "size", "length", bucket.alias("bucket"))
    sums = placed.groupBy("id", "bucket").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("id", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("id", "bucket").orderBy(F.xxhash64("key"), "key", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    laid = placed.join(offsets, ["id", "bucket"]).withColumn("start", start)
    block = F.explode(F.sequence(F.floor(F.col("start") / F.col("length")),
                                 F.floor((F.col("start") + F.col("size") - 1) / F.col("length"))))
    first = F.greatest(F.col("start"), F.col("block") * F.col("length"))
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("length"))
    return laid.withColumn("block", block).select(
        "id", "block", (first - F.col("block") * F.col("length")).alias("at"), "key",
        (first - F.col("start")).alias("first"), (last - first).alias("n"))


def _slots(plan: DataFrame, seed: int) -> DataFrame:
    """Every slot of the mix: shard, number, source id, block, and the words it has room for."""
    spark = plan.sparkSession
    total = plan.agg(F.sum("slots")).first()[0] or 0
    by_id = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    shares = plan.where("slots > 0").select("id", (F.sum("slots").over(by_id) / float(max(total, 1))).alias("upto"))
    ladder = shares.agg(F.sort_array(F.collect_list(F.struct("upto", "id"))).alias("ladder"))  # one entry a source
    draw = _unit(F.lit(seed), F.col("n"))
    drawn = (spark.range(total).withColumnRenamed("id", "n").crossJoin(F.broadcast(ladder))
             .select(F.floor(F.col("n") / SHARD_SLOTS).alias("shard"), F.element_at(F.filter(
                 "ladder", lambda s: (s["upto"] > draw) | (s["upto"] >= 1.0)), 1)["id"].alias("id"))
             .groupBy("id", "shard").agg(F.count("*").alias("n")))
    in_order = Window.partitionBy("id").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = drawn.withColumn("from", F.coalesce(F.sum("n").over(in_order), F.lit(0))).join(
        F.broadcast(plan) if plan.count() <= 10_000 else plan, "id")
    kept = dealt.where("`from` < slots").select("id", "shard", F.explode(F.sequence(
        "from", F.least(F.col("from") + F.col("n"), F.col("slots")) - 1)).alias("i"))
    got = drawn.groupBy("id").agg(F.sum("n").alias("n"))
    short = plan.join(got, "id", "left").withColumn("n", F.coalesce("n", F.lit(0))).where("n < slots")
    shards = (total + SHARD_SLOTS - 1) // SHARD_SLOTS
    added = short.select("id", F.explode(F.sequence("n", F.col("slots") - 1)).alias("i")).select(
        "id", F.pmod(F.xxhash64("id", "i"), F.lit(max(shards, 1))).alias("shard"), "i")
    tries = F.floor(F.col("i") / F.col("blocks"))
    block = shuffled(F.col("i") % F.col("blocks"), F.col("blocks"), F.col("id"), tries)
    room = F.least(F.col("length"), F.col("words") - F.col("i") * F.col("length"))
    return (kept.unionByName(added).join(F.broadcast(plan) if plan.count() <= 10_000 else plan, "id")
            .select("shard", "i", "id", block.alias("block"), room.alias("room")))


def _filled(slots: DataFrame, pieces: DataFrame) -> DataFrame:
    taken = F.least(F.col("n"), F.col("room") - F.col("at"))
    return slots.join(pieces, ["id", "block"]).where("at < room").select(
        "shard", F.xxhash64("id", "i").alias("slot"), "at", "key", "first", taken.alias("taken"))


def words_taken(planned: DataFrame, filled: DataFrame) -> DataFrame:
    """``planned`` with ``taken``, the words that the mix takes of each key, repeats counted."""
    sums = filled.groupBy("key").agg(F.sum("taken").alias("taken")).withColumnRenamed("key", "_key")
    return planned.join(sums, F.col("key").eqNullSafe(F.col("_key")), "left").select(
        "key", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mixed_texts(docs: DataFrame, filled: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix as text: ``shard``, ``slot``, ``at`` (place in the slot), ``key`` and the words taken, joined by spaces."""
    parts = filled.groupBy("key").agg(F.collect_list(F.struct("shard", "slot", "at", "first", "taken")).alias("parts"))
    found = docs.select(F.col(key).alias("_key"), words(F.col(text)).alias("_words"))
    return (found.join(parts, F.col("_key").eqNullSafe(F.col("key")))
            .select("key", "_words", F.explode("parts").alias("p"))
            .select("p.shard", "p.slot", "p.at", F.col("key").alias(key), F.array_join(
                F.slice("_words", F.col("p.first").cast("int") + 1, F.col("p.taken").cast("int")), " ").alias(text)))
