"""Find benchmark passages in a corpus by winnowed fingerprints.

The words of a text are hashed in runs of four, and from every window of five runs the smallest
hash is kept. Documents are cut into windows end to end; in the benchmark, which is small, they
slide by one. So any shared passage of 13 words leaves the same fingerprint in both texts,
wherever it stands. Corpus and benchmark fingerprints are joined; only documents that share one
are read again, and there the hits are extended to whole passages and compared word by word. An item shorter than a passage is looked for as a whole, with windows of its length.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are read as
a-z. Built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.native import let
from coursepulse.session import broadcast_if_small, checkpoint_root

#: Words of a passage, and of a hashed run.
PASSAGE, RUN = 13, 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Lower-case words of a text without punctuation; none for a null text."""
    whole = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(whole) == F.length(whole), F.lower(whole)).otherwise(
        F.translate(whole, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def _run_hashes(found: Column, run: int) -> Column:
    """A hash of every run of ``run`` words, a power of two: runs are hashed in pairs of half their length."""
    hashed, size = F.transform(found, lambda w: F.xxhash64(w)), 1
    while size < run:
        hashed = let(hashed, _paired(size))
        size *= 2
    return hashed


def _paired(size: int):
    def paired(h: Column) -> Column:
        rest = F.slice(h, size + 1, F.greatest(F.size(h) - size, F.lit(0)))
        return F.filter(F.zip_with(h, rest, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))), lambda x: x.isNotNull())

    return paired


def fingerprints(found: Column, length: int, step: int | None = None) -> Column:
    """The smallest hash of every window of a word array, without repeats.

    ``step`` is the distance between windows. A passage of ``length`` words holds a whole window
    of any text that is cut into windows end to end (the default), so the same hash is among
    those of a text whose windows slide by one.
    """
    run = max(r for r in (1, 2, RUN) if r <= length)
    window = (length - run + 2) // 2
    return let(_run_hashes(found, run), lambda h: F.array_distinct(F.when(F.size(h) >= window, F.transform(
        F.sequence(F.lit(1), F.size(h) - window + 1, F.lit(step or window)),
        lambda i: F.array_min(F.slice(h, i, window))))))


def passages(found: Column, length: int) -> Column:
    """Every run of ``length`` words as text, with its place."""
    return let(found, lambda w: F.when(F.size(w) >= length, F.transform(
        F.sequence(F.lit(1), F.size(w) - length + 1), lambda i: F.struct(
            i.cast("long").alias("at"), F.array_join(F.slice(w, i, length), " ").alias("passage")))))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
                  text: str = "text") -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items.

    A passage is 13 words of an item, or a shorter item as a whole; every word inside one counts
    once. Returns ``key``, ``n_words``, ``n_hit`` and ``items``, the sorted ids (as strings) of
    the items found. Null and empty texts have no words and items without words are never found.
    Rows that share a key are one document: repeated rows count once, and for different texts
    the larger number of words and all their hits are reported.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    tests = items.select(F.col(item_key).cast("string").alias("item"), plain_words(F.col(text)).alias("w")) \
        .where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(PASSAGE))).checkpoint()
    lengths = sorted(r["length"] for r in tests.select("length").distinct().collect()) or [PASSAGE]  # at most 13

    def by_length(words: Column, of, length: Column | None = None) -> Column:
        parts = [F.coalesce(of(words, n) if length is None else F.when(length == n, of(words, n)), F.array())
                 for n in lengths]
        return F.concat(*parts)

    marks = tests.select(F.explode(by_length(F.col("w"), lambda w, n: fingerprints(w, n, 1), F.col("length"))).alias("mark")).distinct()
    words = docs.select(F.col(key).alias("key"), plain_words(F.col(text)).alias("w"))
    marked = words.select("key", F.size("w").cast("long").alias("n_words"),
                          F.explode_outer(by_length(F.col("w"), fingerprints)).alias("mark"))
    seen = (marked.join(broadcast_if_small(marks.withColumn("shared", F.lit(True))), "mark", "left")
            .groupBy("key").agg(F.max("n_words").alias("n_words"), F.max("shared").alias("shared")).checkpoint())

    def with_length(words: Column, n: int) -> Column:
        return F.transform(passages(words, n), lambda p: F.struct(F.lit(n).alias("length"), p["at"], p["passage"]))

    wanted = (tests.select("item", F.explode(by_length(F.col("w"), with_length, F.col("length"))).alias("p"))
              .groupBy("p.length", "p.passage").agg(F.collect_set("item").alias("found_items")))
    suspects = seen.where("shared").select(F.col("key").alias("suspect"))
    hits = (docs.select(F.col(key).alias("key"), text)
            .join(suspects, F.col("key").eqNullSafe(F.col("suspect")), "left_semi")
            .select("key", F.explode(by_length(plain_words(F.col(text)), with_length)).alias("p")).select("key", "p.*")
            .join(broadcast_if_small(wanted), ["length", "passage"])
            .groupBy("key").agg(F.sort_array(F.collect_set(F.struct("at", "length"))).alias("spans"),
                                F.array_distinct(F.flatten(F.collect_set("found_items"))).alias("items")))
    zero = F.lit(0).cast("long")
    covered = F.aggregate("spans", F.struct(zero.alias("end"), zero.alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], s["at"] + s["length"]).alias("end"),
        (a["n"] + F.greatest(zero, s["at"] + s["length"] - F.greatest(a["end"], s["at"]))).alias("n")), lambda a: a["n"])
    none = F.array().cast("array<string>")
    return (seen.join(hits.withColumnRenamed("key", "hit_key"), F.col("key").eqNullSafe(F.col("hit_key")), "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce(covered, zero).alias("n_hit"),
                    F.coalesce(F.sort_array("items"), none).alias("items")))


def is_contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` belongs to a benchmark passage."""
    return (n_hit > 0) & (share * n_hit >= n_words)
