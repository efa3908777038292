"""Corpus queries: each takes ``(spark, tables_dir)`` and applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import (
    decontaminate, language_model, lexical_search, mixing, near_dedup, packing, personal_data, quality_model,
    quality_rules, repeated_text, token_counts, toxicity, whitening,
)
from coursepulse.session import read_table


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.with_token_counts(docs, path).drop("text")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs)
    spans = F.col("personal_data")
    counts = [personal_data.count_kind(spans, k).alias(f"n_{k}") for k in personal_data.FORM_KINDS]
    by_form = F.filter(spans, lambda s: s["kind"].isin(*personal_data.FORM_KINDS))
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(by_form), 256).alias("base_sha256"),
                        personal_data.span_list(spans).alias("spans"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over every document and whether fixed limits and the certified rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    judged = quality_rules.judge(docs, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and whether it is contaminated."""
    found = decontaminate.contamination(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    planned, filled = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixing.words_taken(planned, filled).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def quality_grades(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 for poor texts, 1 for good but toxic ones, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(
        F.col("toxic") == 1, 1).otherwise(2)).alias("grade"))


def document_quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document, its chances of being good at all and good in full, and the verdict."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model.train(docs, quality_grades(read_table(spark, tables_dir, "labels")))
    graded = quality_model.with_grades(docs.select("doc_id", "text"), model)
    return graded.select("doc_id", "expected_grade", F.col("tails")[0].alias("p_good"), F.col("tails")[1].alias("p_best"),
                         (F.col("tails")[0] >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.with_toxicity(docs, toxicity.train(docs.where(~held_out), labels))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable every document's words are from their neighbours, by a network trained on all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = language_model.word_counts(docs)
    frequent = language_model.most_frequent(counts)
    parameters = language_model.train(docs, frequent)
    return language_model.with_likelihood(docs, frequent, parameters, counts=counts).drop("text")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by sets of four-word shingles that overlap by 80%."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), size=4, percent=80)


def document_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that earlier documents hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_text.without_repeated_text(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def item_best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return lexical_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


#: Steps of the grid that embeddings are put on, and the number that 0 has there.
GRID, ORIGIN = 64, 1_000_000


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding on a grid of whole numbers, fitted over distinct vectors.

    ``deviation`` is null where it doesn't fit into 64 bits.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding").where(whitening.usable("embedding"))
    far = float(1 << 40)

    def placed(entry: Column) -> Column:
        return F.floor(F.greatest(F.least(GRID * entry.cast("double"), F.lit(far)), F.lit(-far))) + ORIGIN

    rows, model, off = whitening.whiten(vectors.select("vec_id", F.transform("embedding", placed).alias("x")), "x", components=16)
    n, sums = model.spread.weight, F.lit(model.spread.sums) if model.spread.sums else F.array().cast("array<long>")
    away = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(n), x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit(model.explained.tolist()) if len(model.variances) else F.array().cast("array<double>")
    parts = rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("place")).alias("explained"), F.lit(off).alias("identity_error"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
