"""Turn raw documents into a training mix: grade, drop near copies, decontaminate, mask, mix.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage before
it kept. ``run`` applies them to the ``documents`` table; between stages the documents are
written as Parquet to the shared checkpoint folder and read again, so a lost executor never
costs more than the current stage. All stages but the last return the columns of their input.

Rows with null or empty text pass all filters and are never drawn into the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import decontaminate, mixing, near_dedup, personal_data, quality_model
from coursepulse.llm.queries import quality_grades
from coursepulse.session import broadcast_if_small, read_table, run_folder


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, the id and a hash of the text, so that rows with no id or a shared one are judged by themselves.

    It is null for null and empty texts, which no filter removes.
    """
    return docs.withColumn("_row", F.when(F.length("text") > 0, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely poor than good by the ordinal quality model; texts without words have no grade."""
    model = quality_model.train(docs, quality_grades(read_table(spark, tables_dir, "labels")))
    graded = quality_model.with_grades(docs.withColumn("_text", F.col("text")), model, "_text")
    without_text = F.coalesce(F.length("text") == 0, F.lit(True))
    return graded.where((F.col("tails")[0] >= 0.5) | without_text).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_dedup.without_near_duplicates(_with_row_key(docs), "_row").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    keyed = _with_row_key(docs)
    found = decontaminate.contamination(keyed, read_table(spark, tables_dir, "benchmark"), "_row")
    gone = found.where(decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words"))).select(
        F.col("_row").alias("_gone")).checkpoint()
    return keyed.join(broadcast_if_small(gone), F.col("_row") == F.col("_gone"), "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of data in the place of personal data, and bring the text lengths up to date."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: runs of words of all sources by weight, in shards and slots."""
    keyed = _with_row_key(docs)
    _, filled = mixing.mix(keyed, "_row", block_words=1024)
    if not keyed.where("_row IS NOT NULL").groupBy("_row").count().where("count > 1").isEmpty():
        keyed = keyed.dropDuplicates(["_row"])  # repeated rows are laid out each, and share one text
    return mixing.mixed_texts(keyed, filled, "_row").select("shard", "slot", "at", "_row.doc_id", "text")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the mix."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
