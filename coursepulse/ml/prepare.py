"""Preparing model inputs: clean rows, labels, feature vectors and text features."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.text import words
from coursepulse.operators.indexing import dense_index

# The three flower species in label order: setosa 0, versicolor 1, virginica 2.
SPECIES = ("setosa", "versicolor", "virginica")
FLOWER_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
HASH_BUCKETS = 262_144


def encode_labels(df: DataFrame, col: str, labels: tuple[str, ...], name: str = "label",
                  strict: bool = False) -> DataFrame:
    """Map each value of ``col`` to its position in ``labels``.

    Unknown values give NULL, or stop the job when ``strict``.
    """
    expr = None
    for i, value in enumerate(labels):
        cond = F.col(col) == F.lit(value)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    if strict:
        expr = expr.otherwise(F.raise_error(F.concat(F.lit("unknown label: "), F.col(col).cast("string"))))
    return df.withColumn(name, expr.cast("int"))


def flower_is_usable() -> Column:
    """True for rows with all four measurements and a species spelled exactly as a known one."""
    complete = F.lit(True)
    for c in FLOWER_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return complete & F.col("species").isin(*SPECIES)


def clean_flowers(flowers: DataFrame) -> DataFrame:
    """Usable flower rows with their ``label``; other rows are left out, not repaired."""
    return encode_labels(flowers.where(flower_is_usable()), "species", SPECIES)


def rejected_flowers(flowers: DataFrame) -> DataFrame:
    """Rows set aside: a missing measurement or an unknown species spelling."""
    return flowers.where(~F.coalesce(flower_is_usable(), F.lit(False)))


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one feature vector."""
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def class_subset(df: DataFrame, labels=(0, 1), col: str = "label") -> DataFrame:
    """Only the rows of the given classes."""
    return df.where(F.col(col).isin(*labels))


def numeric_projection(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pick columns by name, convert them to double and rename them (``{new: old}``)."""
    return df.select(*[F.col(old).cast("double").alias(new) for new, old in columns.items()])


def union_labelled(*dfs: DataFrame) -> DataFrame:
    """All rows of per-class tables, duplicates kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def label_reviews(reviews: DataFrame) -> DataFrame:
    """``tokens`` of each review (cut at single spaces, case kept) and ``label`` (pos 1, neg 0)."""
    return reviews.withColumns({
        "tokens": words(F.col("text")),
        "label": F.when(F.col("polarity") == "pos", F.lit(1)).when(F.col("polarity") == "neg", F.lit(0)),
    })


def tf_idf(df: DataFrame, tokens: str = "tokens", fit_on: DataFrame | None = None,
           buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add ``tf`` (raw counts per hashed bucket) and ``tfidf`` (tf times ln((N+1)/(df+1))).

    The bucket of a term is the 32-bit MurmurHash3 (seed 42) of its UTF-8 bytes modulo
    ``buckets``. The weights are fitted on ``fit_on`` (default: ``df`` itself, so held-out
    rows take part, as in the original job; pass the training rows to avoid that).
    """
    hashed = HashingTF(inputCol=tokens, outputCol="tf", numFeatures=buckets).transform(df)
    fit_rows = hashed if fit_on is None else HashingTF(
        inputCol=tokens, outputCol="tf", numFeatures=buckets).transform(fit_on)
    model = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0).fit(fit_rows)
    return model.transform(hashed)


_SPARSE = "struct<size:int,indices:array<int>,values:array<double>>"


def sparse_entries(df: DataFrame, vectors: list[str], keep: list[str]) -> DataFrame:
    """One row per stored entry of sparse vectors that share their indices.

    Vectors are read through their JSON form, so the work stays in the JVM. Returns
    ``keep`` columns, ``bucket`` and one value column per vector.
    """
    schema = "struct<" + ",".join(f"{v}:{_SPARSE}" for v in vectors) + ">"
    parsed = df.select(*keep, F.from_json(F.to_json(F.struct(*vectors)), schema).alias("_v"))
    first = vectors[0]
    zipped = F.arrays_zip(
        F.col(f"_v.{first}.indices").alias("bucket"),
        *[F.col(f"_v.{v}.values").alias(v) for v in vectors],
    )
    return parsed.select(*keep, F.explode(zipped).alias("_e")).select(
        *keep, F.col("_e.bucket").alias("bucket"), *[F.col(f"_e.{v}").alias(v) for v in vectors]
    )


INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def factorisation_ids(ratings: DataFrame, user: str = "user_id", item: str = "course_id"):
    """``(add_ids, users, items)``: how to give rows the 32-bit ``user`` and ``item`` ids
    matrix factorisation needs.

    Ids that fit are used as they are (``users`` and ``items`` are then None). When any id of
    ``ratings`` does not fit, users and items get dense ids (see
    :mod:`coursepulse.operators.indexing`); ``users`` and ``items`` map them back.
    """
    bounds = ratings.agg(F.min(user), F.max(user), F.min(item), F.max(item)).first()
    if all(b is None or INT_MIN <= b <= INT_MAX for b in bounds):
        ids = {"user": F.col(user).cast("int"), "item": F.col(item).cast("int")}
        return (lambda df: df.withColumns(ids)), None, None
    users = dense_index(ratings, user, "user")
    items = dense_index(ratings, item, "item")
    return (lambda df: df.join(users, user).join(items, item)), users, items
