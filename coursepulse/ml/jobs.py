"""End-to-end training jobs over any DataFrame with the right columns.

Each job prepares features, splits the rows reproducibly (a seeded hash of ``key_cols``),
fits on the training rows and returns predictions for the held-out rows, with the figure the
job reports. The queries in :mod:`coursepulse.plans.models` run these steps on the stored
tables.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.text import words
from coursepulse.ml import metrics as MET
from coursepulse.ml import models as M
from coursepulse.ml import prepare as PR
from coursepulse.operators import records as R
from coursepulse.operators.sampling import train_test_split

CLASSIFIERS = {
    "bayes": lambda train, features, label: M.naive_bayes(train, features, label),
    "tree": lambda train, features, label: M.decision_tree(train, features, label),
    "svm": lambda train, features, label: M.linear_svm(train, features, label),
}


def _scored(model, test: DataFrame, label: str) -> DataFrame:
    scored = model.transform(test)
    return scored.withColumn("prediction", F.col("prediction").cast("int")).withColumn(label, F.col(label).cast("int"))


def classify_table(df: DataFrame, features: list[str], label: str, model: str = "tree",
                   key_cols: list[str] | None = None, test_fraction: float = 0.2,
                   seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """Fit a classifier (``bayes``, ``tree`` or ``svm``) on numeric columns.

    Returns (held-out rows with ``prediction``, one-row ``test_rows, accuracy``).
    """
    assembled = PR.assemble(df, features)
    train, test = train_test_split(assembled, key_cols or [*features, label], test_fraction, seed)
    fitted = CLASSIFIERS[model](train.persist(), "features", label)
    train.unpersist()
    predictions = _scored(fitted, test, label)
    return predictions, MET.accuracy(predictions, label)


def classify_reduced(df: DataFrame, features: list[str], label: str, k: int = 3,
                     key_cols: list[str] | None = None, test_fraction: float = 0.2,
                     seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """Project on ``k`` principal components fitted on all rows, then fit a decision tree."""
    assembled = PR.assemble(df, features)
    projected = M.pca(assembled, k=k).transform(assembled)
    train, test = train_test_split(projected, key_cols or [*features, label], test_fraction, seed)
    fitted = M.decision_tree(train.persist(), features="components", label=label)
    train.unpersist()
    predictions = _scored(fitted, test, label)
    return predictions, MET.accuracy(predictions, label)


def classify_pair_files(spark: SparkSession, sources: dict[str, tuple[str, int]],
                        test_fraction: float = 0.2, seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """Decision tree on ``[height, weight]`` pairs read from one text file per class.

    ``sources`` maps a source name to ``(path, label)``. Text files carry no line numbers, so
    a pair is keyed for the split by its source, its line's text and its place in the line.
    """
    frames = []
    for name, (path, label) in sources.items():
        lines = spark.read.text(path).select(F.lit(name).alias("source"), F.col("value").alias("line"))
        groups = R.measurement_groups(lines).where("well_formed")
        frames.append(groups.withColumn("category", F.lit(label)))
    pairs = PR.union_labelled(*frames).select("source", "line", "pair_no", "height", "weight", "category")
    return classify_table(pairs, ["height", "weight"], "category", "tree",
                          ["source", "line", "pair_no"], test_fraction, seed)


def classify_text(texts: DataFrame, text: str = "text", label: str = "label",
                  key_cols: list[str] | None = None, test_fraction: float = 0.3,
                  seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes on TF-IDF weights of space-separated words (IDF fitted on all rows)."""
    tokens = texts.withColumn("tokens", words(F.col(text)))
    features = PR.tf_idf(tokens)
    train, test = train_test_split(features, key_cols or [text, label], test_fraction, seed, strata=[label])
    fitted = M.naive_bayes(train.persist(), features="tfidf", label=label)
    train.unpersist()
    predictions = _scored(fitted, test, label)
    return predictions, MET.accuracy(predictions, label)


def predict_price(df: DataFrame, x: str = "square", y: str = "price", model: str = "linear",
                  key_cols: list[str] | None = None, test_fraction: float = 0.2,
                  seed: int = 1234) -> DataFrame:
    """Held-out predictions of ``y`` from ``x`` with a ``linear``, ``isotonic`` or ``logistic`` (band) model."""
    clean = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    train, test = train_test_split(PR.assemble(clean, [x]), key_cols or [x, y], test_fraction, seed)
    if model == "linear":
        return M.linear_regression(train, label=y).transform(test)
    if model == "isotonic":
        points = PR.assemble(M.pooled_points(train, x, y), [x])
        return M.isotonic_regression(points, label=y, weight="weight").transform(test)
    if model == "logistic":
        band = lambda d: d.withColumn("band", F.floor(F.col(y) / 100).cast("string"))
        fitted = M.logistic_bands(band(train))
        return fitted.transform(band(test)).withColumn("prediction", F.col("predicted_band").cast("int"))
    raise ValueError(f"unknown model: {model}")


def cluster_table(df: DataFrame, features: list[str], model: str = "kmeans", k: int = 3,
                  key_cols: list[str] | None = None, seed: int = 1234):
    """Fit ``kmeans`` or ``lda`` on the ~80% training split and describe its rows.

    k-means returns the training rows with ``cluster``; LDA returns (rows with their topic
    shares, top three terms per topic, one-row ``log_likelihood, log_perplexity``).
    """
    train, _ = train_test_split(PR.assemble(df, features), key_cols or features, 0.2, seed)
    train = train.persist()
    if model == "kmeans":
        fitted = M.kmeans(train, k=k)
        return fitted.transform(train).withColumn("cluster", F.col("prediction").cast("int")).drop("prediction")
    if model == "lda":
        fitted = M.lda(train, k=k)
        mix = vector_to_array(F.col("topicDistribution"))
        rows = fitted.transform(train).select("*", *[mix[i].alias(f"topic_{i}") for i in range(k)])
        terms = fitted.describeTopics(3)
        bound = fitted.logLikelihood(train)
        tokens = train.select(F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, v: a + v)
                              .alias("n")).agg(F.sum("n")).first()[0]
        fit = df.sparkSession.createDataFrame([(float(bound), float(-bound / tokens))],
                                              "log_likelihood double, log_perplexity double")
        return rows, terms, fit
    raise ValueError(f"unknown model: {model}")


def recommend(ratings: DataFrame, users: DataFrame, n: int = 10, test_fraction: float = 0.2,
              seed: int = 1234, key_cols: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Factorise ``user_id, course_id, rating``; return (held-out predictions, top ``n`` per user, RMSE).

    ``users`` holds the ``user_id`` values to recommend for; unknown users get no rows.
    """
    with_ids, user_map, item_map = PR.factorisation_ids(ratings)
    train, test = train_test_split(ratings, key_cols or ["user_id", "course_id", "rating"], test_fraction, seed)
    rows = with_ids(train).persist()
    fitted = M.rating_model(rows)
    rows.unpersist()
    predictions = fitted.predict(with_ids(test))
    chosen = users.select("user_id").withColumn("user", F.col("user_id").cast("int")) if user_map is None \
        else users.select("user_id").join(user_map, "user_id")
    top = fitted.top_items(chosen.select("user"), n)
    if user_map is None:
        top = top.withColumns({"user_id": F.col("user").cast("bigint"), "course_id": F.col("item").cast("bigint")})
    else:
        top = top.join(user_map, "user").join(item_map, "item")
    return predictions, top.select("user_id", "rank", "course_id", "score"), MET.rmse(predictions)
