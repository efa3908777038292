"""Model training jobs over the stored tables: flowers, body measurements, reviews, prices, ratings.

Every job fits on a reproducible split (a seeded hash of each row's key, see
:mod:`coursepulse.operators.sampling`), caches the training rows while fitting, and returns
predictions or figures as DataFrames.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.ml import metrics as MET
from coursepulse.ml import models as M
from coursepulse.ml import prepare as PR
from coursepulse.ml.paths import course_order, frequent_paths
from coursepulse.ml.reuse import fitted
from coursepulse.ml.tuning import tune_rating_model
from coursepulse.operators import records as R
from coursepulse.operators.sampling import assign_split, train_test_split
from coursepulse.plans.text import BODY_LABELS
from coursepulse.session import checkpoint_root, read_table, run_folder, table_path

SPLIT_SEED = 1234
TEST_SHARE = 0.2
REVIEW_TEST_SHARE = 0.3
FLOWER_KEY = ["sample_no", *PR.FLOWER_FEATURES, "species"]


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` cached while a model is fitted on it."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _flowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.assemble(PR.clean_flowers(read_table(spark, tables_dir, "flower_samples")), PR.FLOWER_FEATURES)


def _predictions(model, rows: DataFrame, *keep: str, label: str = "label") -> DataFrame:
    scored = model.transform(rows)
    return scored.select(*keep, F.col(label).cast("int").alias(label),
                         F.col("prediction").cast("int").alias("prediction"))


# Flowers ---------------------------------------------------------------------------------

def flower_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes species predictions for held-out flowers."""
    train, test = train_test_split(_flowers(spark, tables_dir), FLOWER_KEY, TEST_SHARE, SPLIT_SEED)
    with cached(train) as rows:
        model = M.naive_bayes(rows)
    return _predictions(model, test, "sample_no")


def _fit(spark: SparkSession, tables_dir: str, table: str, name: str, fit):
    return fitted(spark, name, [table_path(tables_dir, table)], (SPLIT_SEED, TEST_SHARE), fit)


def flower_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision-tree species predictions for held-out flowers."""
    train, test = train_test_split(_flowers(spark, tables_dir), FLOWER_KEY, TEST_SHARE, SPLIT_SEED)

    def fit():
        with cached(train) as rows:
            return M.decision_tree(rows)

    model = _fit(spark, tables_dir, "flower_samples", "flower_decision_tree", fit)
    return _predictions(model, test, "sample_no")


def flower_tree_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the flower decision tree."""
    return MET.accuracy(flower_decision_tree(spark, tables_dir))


def flower_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM separating setosa (0) from versicolor (1) on held-out flowers."""
    pairs = PR.class_subset(_flowers(spark, tables_dir), (0, 1))
    train, test = train_test_split(pairs, FLOWER_KEY, TEST_SHARE, SPLIT_SEED)
    with cached(train) as rows:
        model = M.linear_svm(rows)
    return _predictions(model, test, "sample_no")


def _pca_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    flowers = _flowers(spark, tables_dir)

    def fit():
        with cached(flowers.select("features")) as rows:
            return M.pca(rows, k=3)

    model = _fit(spark, tables_dir, "flower_samples", "flower_pca", fit)
    arr = vector_to_array(F.col("components"))
    return model.transform(flowers).withColumns({f"pc{i + 1}": arr[i] for i in range(3)})


def flower_pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flowers projected on the three leading principal components of all clean rows."""
    return _pca_projected(spark, tables_dir).select("sample_no", "label", "pc1", "pc2", "pc3")


def flower_pca_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision tree on the principal-component projections; held-out predictions."""
    projected = _pca_projected(spark, tables_dir)
    train, test = train_test_split(projected, FLOWER_KEY, TEST_SHARE, SPLIT_SEED)

    def fit():
        with cached(train) as rows:
            return M.decision_tree(rows, features="components")

    model = _fit(spark, tables_dir, "flower_samples", "flower_pca_tree", fit)
    return _predictions(model, test, "sample_no")


def flower_pca_tree_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the tree on principal components."""
    return MET.accuracy(flower_pca_tree(spark, tables_dir))


def _flower_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = train_test_split(_flowers(spark, tables_dir), FLOWER_KEY, TEST_SHARE, SPLIT_SEED)
    return train


def flower_kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three k-means clusters of the training flowers, with each sample's cluster."""
    train = _flower_train(spark, tables_dir)
    with cached(train.select("features")) as rows:
        model = M.kmeans(rows, k=3, max_iter=20)
    clusters = model.transform(train)
    return clusters.select("sample_no", "species", F.col("prediction").cast("int").alias("cluster"))


def _lda(spark: SparkSession, tables_dir: str):
    train = _flower_train(spark, tables_dir).select("sample_no", "features")

    def fit():
        with cached(train.select("features")) as rows:
            return M.lda(rows, k=3, max_iter=40)

    return _fit(spark, tables_dir, "flower_samples", "flower_lda", fit), train


def flower_lda_topic_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training flower's mix of three topics, its measurements read as term counts."""
    model, train = _lda(spark, tables_dir)
    mix = vector_to_array(F.col("topicDistribution"))
    return model.transform(train).select("sample_no", *[mix[i].alias(f"topic_{i}") for i in range(3)])


def flower_lda_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three heaviest terms of each topic, with their weights."""
    model, _ = _lda(spark, tables_dir)
    topics = model.describeTopics(3)
    return topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip(F.col("termIndices").alias("term"), F.col("termWeights").alias("weight"))),
    ).select("topic", (F.col("pos") + 1).cast("int").alias("rank"),
             F.col("col.term").cast("int").alias("term"), F.col("col.weight").alias("weight"))


def flower_lda_fit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower bound on the log-likelihood of the training flowers and the log-perplexity.

    The perplexity is minus the bound divided by the token count (the sum of all
    measurements), computed from the same bound so the two figures agree exactly.
    """
    model, train = _lda(spark, tables_dir)
    with cached(train.select("features")) as rows:
        log_likelihood = model.logLikelihood(rows)
        total = rows.select(F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, x: a + x)
                            .alias("n")).agg(F.sum("n")).first()[0]
    return spark.createDataFrame(
        [(float(log_likelihood), float(-log_likelihood / total))],
        "log_likelihood double, log_perplexity double",
    )


# Body measurements -------------------------------------------------------------------------

BODY_KEY = ["source", "line_no", "pair_no"]


def _body_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    groups = R.measurement_groups(read_table(spark, tables_dir, "body_lines"))
    pairs = R.label_by_source(groups.where("well_formed"), "source", BODY_LABELS)
    return PR.assemble(pairs, ["height", "weight"])


def body_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision-tree class predictions (1 male, 2 female) for held-out height and weight pairs."""
    train, test = train_test_split(_body_pairs(spark, tables_dir), BODY_KEY, TEST_SHARE, SPLIT_SEED)

    def fit():
        with cached(train) as rows:
            return M.decision_tree(rows, label="category")

    model = _fit(spark, tables_dir, "body_lines", "body_decision_tree", fit)
    return _predictions(model, test, *BODY_KEY, label="category")


def body_tree_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the body-measurement tree."""
    return MET.accuracy(body_decision_tree(spark, tables_dir), label="category")


# Reviews ---------------------------------------------------------------------------------

def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = read_table(spark, tables_dir, "review_texts").select("review_id", "polarity", "text")
    return PR.tf_idf(PR.label_reviews(reviews))


def review_tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed term counts and TF-IDF weights, one row per review and non-empty bucket."""
    features = _reviews(spark, tables_dir)
    entries = PR.sparse_entries(features, ["tf", "tfidf"], ["review_id"])
    return entries.select("review_id", F.col("bucket").cast("int").alias("bucket"),
                          F.col("tf").alias("tf"), F.col("tfidf").alias("weight"))


def review_train_test_split(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Each review in ``train`` or ``test`` (30%, met within each polarity); fixed by ``seed``."""
    reviews = read_table(spark, tables_dir, "review_texts").select("review_id", "polarity")
    tagged = assign_split(reviews, ["review_id"], REVIEW_TEST_SHARE, seed, strata=["polarity"])
    return tagged.select("review_id", F.when(F.col("is_test"), "test").otherwise("train").alias("part"))


def review_sentiment_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes sentiment predictions (1 pos, 0 neg) for held-out reviews, on TF-IDF weights."""
    features = _reviews(spark, tables_dir)
    train, test = train_test_split(features, ["review_id"], REVIEW_TEST_SHARE, SPLIT_SEED,
                                   strata=["polarity"])

    def fit():
        with cached(train) as rows:
            return M.naive_bayes(rows, features="tfidf")

    model = _fit(spark, tables_dir, "review_texts", "review_naive_bayes", fit)
    return _predictions(model, test, "review_id")


def review_sentiment_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the sentiment classifier."""
    return MET.accuracy(review_sentiment_naive_bayes(spark, tables_dir))


# Prices ----------------------------------------------------------------------------------

def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "price_listings").select("listing_id", "square", "price")
    clean = rows.where(F.col("square").isNotNull() & F.col("price").isNotNull())
    return PR.assemble(clean, ["square"])


def _price_split(spark: SparkSession, tables_dir: str):
    return train_test_split(_listings(spark, tables_dir), ["listing_id", "square", "price"], TEST_SHARE, SPLIT_SEED)


def price_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net linear predictions of price from area for held-out listings."""
    train, test = _price_split(spark, tables_dir)
    with cached(train) as rows:
        model = M.linear_regression(rows, label="price")
    return model.transform(test).select("listing_id", "square", "price", "prediction")


def _price_bands(df: DataFrame) -> DataFrame:
    return df.withColumn("band", F.floor(F.col("price") / 100).cast("int"))


def _logistic(spark: SparkSession, tables_dir: str):
    train, test = _price_split(spark, tables_dir)

    def fit():
        with cached(_price_bands(train)) as rows:
            return M.logistic_bands(rows)

    return _fit(spark, tables_dir, "price_listings", "price_logistic", fit), _price_bands(test)


def price_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-band predictions (bands of 100) from area for held-out listings."""
    model, test = _logistic(spark, tables_dir)
    scored = model.transform(test.withColumn("band", F.col("band").cast("string")))
    return scored.select("listing_id", "square", F.col("band").cast("int").alias("band"),
                         F.col("predicted_band").cast("int").alias("prediction"))


def price_logistic_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iterations the price-band logistic regression used."""
    model, _ = _logistic(spark, tables_dir)
    return spark.createDataFrame([(M.logistic_iterations(model),)], "iterations int")


def price_isotonic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-decreasing fit of price on area; predictions for held-out listings."""
    train, test = _price_split(spark, tables_dir)
    points = PR.assemble(M.pooled_points(train, "square", "price"), ["square"])
    with cached(points) as rows:
        model = M.isotonic_regression(rows, label="price", weight="weight")
    return model.transform(test).select("listing_id", "square", "price", "prediction")


# Ratings ---------------------------------------------------------------------------------


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = R.parse_rating_lines(read_table(spark, tables_dir, "rating_lines")).where("well_formed")
    return parsed.select("line", "user_id", "course_id", "rating")


def _als(spark: SparkSession, tables_dir: str):
    checkpoint_root(spark)
    ratings = _ratings(spark, tables_dir)
    train, test = train_test_split(ratings, ["line"], TEST_SHARE, SPLIT_SEED)
    with_ids, users, items = PR.factorisation_ids(ratings)

    def fit():
        with cached(with_ids(train)) as rows:
            return M.rating_model(rows)

    model = _fit(spark, tables_dir, "rating_lines", "course_ratings_als", fit)
    return model, with_ids(test), ratings, users, items


def course_rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings of held-out ratings whose user and course occur in training."""
    model, test, _, _, _ = _als(spark, tables_dir)
    return model.predict(test).select("user_id", "course_id", "rating",
                                        F.col("prediction").cast("float").alias("prediction"))


def rating_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the held-out rating predictions."""
    return MET.rmse(course_rating_prediction(spark, tables_dir))


# The heavy rater, and a user who never rated, are always among the chosen users.
HEAVY_RATER = 424242
UNKNOWN_USER = -1
TOP_RATERS = 10
RECOMMENDATIONS = 10


def chosen_users(ratings: DataFrame) -> DataFrame:
    """The heavy rater, the ten other users with the most ratings (ties by smaller id) and an unknown user."""
    top = (
        ratings.where(F.col("user_id") != HEAVY_RATER)
        .groupBy("user_id").count()
        .orderBy(F.col("count").desc(), F.col("user_id").asc())
        .limit(TOP_RATERS)
        .select("user_id")
    )
    fixed = ratings.sparkSession.createDataFrame([(HEAVY_RATER,), (UNKNOWN_USER,)], "user_id bigint")
    return top.unionByName(fixed)


def course_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten courses for each chosen user known to the model, by predicted rating."""
    model, _, ratings, users, items = _als(spark, tables_dir)
    chosen = chosen_users(ratings)
    if users is None:
        chosen = chosen.where(F.col("user_id").between(PR.INT_MIN, PR.INT_MAX)).withColumn("user", F.col("user_id").cast("int"))
    else:
        chosen = chosen.join(users, "user_id")
    top = model.top_items(chosen.select("user"), RECOMMENDATIONS)
    if users is None:
        top = top.withColumns({"user_id": F.col("user").cast("bigint"), "course_id": F.col("item").cast("bigint")})
    else:
        top = top.join(users, "user").join(items, "item")
    return top.select("user_id", "rank", "course_id", "score")


def rating_model_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of each size and regularisation of the rating model, with the best one marked.

    The chosen settings are fitted again on all ratings and saved under the checkpoint folder, with
    the ids of users and courses where the model has its own.
    """
    run = run_folder(spark, "rating_model_tuning")
    ratings = _ratings(spark, tables_dir)
    with_ids, users, items = PR.factorisation_ids(ratings)
    train, held_out = train_test_split(ratings, ["line"], TEST_SHARE, SPLIT_SEED)
    validation, test = train_test_split(held_out, ["line"], 0.5, SPLIT_SEED + 1)
    with cached(with_ids(train)) as a, cached(with_ids(validation)) as b, cached(with_ids(test)) as c:
        trials, best = tune_rating_model(a, b, c)
    best.save(f"{run}/model")
    if users is not None:
        users.write.parquet(f"{run}/users")
        items.write.parquet(f"{run}/courses")
    return spark.createDataFrame(
        [(t.factors, t.regularisation, t.validation_rmse, t.chosen, t.test_rmse) for t in trials],
        "factors int, regularisation double, validation_rmse double, chosen boolean, test_rmse double")


def frequent_course_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of courses that many users followed, by the times of their ratings, and how often they went on to the last."""
    timed = R.rating_times(R.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))).where("well_formed")
    return frequent_paths(course_order(timed.where("rated_at IS NOT NULL")))
