"""Generic training jobs on small generated tables with a known answer."""

import random

from pyspark.sql import functions as F

from coursepulse.ml import jobs


def _separable(spark, n=600):
    # Made-up measurements: three well separated classes of four features; class c is large
    # in feature c, so both its scale and its proportions differ.
    rng = random.Random(3)
    rows = [(i, *((8.0 if j == c else 1.0) + rng.random() for j in range(4)), c) for i in range(n) for c in [i % 3]]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, d double, label int")


def test_classify_table_and_reduced(spark):
    df = _separable(spark)
    for model in ("bayes", "tree"):
        preds, acc = jobs.classify_table(df, ["a", "b", "c", "d"], "label", model, ["id"])
        assert acc.first().accuracy > 0.95
    preds, acc = jobs.classify_reduced(df, ["a", "b", "c", "d"], "label", 3, ["id"])
    assert acc.first().accuracy > 0.95
    two = df.where("label < 2")
    _, acc = jobs.classify_table(two, ["a", "b", "c", "d"], "label", "svm", ["id"])
    assert acc.first().accuracy > 0.95


def test_cluster_and_price_jobs(spark):
    df = _separable(spark)
    clusters = jobs.cluster_table(df, ["a", "b", "c", "d"], "kmeans", 3, ["id"]).toPandas()
    assert clusters.groupby("label").cluster.agg(lambda s: s.value_counts().iloc[0] / len(s)).min() > 0.95
    rows, terms, fit = jobs.cluster_table(df, ["a", "b", "c", "d"], "lda", 3, ["id"])
    assert terms.count() == 3 and fit.first().log_perplexity > 0
    prices = spark.range(400).select(F.col("id").alias("listing_id"), (F.col("id") % 97 + 20).cast("double").alias("square"))
    prices = prices.withColumn("price", F.col("square") * 3 + 5)
    preds = jobs.predict_price(prices, key_cols=["listing_id"], model="isotonic").toPandas()
    assert (abs(preds.prediction - preds.price) < 1e-6).all()


def test_classify_pair_files(spark, scratch):
    # Made-up pair files: tall and heavy in one, short and light in the other.
    for name, base in (("tall", 185), ("short", 155)):
        with open(f"{scratch}/{name}.txt", "w") as f:
            for i in range(120):
                f.write(f"  [{base + i % 7}.5, {base - 100 + i % 5}.0], [{base + i % 3}, {base - 98}],\n")
    preds, acc = jobs.classify_pair_files(spark, {"tall": (f"{scratch}/tall.txt", 1),
                                                  "short": (f"{scratch}/short.txt", 2)})
    assert acc.first().accuracy == 1.0


def test_recommend_job_on_a_generated_table(spark):
    # Made-up ratings with a simple structure: course c suits user u when (u + c) is even.
    rows = [(u, c, 5.0 if (u + c) % 2 == 0 else 1.0) for u in range(30) for c in range(20) if (u * c) % 3 != 1]
    ratings = spark.createDataFrame(rows, "user_id bigint, course_id bigint, rating float")
    users = spark.createDataFrame([(0,), (1,), (-1,)], "user_id bigint")
    preds, top, err = jobs.recommend(ratings, users, n=5)
    got = top.toPandas()
    assert set(got.user_id) == {0, 1} and got.groupby("user_id").course_id.nunique().eq(5).all()
    assert err.first().rmse < 1.5
