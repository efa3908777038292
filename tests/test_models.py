"""Model jobs: held-out quality, closed forms and invariants on the stored tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.ml import prepare as PR
from coursepulse.ml.models import rating_model
from coursepulse.operators.records import parse_rating_lines
from coursepulse.operators.sampling import assign_split, train_test_split
from coursepulse.plans import models as P
from coursepulse.session import checkpoint_root, read_table


def acc(df, label="label"):
    return df.select(F.avg((F.col(label) == F.col("prediction")).cast("double"))).first()[0]


def test_split_is_disjoint_covering_and_on_target(spark, sf001):
    flowers = PR.clean_flowers(read_table(spark, sf001, "flower_samples"))
    train, test = train_test_split(flowers, P.FLOWER_KEY, 0.2, 1234)
    n, a, b = flowers.count(), train.count(), test.count()
    assert a + b == n
    assert 0.18 <= b / n <= 0.22
    assert train.join(test, P.FLOWER_KEY, "inner").count() == 0 or b == 0


def test_split_does_not_depend_on_partitioning(spark, sf001):
    reviews = read_table(spark, sf001, "review_texts").select("review_id", "polarity")
    one = assign_split(reviews.coalesce(1), ["review_id"], 0.3, 7, ["polarity"])
    many = assign_split(reviews.repartition(13), ["review_id"], 0.3, 7, ["polarity"])
    a = {r.review_id: r.is_test for r in one.collect()}
    b = {r.review_id: r.is_test for r in many.collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.3) < 0.02


def test_review_split_query_shares(spark, sf001):
    parts = P.review_train_test_split(spark, sf001)
    rows = parts.join(read_table(spark, sf001, "review_texts"), "review_id").groupBy("polarity").agg(
        F.avg((F.col("part") == "test").cast("double")).alias("share")).collect()
    for r in rows:
        assert abs(r.share - 0.3) <= 0.03


def test_flower_classifiers_meet_their_quality(spark, sf001):
    nb = P.flower_naive_bayes(spark, sf001)
    assert acc(nb) >= 0.70
    tree = P.flower_tree_accuracy(spark, sf001).first()
    assert tree.accuracy >= 0.93
    svm = P.flower_linear_svm(spark, sf001)
    assert set(r.label for r in svm.select("label").distinct().collect()) <= {0, 1}
    assert acc(svm) >= 0.95
    assert P.flower_pca_tree_accuracy(spark, sf001).first().accuracy >= 0.90


def test_flower_naive_bayes_follows_the_formula(spark, sf001):
    flowers = PR.clean_flowers(read_table(spark, sf001, "flower_samples"))
    train, test = train_test_split(flowers, P.FLOWER_KEY, 0.2, 1234)
    t = train.toPandas()
    cols = PR.FLOWER_FEATURES
    k, n = 3, len(t)
    log_prior = np.log([(len(t[t.label == c]) + 1.0) / (n + k) for c in range(k)])
    sums = np.array([t[t.label == c][cols].sum().values for c in range(k)])
    theta = np.log((sums + 1.0) / (sums.sum(axis=1, keepdims=True) + len(cols)))
    x = test.orderBy("sample_no", *cols).toPandas()
    expected = np.argmax(log_prior + x[cols].values @ theta.T, axis=1)
    got = P.flower_naive_bayes(spark, sf001)
    ours = got.join(test.select("sample_no", *cols), "sample_no").orderBy("sample_no", *cols).toPandas()
    assert len(ours) == len(x)
    assert (ours.prediction.values == expected).mean() > 0.99


def test_pca_components_are_orthonormal_projections(spark, sf001):
    proj = P.flower_pca_projection(spark, sf001).toPandas()
    flowers = PR.clean_flowers(read_table(spark, sf001, "flower_samples")).toPandas()
    x = flowers[PR.FLOWER_FEATURES].values
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:3]]
    expected = x @ top
    got = proj[["pc1", "pc2", "pc3"]].values
    assert len(got) == len(x)
    ours = np.sort(np.abs(got), axis=0)
    theirs = np.sort(np.abs(expected), axis=0)
    assert np.allclose(ours, theirs, atol=1e-6)


def test_kmeans_clusters_follow_species(spark, sf001):
    out = P.flower_kmeans_clusters(spark, sf001).toPandas()
    assert set(out.cluster) == {0, 1, 2}
    majors = []
    for species, group in out.groupby("species"):
        counts = group.cluster.value_counts()
        assert counts.iloc[0] / len(group) >= 0.85
        majors.append(counts.index[0])
    assert len(set(majors)) == 3


def test_lda_laws(spark, sf001):
    mix = P.flower_lda_topic_mix(spark, sf001).toPandas()
    shares = mix[["topic_0", "topic_1", "topic_2"]].values
    assert (shares >= 0).all() and np.allclose(shares.sum(axis=1), 1.0, atol=1e-6)
    terms = P.flower_lda_top_terms(spark, sf001).toPandas()
    assert len(terms) == 9
    for _, g in terms.groupby("topic"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == [1, 2, 3] and g.term.nunique() == 3
        assert ((g.weight > 0) & (g.weight <= 1)).all() and (np.diff(g.weight.values) <= 1e-12).all()
    fit = P.flower_lda_fit_metrics(spark, sf001).first()
    assert fit.log_likelihood < 0 and math.isfinite(fit.log_likelihood) and fit.log_perplexity > 0


def test_body_tree_quality_and_share(spark, sf001):
    row = P.body_tree_accuracy(spark, sf001).first()
    pairs = P._body_pairs(spark, sf001).count()
    assert row.accuracy >= 0.75
    assert 0.18 <= row.test_rows / pairs <= 0.22
    preds = P.body_decision_tree(spark, sf001)
    assert {r.prediction for r in preds.select("prediction").distinct().collect()} <= {1, 2}


def test_linear_regression_matches_closed_form(spark, sf001):
    train, _ = P._price_split(spark, sf001)
    s = train.agg(F.avg("square").alias("mx"), F.avg("price").alias("my"), F.stddev_pop("square").alias("sx"),
                  F.stddev_pop("price").alias("sy"), F.corr("square", "price").alias("r")).first()
    b = math.copysign(max(abs(s.r) - 0.24 / s.sy, 0) / (1 + 0.06 / s.sy) * s.sy / s.sx, s.r)
    a = s.my - b * s.mx
    got = P.price_linear_regression(spark, sf001).toPandas()
    assert np.allclose(got.prediction, a + b * got.square, rtol=1e-6, atol=1e-6)


def test_isotonic_predictions_never_decrease(spark, sf001):
    got = P.price_isotonic_regression(spark, sf001).toPandas().sort_values("square")
    assert (np.diff(got.prediction.values) >= -1e-9).all()
    train, _ = P._price_split(spark, sf001)
    lo, hi = train.agg(F.min("price"), F.max("price")).first()
    assert got.prediction.between(lo - 1e-9, hi + 1e-9).all()


def test_isotonic_interpolates_and_clamps(spark):
    # Made-up points: fitted steps 1, 2.5 (pooled), 2.5, 5.
    from coursepulse.ml import models as M
    train = PR.assemble(spark.createDataFrame([(1.0, 1.0), (2.0, 4.0), (3.0, 1.0), (4.0, 5.0)],
                                              "square double, price double"), ["square"])
    model = M.isotonic_regression(train, label="price")
    test = PR.assemble(spark.createDataFrame([(0.0,), (1.5,), (2.5,), (9.0,)], "square double"), ["square"])
    got = [r.prediction for r in model.transform(test).orderBy("square").collect()]
    assert got == pytest.approx([1.0, 1.75, 2.5, 5.0])


def test_logistic_bands(spark, sf001):
    preds = P.price_logistic_regression(spark, sf001).toPandas()
    train, _ = P._price_split(spark, sf001)
    bands = train.select(F.floor(F.col("price") / 100).cast("int").alias("b")).toPandas().b
    assert set(preds.prediction) <= set(bands)
    common = (preds.band == bands.value_counts().index[0]).mean()
    assert (preds.band == preds.prediction).mean() >= common - 0.02
    iterations = P.price_logistic_iterations(spark, sf001).first().iterations
    assert 0 <= iterations <= 10


def test_recommendation_laws(spark, sf001):
    recs = P.course_recommendations(spark, sf001).toPandas()
    assert -1 not in set(recs.user_id)
    assert 424242 in set(recs.user_id)
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, 11))
        assert g.course_id.nunique() == 10
        assert (np.diff(g.score.values) <= 1e-6).all()
    preds = P.course_rating_prediction(spark, sf001).toPandas()
    assert np.isfinite(preds.prediction).all()
    row = P.rating_rmse(spark, sf001).first()
    assert row.test_rows == len(preds)


def test_review_features_match_hashing(spark, sf001):
    feats = P.review_tfidf_features(spark, sf001)
    n = read_table(spark, sf001, "review_texts").count()
    df = feats.groupBy("bucket").agg(F.countDistinct("review_id").alias("df"))
    check = feats.join(df, "bucket").select(
        F.max(F.abs(F.col("weight") - F.col("tf") * F.log((F.lit(n) + 1) / (F.col("df") + 1)))).alias("err"),
        F.min("tf").alias("min_tf"),
    ).first()
    assert check.err < 1e-9 and check.min_tf > 0
    per_review = feats.groupBy("review_id").agg(F.sum("tf").alias("tokens"))
    texts = read_table(spark, sf001, "review_texts")
    from coursepulse.functions.text import words
    tokens = texts.select("review_id", F.size(words(F.col("text"))).alias("n"))
    mismatch = tokens.join(per_review, "review_id", "left").where(
        F.coalesce(F.col("tokens"), F.lit(0.0)) != F.col("n")).count()
    assert mismatch == 0


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86_32 of ``data`` as a signed 32-bit integer (the public algorithm)."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & mask
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[n:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_review_features_equal_a_brute_force_count(spark, sf0001):
    from collections import Counter
    from tests.test_functions import jvm_split
    reviews = read_table(spark, sf0001, "review_texts").select("review_id", "text").collect()
    per_review = {r.review_id: Counter(murmur3_32(t.encode("utf-8")) % 262144 for t in jvm_split(r.text, " "))
                  for r in reviews}
    df = Counter(b for counts in per_review.values() for b in counts)
    n = len(reviews)
    expected = {(rid, b): (float(tf), tf * math.log((n + 1) / (df[b] + 1)))
                for rid, counts in per_review.items() for b, tf in counts.items()}
    got = {(r.review_id, r.bucket): (r.tf, r.weight) for r in P.review_tfidf_features(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-9 for k in got)


@pytest.mark.parametrize("seed", [1234, 7, 99])
def test_rating_model_beats_the_mean_rating(spark, sf001, seed):
    checkpoint_root(spark)
    ratings = parse_rating_lines(read_table(spark, sf001, "rating_lines")).where("well_formed").select(
        "line", F.col("user_id").cast("int").alias("user"), F.col("course_id").cast("int").alias("item"), "rating")
    train, test = train_test_split(ratings, ["line"], 0.2, seed)
    predicted = rating_model(train.cache()).predict(test)
    mean = train.agg(F.avg("rating")).first()[0]
    error, plain = predicted.agg(F.avg((F.col("rating") - F.col("prediction")) ** 2), F.avg((F.col("rating") - mean) ** 2)).first()
    assert error < plain
