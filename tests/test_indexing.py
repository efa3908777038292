"""Dense ids for values that do not fit in 32 bits."""

from coursepulse.operators.indexing import dense_index


def test_dense_index_numbers_distinct_values_in_order(spark):
    # Made-up ids, some far beyond 32 bits, with repeats and a NULL.
    values = [9_000_000_000_123, 5, 5, -7, 2 ** 40, None, 12, 9_000_000_000_123]
    df = spark.createDataFrame([(v,) for v in values], "id bigint").repartition(3)
    got = {r.id: r.idx for r in dense_index(df, "id", "idx", partitions=4).collect()}
    expected = {v: i for i, v in enumerate(sorted({v for v in values if v is not None}))}
    assert got == expected


def test_recommender_keeps_ids_beyond_32_bits(spark, scratch):
    import random

    from coursepulse.plans import models as P
    # Made-up rating lines: users and courses whose ids do not fit in 32 bits, plus the heavy rater.
    rng = random.Random(5)
    big = 2 ** 40
    users = [424242] + [big + u for u in range(40)]
    courses = [big * 2 + c for c in range(30)]
    lines = [f"{u}\t{c}\t{float(1 + (u + c) % 5)}\t1772985196" for u in users for c in courses if rng.random() < 0.6]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{scratch}/rating_lines.parquet")
    preds = P.course_rating_prediction(spark, scratch).toPandas()
    assert len(preds) > 0 and preds.user_id.isin(users).all() and preds.course_id.isin(courses).all()
    recs = P.course_recommendations(spark, scratch).toPandas()
    assert 424242 in set(recs.user_id) and recs.course_id.isin(courses).all()
    assert recs.groupby("user_id").course_id.nunique().eq(10).all()
