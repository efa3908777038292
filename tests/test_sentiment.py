"""Sentiment scores against the formula, restarts, and the commands. All reviews and lines are made up for the tests."""

import math
from collections import Counter

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from coursepulse.__main__ import main, start_live_job
from coursepulse.ml.sentiment import fit_sentiment, with_sentiment
from coursepulse.streaming import sentiment
from coursepulse.streaming.runner import finish

REVIEWS = [("pos", "good  clear course"), ("pos", "good course"), ("pos", ""), ("neg", "dull course dull"), ("neg", "bad Good "), ("pos", "clear")]
LINES = ["good", "dull", "course", "", "   ", "never seen words", "bad bad clear", "Good", " good", "dull good clear course "]


def tokens(text):
    parts = text.split(" ")
    while len(parts) > 1 and not parts[-1]:
        parts.pop()
    return parts if parts != [""] or text == "" else []


def scored_by_hand(text):
    """The class with the higher score, from sums over the reviews."""
    bucket = HashingTF(numFeatures=262_144).indexOf
    counts = [(int(p == "pos"), Counter(map(bucket, tokens(t)))) for p, t in REVIEWS]
    n, df = len(counts), Counter(b for _, c in counts for b in c)
    weight = lambda b: math.log((n + 1) / (df[b] + 1))
    scores = []
    for label in (0, 1):
        own = [c for k, c in counts if k == label]
        sums = Counter()
        for c in own:
            for b, times in c.items():
                sums[b] += times * weight(b)
        total = sum(sums.values()) + 262_144
        scores.append(math.log((len(own) + 1) / (n + 2)) + sum(
            times * weight(b) * math.log((sums[b] + 1) / total) for b, times in Counter(map(bucket, tokens(text))).items()))
    return int(scores[1] > scores[0])


def reviews(spark):
    return spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(REVIEWS)], "review_id long, polarity string, text string")


def lines(spark, first, texts):
    return spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "line_id long, value string").coalesce(1)


def test_predictions_follow_the_formula(spark):
    found = with_sentiment(lines(spark, 0, LINES), fit_sentiment(reviews(spark)))
    assert {r.value: r.prediction for r in found.collect()} == {t: scored_by_hand(t) for t in LINES}


def test_every_line_is_scored_once_across_restarts(spark, scratch):
    reviews(spark).write.parquet(f"{scratch}/review_texts.parquet")
    main(["fit-sentiment", scratch, f"{scratch}/model"])
    for first in (0, 100, 200):  # each run starts anew from the checkpoint
        lines(spark, first, LINES).write.mode("append").parquet(f"{scratch}/landed")
        stream = spark.readStream.schema("line_id long, value string").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landed")
        finish(sentiment.score_lines(stream, f"{scratch}/model", f"{scratch}/out", f"{scratch}/checkpoint"))
    found = sentiment.scored_lines(spark, f"{scratch}/out").collect()
    assert sorted(map(tuple, found)) == [(first + i, scored_by_hand(t)) for first in (0, 100, 200) for i, t in enumerate(LINES)]


def test_live_jobs_start_from_command_line_options(spark, scratch):
    from argparse import Namespace
    fit_sentiment(reviews(spark)).save(f"{scratch}/model")
    lines(spark, 0, LINES).write.parquet(f"{scratch}/landed")
    given = Namespace(folder=f"{scratch}/landed", model=f"{scratch}/model", out=f"{scratch}/out", checkpoint=f"{scratch}/checkpoint",
                      schema=None, fmt=None, trigger="availableNow")
    finish(start_live_job(spark, "sentiment_scores", given))
    assert sentiment.scored_lines(spark, f"{scratch}/out").select(F.count("*")).first()[0] == len(LINES)
