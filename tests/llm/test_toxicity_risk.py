"""The loss over unlabelled texts, added up on Spark, equals a plain calculation over each text. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from coursepulse.llm import toxicity
from coursepulse.llm.text_features import BITS, copy_mark, feature_numbers, hashed_features

WORDS = [c * 2 for c in "abcde"] + [f"w{i}" for i in range(3_000)]


def test_loss_of_all_texts_equals_a_plain_sum(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(WORDS[:rng.choice([5, 3_000])]) for _ in range(rng.randrange(12))) for _ in range(280)]
    texts += texts[:20] + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    wanted = np.zeros(1 << BITS, dtype=bool)
    wanted[hashed_features(pa.array(["aa bb cc dd ee"]))[0]] = True
    columns = np.flatnonzero(wanted)
    weights, offset = np.linspace(-1, 2, len(columns)), -0.7
    found = {copy_mark(np.array(r.f), toxicity.MARK_HASHES): set(r.f)
             for r in docs.select(feature_numbers(F.coalesce("text", F.lit(""))).alias("f")).collect()}
    assert 100 < len(found) < 281  # copies count once, as do texts without features
    expected = np.zeros(2 + len(columns))
    for features in found.values():
        has = np.array([c in features for c in columns])
        f = weights @ has + offset
        slope = 1 / (1 + np.exp(-f))
        expected += np.concatenate([[np.log1p(np.exp(f)), slope], slope * has])
    sets = toxicity.feature_sets(docs, "text", wanted).groupBy("found").agg(F.count("*").alias("times"))
    assert np.allclose(toxicity.unlabelled_sums(sets, columns, weights, offset), expected)
    assert not toxicity.unlabelled_sums(sets.limit(0), columns, weights, offset).any()


def test_every_unlabelled_text_counts_towards_the_fit(spark):
    """A word of toxic texts that also fills the unlabelled ones says nothing, however many texts there are."""
    toxic = [f"vile rude word{i} item{i * 7}" for i in range(60)]
    clean = [f"rude plain note{i} line{i * 3}" for i in range(12_000)]
    docs = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string").repartition(4)
    labels = spark.range(1_000).select(F.col("id").alias("doc_id"), (F.col("id") < 60).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels)
    asked = spark.createDataFrame([(0, "vile thing"), (1, "rude thing"), (2, None)], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(asked, model).collect()}
    assert scores[0] > 0.3 > scores[1] == scores[2]
