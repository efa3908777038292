"""A review sentiment model that is fitted once, saved, and loaded by the jobs that score lines."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.text import words
from coursepulse.ml.prepare import HASH_BUCKETS, label_reviews


def fit_sentiment(reviews: DataFrame) -> PipelineModel:
    """Fit hashing, weights and naive Bayes on all ``reviews`` (``polarity``, ``text``) as one model that can be saved."""
    stages = [
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_BUCKETS),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0),
        NaiveBayes(featuresCol="tfidf", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(label_reviews(reviews).where(F.col("label").isNotNull()))


def with_sentiment(lines: DataFrame, model: PipelineModel, text: str = "value") -> DataFrame:
    """Add ``prediction``: 1 for a positive text, 0 for a negative one. Texts without tokens go by the classes' shares."""
    scored = model.transform(lines.withColumn("tokens", words(F.coalesce(F.col(text), F.lit("")))))
    return scored.select(*lines.columns, F.col("prediction").cast("int").alias("prediction"))
