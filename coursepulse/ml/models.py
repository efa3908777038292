"""Estimators with the settings of the platform's training jobs.

Each function fits on the rows it is given (cache them first when they are reused) and
returns the fitted model; ``predict`` scores any rows with it. Seeds are explicit so that a
rerun on the same split gives the same model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans, LDA
from pyspark.ml.feature import PCA, IndexToString, StringIndexer
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 42


def naive_bayes(train: DataFrame, features: str = "features", label: str = "label",
                smoothing: float = 1.0) -> Model:
    """Multinomial naive Bayes with additive smoothing; features must be non-negative."""
    return NaiveBayes(featuresCol=features, labelCol=label, smoothing=smoothing,
                      modelType="multinomial").fit(train)


def decision_tree(train: DataFrame, features: str = "features", label: str = "label",
                  max_depth: int = 5, max_bins: int = 32, seed: int = SEED) -> Model:
    """Classification tree with gini impurity."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(train)


def linear_svm(train: DataFrame, features: str = "features", label: str = "label",
               max_iter: int = 20, reg: float = 0.1) -> Model:
    """Binary linear support vector classifier (hinge loss); labels must be 0 or 1."""
    return LinearSVC(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg).fit(train)


def pca(rows: DataFrame, k: int = 3, features: str = "features", out: str = "components") -> Model:
    """Principal components of the feature covariance; projections are not mean-centred."""
    return PCA(k=k, inputCol=features, outputCol=out).fit(rows)


def logistic_bands(train: DataFrame, features: str = "features", band: str = "band",
                   max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8) -> Model:
    """Multinomial logistic regression over the distinct bands of ``train``.

    Bands are indexed densely first (a band value is not a class index) and predictions are
    mapped back to band values in ``predicted_band``.
    """
    indexer = StringIndexer(inputCol=band, outputCol="_band_index", handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    indexer_model = indexer.fit(train.withColumn(band, F.col(band).cast("string")))
    lr = LogisticRegression(featuresCol=features, labelCol="_band_index", family="multinomial",
                            maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net)
    back = IndexToString(inputCol="prediction", outputCol="predicted_band", labels=indexer_model.labels)
    pipeline = Pipeline(stages=[indexer_model, lr, back])
    return pipeline.fit(train.withColumn(band, F.col(band).cast("string")))


def logistic_iterations(model: Model) -> int:
    """Optimiser iterations used by the logistic stage of :func:`logistic_bands`."""
    return int(model.stages[1].summary.totalIterations)


def linear_regression(train: DataFrame, features: str = "features", label: str = "label",
                      max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8) -> Model:
    """Elastic-net linear regression with a standardised feature and an intercept."""
    return LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic_net, standardization=True,
                            fitIntercept=True).fit(train)


def isotonic_regression(train: DataFrame, features: str = "features", label: str = "label",
                        weight: str | None = None) -> Model:
    """Non-decreasing step fit; predictions interpolate between fitted points and clamp outside."""
    estimator = IsotonicRegression(featuresCol=features, labelCol=label, isotonic=True)
    if weight:
        estimator = estimator.setWeightCol(weight)
    return estimator.fit(train)


def pooled_points(train: DataFrame, x: str, y: str) -> DataFrame:
    """One weighted point per distinct ``x``: the mean ``y`` and the number of rows.

    Isotonic regression pools equal feature values into their weighted mean, so fitting on
    these points gives the same model, with far fewer rows and no hot value in one sort task.
    """
    return train.groupBy(x).agg(F.avg(y).alias(y), F.count(F.lit(1)).cast("double").alias("weight"))


def kmeans(train: DataFrame, k: int = 3, max_iter: int = 20, features: str = "features",
           seed: int = SEED) -> Model:
    """k-means with Euclidean distance."""
    return KMeans(k=k, maxIter=max_iter, featuresCol=features, seed=seed,
                  distanceMeasure="euclidean").fit(train)


def lda(train: DataFrame, k: int = 3, max_iter: int = 40, features: str = "features",
        seed: int = SEED) -> Model:
    """Latent Dirichlet allocation over term-count vectors, online optimiser."""
    return LDA(k=k, maxIter=max_iter, featuresCol=features, seed=seed, optimizer="online").fit(train)


@dataclass
class RatingModel:
    """Factors of ratings less their mean, and the mean.

    Centring matters where ratings are sparse: the penalty then draws unknown tastes to the mean
    rating and not to zero.
    """

    factors: Model
    mean: float

    def predict(self, rows: DataFrame) -> DataFrame:
        """Rows with known users and items, with their ``prediction``."""
        return self.factors.transform(rows).withColumn("prediction", F.col("prediction") + F.lit(self.mean))

    def top_items(self, users: DataFrame, n: int) -> DataFrame:
        """``user``, ``rank``, ``item`` and ``score`` of the ``n`` best items of each user."""
        best = self.factors.recommendForUserSubset(users, n).select("user", F.posexplode("recommendations"))
        return best.select("user", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.item").alias("item"),
                           (F.col("col.rating") + F.lit(self.mean)).cast("float").alias("score"))


    def save(self, folder: str) -> None:
        """Write the model to a new ``folder``, for :func:`load_rating_model`."""
        self.factors.save(f"{folder}/factors")
        spark = self.factors.userFactors.sparkSession
        spark.createDataFrame([(self.mean,)], "mean double").coalesce(1).write.parquet(f"{folder}/mean")


def load_rating_model(spark: SparkSession, folder: str) -> RatingModel:
    """The rating model that was saved to ``folder``."""
    return RatingModel(ALSModel.load(f"{folder}/factors"), spark.read.parquet(f"{folder}/mean").first()["mean"])


def rating_model(train: DataFrame, rating: str = "rating", rank: int = 10, reg: float = 0.01, blocks: int = 10) -> RatingModel:
    """Factorise the ratings of ``train`` around their mean; see :func:`als` for ``blocks``."""
    mean = train.agg(F.avg(rating)).first()[0] or 0.0
    centred = train.withColumn(rating, F.col(rating) - F.lit(mean))
    return RatingModel(als(centred, rating=rating, rank=rank, reg=reg, blocks=blocks), float(mean))


def als(train: DataFrame, user: str = "user", item: str = "item", rating: str = "rating",
        rank: int = 10, max_iter: int = 20, reg: float = 0.01, seed: int = SEED,
        checkpoint_interval: int = 10, blocks: int = 10) -> Model:
    """Explicit-feedback matrix factorisation; unseen users or items are dropped when scoring.

    Users and items are dealt to ``blocks`` each, one task for every block. Each iteration sends a
    user's factors to all blocks with an item that the user rated, and the other way round, so more
    blocks than there are task slots for the fit only add to what is shuffled.

    Every ``checkpoint_interval`` iterations the factors are checkpointed to the context's
    checkpoint folder, which keeps the lineage of 20 iterations short.
    """
    return ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter,
               regParam=reg, seed=seed, coldStartStrategy="drop", implicitPrefs=False,
               checkpointInterval=checkpoint_interval, numUserBlocks=blocks, numItemBlocks=blocks).fit(train)
