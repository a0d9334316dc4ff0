"""Learning from the catalogue with Spark ML: rating regression, a high-rating
classifier and title clusters.

Features come from clean titles: the title type, the distinct non-empty genre
elements, the release decade, the runtime and the adult flag, with missing
values kept as their own category or indicator. Examples are clean titles with a
known rating. About one fifth of them, chosen by a hash of the title id alone,
is held out; models learn from the rest only, so the split is the same on every
run and partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import decade, distinct_non_empty

HIGH_RATING = 7.0


def is_held_out(tconst: Column | str = "tconst", folds: int = 5) -> Column:
    """True for about one title in ``folds``, by a hash of the title id alone."""
    c = F.col(tconst) if isinstance(tconst, str) else tconst
    return F.pmod(F.xxhash64(c), F.lit(folds)) == 0


def title_features(clean: DataFrame) -> DataFrame:
    """Model inputs per clean title, with missing values made explicit."""
    runtime = F.col("runtime_minutes")
    return clean.select(
        "tconst",
        F.coalesce(F.col("title_type"), F.lit("(missing)")).alias("type_key"),
        F.coalesce(decade("start_year").cast("string"), F.lit("(missing)")).alias("decade_key"),
        F.coalesce(distinct_non_empty("genres"), F.array().cast("array<string>")).alias("genre_list"),
        F.when(runtime.isNull() | (runtime <= 0), 0.0)
        .otherwise(F.log1p(runtime.cast("double")))
        .alias("log_runtime"),
        F.when(runtime.isNull() | (runtime <= 0), 1.0).otherwise(0.0).alias("runtime_missing"),
        F.when(F.col("is_adult"), 1.0).otherwise(0.0).alias("adult"),
        F.when(F.col("is_adult").isNull(), 1.0).otherwise(0.0).alias("adult_missing"),
    )


def _feature_stages() -> list:
    return [
        StringIndexer(inputCol="type_key", outputCol="type_idx", handleInvalid="keep"),
        StringIndexer(inputCol="decade_key", outputCol="decade_idx", handleInvalid="keep"),
        OneHotEncoder(
            inputCols=["type_idx", "decade_idx"], outputCols=["type_vec", "decade_vec"], handleInvalid="keep"
        ),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, vocabSize=2**31 - 1),
        VectorAssembler(
            inputCols=["type_vec", "decade_vec", "genre_vec", "log_runtime", "runtime_missing", "adult", "adult_missing"],
            outputCol="features",
        ),
    ]


def labelled_titles(clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """Clean titles with a known rating, their features and whether they are held out."""
    rated = ratings.where(F.col("rating").isNotNull()).select(
        "tconst", F.col("rating").cast("double").alias("rating")
    )
    return title_features(clean).join(rated, "tconst", "inner").withColumn("held_out", is_held_out())


def rating_regression(clean: DataFrame, ratings: DataFrame, seed: int = 7) -> DataFrame:
    """Predicted ratings of held-out titles from a gradient-boosted tree model."""
    data = labelled_titles(clean, ratings).checkpoint()
    model = Pipeline(
        stages=[
            *_feature_stages(),
            GBTRegressor(featuresCol="features", labelCol="rating", maxDepth=5, maxIter=40, seed=seed),
        ]
    ).fit(data.where(~F.col("held_out")))
    return model.transform(data.where(F.col("held_out"))).select(
        "tconst", "rating", F.col("prediction").alias("predicted")
    )


def high_rating_classifier(clean: DataFrame, ratings: DataFrame, seed: int = 7) -> DataFrame:
    """Scores in [0, 1] that a held-out title is rated 7.0 or more."""
    data = (
        labelled_titles(clean, ratings)
        .withColumn("label_value", (F.col("rating") >= HIGH_RATING).cast("double"))
        .checkpoint()
    )
    model = Pipeline(
        stages=[
            *_feature_stages(),
            GBTClassifier(featuresCol="features", labelCol="label_value", maxDepth=5, maxIter=40, seed=seed),
        ]
    ).fit(data.where(~F.col("held_out")))
    return model.transform(data.where(F.col("held_out"))).select(
        "tconst",
        (F.col("label_value") == 1.0).alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )


def title_clusters(clean: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Groups of similar clean titles by genres, type, decade and runtime (k-means)."""
    data = title_features(clean).checkpoint()
    model = Pipeline(
        stages=[
            *_feature_stages(),
            StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True),
            KMeans(featuresCol="scaled", predictionCol="cluster", k=k, seed=seed),
        ]
    ).fit(data)
    return model.transform(data).select(
        "tconst", "type_key", "decade_key", F.col("cluster").cast("int").alias("cluster")
    ).withColumnRenamed("type_key", "title_type").withColumnRenamed("decade_key", "decade")
