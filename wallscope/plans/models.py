"""Learning on the per-user feature table with Spark MLlib.

Both models train on distributed DataFrames (MLlib's optimisers aggregate
gradients and cluster statistics across partitions); only the fitted
coefficients or centres, whose size is fixed by the feature count, come back
to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallscope.sources.storage import work_root


def log_features(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """``log1p`` of non-negative counts, so heavy-tailed counts do not dominate."""
    return df.select(
        *keep, *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in columns]
    )


def held_out(user_id: str = "user_id", test_share: int = 5) -> F.Column:
    """Deterministic split: a user is held out when its id hashes into one of ``test_share`` buckets."""
    return F.pmod(F.xxhash64(F.col(user_id)), F.lit(test_share)) == 0


def deactivation_dataset(
    feature_tables: list[DataFrame], status: DataFrame, columns: list[str]
) -> DataFrame:
    """One row per profiled user: zero-filled features and the ``is_deactivated`` label.

    ``feature_tables`` are per-user tables keyed by ``user_id``, each with
    its own columns; a user missing from one of them gets zeros for its
    columns. The tables are stacked and aggregated once per user (one
    shuffle) rather than joined one after another.
    """
    labelled = status.select(F.col("id").alias("user_id"), "is_deactivated")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feature_tables)
    feats = stacked.groupBy("user_id").agg(*[F.max(c).alias(c) for c in columns])
    data = labelled.join(feats, "user_id", "left").fillna(0, subset=columns)
    return log_features(data, columns, ("user_id", "is_deactivated"))


def deactivation_classifier(dataset: DataFrame, columns: list[str]) -> DataFrame:
    """Fit logistic regression on the training users and score everyone.

    Returns ``user_id, split, is_deactivated, deactivated_probability,
    predicted_deactivated``; ``split`` is ``train`` or ``test`` so held-out
    quality can be measured on the test rows. The training set is
    checkpointed once because the optimiser passes over it many times.
    """
    work_root(dataset.sparkSession)  # reliable checkpoints need the shared folder
    data = (
        dataset.withColumn("split", F.when(held_out(), "test").otherwise("train"))
        .withColumn("label", F.col("is_deactivated").cast("double"))
        .checkpoint()
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, tol=1e-5, regParam=0.001),
        ]
    ).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "user_id",
        "split",
        "is_deactivated",
        vector_to_array("probability")[1].alias("deactivated_probability"),
        (F.col("prediction") == 1.0).alias("predicted_deactivated"),
    )


def user_segment_clusters(features: DataFrame, columns: list[str], k: int = 6, seed: int = 7) -> DataFrame:
    """K-means segments of users on standardised ``log1p`` features.

    Returns ``user_id, segment`` and the squared distance to the segment
    centre (``distance``), in the standardised feature space.
    """
    work_root(features.sparkSession)
    data = log_features(features, columns).checkpoint()
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=20),
        ]
    ).fit(data)
    centres = model.stages[-1].clusterCenters()
    assigned = model.transform(data)
    # Squared distance to the assigned centre, computed JVM-side from the arrays.
    centre_arrays = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feats = vector_to_array("features")
    own = F.element_at(centre_arrays, F.col("segment") + 1)
    dist = F.aggregate(
        F.zip_with(feats, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return assigned.select("user_id", F.col("segment").cast("int").alias("segment"), dist.alias("distance"))
