"""Unsupervised models of wallet behaviour: clustering, anomaly detection and similarity search."""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    expr,
    lit,
)

from ledger_risk.operators.moments import (
    cross_products,
    linear_combination,
    standardize,
    to_symmetric_matrix,
)
from ledger_risk.operators.neighbours import find_nearest_neighbours
from ledger_risk.rules import FEATURES
from ledger_risk.sources.scratch import checkpoint

# About 0.1% of normally distributed 13-dimensional vectors exceed this squared distance.
ANOMALY_THRESHOLD = 34.5


def build_behaviour_vectors(features: DataFrame) -> DataFrame:
    """Return `wallet` and its log-transformed, standardised features; constant features are 0."""
    max_float = sys.float_info.max
    log_exprs = [
        f"log1p(least(greatest({name}, 0), {max_float}D)) AS {name}"
        for name in FEATURES
    ]
    log_features = checkpoint(features.selectExpr("wallet", *log_exprs))
    return standardize(log_features, FEATURES).fillna(0.0)


def segment_wallets(
    vectors: DataFrame, num_segments: int = 6, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Assign each wallet a k-means `segment` and compute its `distance` from the centroid.

    A few very large wallets make poor local optima likely, so one model is fitted per seed and the
    one with the lowest training cost is used.
    """
    vector = array(*FEATURES)
    distinct_vectors = [
        row[0] for row in vectors.select(vector).distinct().take(num_segments + 1)
    ]
    if len(distinct_vectors) <= num_segments:
        # Spark ML fails if it finds too few centroids, so give each vector its own segment.
        position = array_position(
            lit(sorted(distinct_vectors)).cast("array<array<double>>"), vector
        )
        segment = (position - 1).cast("int").alias("segment")
        return vectors.select("wallet", segment, lit(0.0).alias("distance"))
    points = checkpoint(vectors.withColumn("features", array_to_vector(vector)))
    k_means = KMeans(
        k=num_segments,
        initSteps=num_segments,
        maxIter=60,
        tol=1e-3,
        predictionCol="segment",
    )
    models = [k_means.setSeed(seed).fit(points) for seed in seeds]
    assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    means = ", ".join(f"avg({name}) AS {name}" for name in FEATURES)
    centroids = assigned.groupBy("segment").agg(expr(f"struct({means}) AS centre"))
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in FEATURES
    )
    return assigned.join(broadcast(centroids), "segment").selectExpr(
        "wallet", "segment", f"sqrt({squared_distance}) AS distance"
    )


def score_anomalies(
    vectors: DataFrame, ridge: float = 0.01, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each wallet's squared Mahalanobis distance from the mean as its `anomaly_score`.

    The score is high for an unusual combination of features even if none is an outlier on its own.
    `ridge` is added to the variances to keep the covariance invertible when features are collinear.
    """
    num_features = len(FEATURES)
    num_wallets, products = vectors.agg(count("*"), cross_products(FEATURES)).first()
    covariance = to_symmetric_matrix(products, num_features) / max(
        num_wallets, 1
    ) + ridge * np.eye(num_features)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    score = sum(F.pow(linear_combination(FEATURES, row), 2) for row in whitening)
    scored = vectors.select("wallet", score.alias("anomaly_score"))
    return scored.withColumn("is_anomalous", col("anomaly_score") > threshold)


def find_similar_wallets(
    vectors: DataFrame, k: int = 5, epsilon: float = 0.15
) -> DataFrame:
    """Find each wallet's `k` nearest neighbours, within a factor of `1 + epsilon` of optimal."""
    points = vectors.select(col("wallet").alias("id"), array(*FEATURES).alias("vector"))
    return find_nearest_neighbours(points, k, epsilon).withColumnRenamed("id", "wallet")
