"""Customer segmentation and lookalike audiences."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.neighbours import find_nearest_neighbours
from tillhouse.predict.fitting import clipped_log1p
from tillhouse.session import run_in_parallel
from tillhouse.storage.workspace import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "monetary_usd")

# K-means can converge to a poor local optimum, so fit once per seed and keep the model with the lowest training cost.
_SEEDS = (1, 2, 3)


def assign_segments(rfm: DataFrame, k: int) -> DataFrame:
    """Add a k-means `segment` column to the output of `compute_rfm_values`.

    Features are log-transformed and standardised. Segments are numbered in ascending order of spend.
    """
    features = _standardise_features(rfm)
    points = materialize(
        rfm.groupBy(features.alias("point")).agg(F.count("*").alias("buyers")), "points"
    )
    centroids = [row.point for row in points.take(k + 1)]
    if len(centroids) > k:
        train_df = points.select(array_to_vector("point").alias("features"), "buyers")
        estimators = [
            KMeans(k=k, seed=seed, weightCol="buyers", maxIter=100, tol=2e-3)
            for seed in _SEEDS
        ]
        models = run_in_parallel(
            rfm.sparkSession,
            [partial(estimator.fit, train_df) for estimator in estimators],
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]

    squared_distances = [
        sum((F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid))
        for centroid in sorted(centroids, key=lambda centroid: centroid[::-1])
    ]
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    with_distances = rfm.withColumn("point", features).withColumn(
        "distances", F.array(*squared_distances).cast("array<double>")
    )
    return with_distances.select(
        *rfm.columns, nearest_index.cast("int").alias("segment")
    )


def _standardise_features(rfm: DataFrame) -> Column:
    log_features = [clipped_log1p(column) for column in _RFM_COLUMNS]
    stats = rfm.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    feature_stats = zip(log_features, stats, strict=True)
    return F.array(
        *[
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in feature_stats
        ]
    )


def find_lookalikes(
    orders: DataFrame, lines: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Find each buyer's `k` nearest neighbours by the distribution of their order lines across categories."""
    profiles = (
        lines.join(products, "product_id")
        .join(orders, "order_id")
        .groupBy(F.col("customer_id").alias("id"), F.col("category").alias("dimension"))
        .agg(F.count("*").alias("weight"))
    )
    return find_nearest_neighbours(profiles, k).toDF(
        "customer_id", "neighbour_rank", "neighbour_id", "similarity"
    )
