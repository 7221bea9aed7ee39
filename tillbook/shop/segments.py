"""K-means customer segmentation on recency, frequency and monetary value (RFM).

Each feature is log1p-transformed and standardized to mean 0 and variance 1.
The model is a table with one row per segment: its centroid (``centre``) and the scaling parameters.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillbook.functions.money import sum_money
from tillbook.shop.sales import add_order_revenue

RFM_FEATURES = ("recency_days", "order_count", "total_spend")
NUM_SEGMENTS = 5

# K-means converges when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.0125

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, deviations array<double>"
)


def compute_rfm_features(
    users: DataFrame, orders: DataFrame, items: DataFrame, today: date
) -> DataFrame:
    """Return the RFM features of each customer with a purchase on or before ``today``."""
    purchases = items.filter("quantity > 0 AND price > 0")
    return (
        add_order_revenue(orders.filter(col("order_date") <= today), purchases)
        .groupBy("user_id")
        .agg(
            datediff(lit(today), F.max("order_date")).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            sum_money("revenue").alias("total_spend"),
        )
        .join(users.select("user_id"), "user_id")
    )


def fit_segments(
    features: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Fit the segmentation model. Segments are numbered from 1 in descending order of spend."""
    log_features = [log1p(feature) for feature in RFM_FEATURES]
    customer_count, means, stddevs = features.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not customer_count:
        return features.sparkSession.createDataFrame([], _MODEL_SCHEMA)
    centroids = _fit_centroids(
        features, _scale_features(means, stddevs), num_segments, seed
    )
    sorted_centroids = sorted(
        centroids, key=lambda centroid: centroid[::-1], reverse=True
    )
    rows = [
        {
            "segment": segment_id,
            "centre": centroid,
            "means": means,
            "deviations": stddevs,
        }
        for segment_id, centroid in enumerate(sorted_centroids, start=1)
    ]
    return features.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows), _MODEL_SCHEMA
    )


def assign_segments(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centroid; customers need not be in the training data."""
    segments = sorted(model.collect())
    if not segments:
        return features.withColumn("segment", lit(None).cast("int"))
    scaled_features = _scale_features(segments[0].means, segments[0].deviations)
    distances = [
        struct(
            sum((x - c) ** 2 for x, c in zip(scaled_features, row.centre)).alias(
                "distance"
            ),
            lit(row.segment).alias("segment"),
        )
        for row in segments
    ]
    return features.withColumn("segment", array_min(array(*distances))["segment"])


def _scale_features(means: Sequence[float], stddevs: Sequence[float]) -> list[Column]:
    return [
        (log1p(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(RFM_FEATURES, means, stddevs)
    ]


def _fit_centroids(
    features: DataFrame, scaled_features: Sequence[Column], num_segments: int, seed: int
) -> list[list[float]]:
    """Run k-means on all customers' exact feature vectors, deduplicated and weighted by count."""
    vector_counts = features.groupBy(array(*scaled_features).alias("position")).count()
    points = vector_counts.select(
        array_to_vector("position").alias("features"), "count"
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        maxIter=100,
        tol=TOLERANCE,
        solver="row",
    )
    return [centroid.tolist() for centroid in kmeans.fit(points).clusterCenters()]
