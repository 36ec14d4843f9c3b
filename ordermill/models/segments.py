"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import revenue
from ordermill.functions.times import days_since
from ordermill.operators.frames import materialize

_RFM_COLUMNS = ["recency_days", "order_count", "revenue"]


def customer_segments(
    orders: DataFrame,
    customers: DataFrame,
    as_of: datetime,
    num_segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers who have ordered, using k-means on log-transformed, standardized RFM features."""
    rfm = orders.groupBy("customer_id").agg(
        F.greatest(days_since(F.max("sold_at"), as_of), F.lit(0)).alias("recency_days"),
        F.count("*").alias("order_count"),
        revenue().alias("revenue"),
    )
    rfm = materialize(rfm.join(customers, "customer_id", "left_semi"), "buyers")

    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    row_count, means, stddevs = rfm.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if row_count == 0:
        return rfm.withColumn("segment", F.lit(0))
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
