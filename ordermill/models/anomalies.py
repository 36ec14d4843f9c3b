"""Order anomaly detection using histogram-based outlier scores (HBOS; Goldstein and Dengel, 2012)."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import seconds_between
from ordermill.operators.events import ORDER_COLUMNS
from ordermill.operators.frames import materialize
from ordermill.operators.joins import skew_aware_join

_NULL_BUCKET = -1000


def order_anomaly_scores(
    orders: DataFrame, customers: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Score each order by the rarity of its feature values, and report the top contributing feature as ``main_reason``.

    Each feature contributes ln(orders in its most frequent bucket / orders in this order's bucket). A score of 0 is
    completely typical, and each additional 2.3 points means an order is ten times rarer.
    """
    products = inventory.selectExpr(
        "product_id", "unit_price AS list_price", "created_at AS listed_at"
    )
    accounts = customers.selectExpr(
        "customer_id", "created_at AS signed_up_at", "true AS has_account"
    )
    enriched_df = skew_aware_join(
        skew_aware_join(orders, products, "product_id", "left"),
        accounts,
        "customer_id",
        "left",
        origin=orders,
    )
    features = _feature_buckets()
    bucket_cols = [
        F.coalesce(bucket.cast("int"), F.lit(_NULL_BUCKET)).alias(feature)
        for feature, bucket in features.items()
    ]
    bucketed_df = materialize(
        enriched_df.select(*ORDER_COLUMNS, *bucket_cols), "order-traits"
    )

    scored_df = bucketed_df.withColumns(_fit_surprisal(bucketed_df, list(features)))
    top_feature = F.greatest(
        *[
            F.struct(F.col(feature).alias("size"), F.lit(feature).alias("trait"))
            for feature in features
        ]
    )
    return scored_df.select(
        *ORDER_COLUMNS,
        sum(F.col(feature) for feature in features).alias("anomaly_score"),
        F.when(top_feature["size"] > 0, top_feature["trait"]).alias("main_reason"),
    )


def _feature_buckets() -> dict[str, Column]:
    """Return each feature's bucket expression. Log scaling limits a feature to a few hundred buckets for any input."""
    sold_at = F.col("sold_at")
    price_deviation_pct = 100 * (
        F.try_divide(
            F.col("unit_price").cast("double"), F.col("list_price").cast("double")
        )
        - 1
    )
    ingestion_delay_hours = (
        seconds_between(sold_at, F.col("ingested_at")).cast("double") / 3600
    )
    return {
        "price_against_list": _signed_log2_bucket(price_deviation_pct / 10),
        "quantity_size": _signed_log2_bucket(F.col("quantity").cast("double")),
        "hour_of_sale": F.hour(sold_at),
        "ingestion_delay": _signed_log2_bucket(ingestion_delay_hours / 24),
        "account_at_sale": F.when(
            F.col("has_account"), (F.col("signed_up_at") > sold_at).eqNullSafe(True)
        ),
        "product_at_sale": F.when(
            F.isnotnull("list_price"), (F.col("listed_at") > sold_at).eqNullSafe(True)
        ),
    }


def _signed_log2_bucket(value: Column) -> Column:
    return F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))


def _fit_surprisal(bucketed_df: DataFrame, features: list[str]) -> dict[str, Column]:
    """Build a histogram per feature and return expressions that look up the surprisal of an order's bucket."""
    histograms: dict[str, dict[int, int]] = defaultdict(dict)
    for feature, bucket, count in (
        bucketed_df.unpivot([], features, "trait", "band")
        .groupBy("trait", "band")
        .count()
        .collect()
    ):
        histograms[feature][bucket] = count

    def build_surprisal_lookup(feature: str) -> Column:
        counts = histograms[feature] or {_NULL_BUCKET: 1}
        surprisals = [
            math.log(max(counts.values()) / count) for count in counts.values()
        ]
        return F.map_from_arrays(F.lit(list(counts)), F.lit(surprisals))[F.col(feature)]

    return {feature: build_surprisal_lookup(feature) for feature in features}
