"""Next-purchase product recommendations.

The model has two steps: a customer picks a category by affinity, then a product by its popularity in that category.
Affinity is the customer's category distribution, smoothed towards the global one. Unlike co-purchase counts or factor
models, this needs neither per-customer product pairs nor a score for every customer-product combination.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_literal
from ordermill.operators.frames import (
    materialize,
    materialize_unless_small,
    union_by_name,
)
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.ordering import number_rows, top_rows_per_group
from ordermill.operators.sales import UNKNOWN

# Smoothing strength: the global category distribution counts as this many of the customer's own purchases.
_PRIOR_PURCHASES = 3.0
_ALL_PRODUCTS = "all"


def recommend_products(
    orders: DataFrame,
    customers: DataFrame,
    inventory: DataFrame,
    cutoff: datetime,
    limit: int = 10,
) -> DataFrame:
    """Return the top ``limit`` products for each customer, excluding those they bought before ``cutoff``.

    Scores are proportional to next-purchase probability. Products are ranked by popularity within each product group
    (``shelf``: one category, or all products). If a customer has bought n products in a group, their top ``limit``
    new ones are among the first n + ``limit``, so scoring only those candidates equals scoring the whole catalog.
    """
    purchases = materialize(
        _get_distinct_purchases(orders, customers, inventory, cutoff), "purchases"
    )
    exploded = purchases.withColumn(
        "shelf", F.explode(F.array("category_shelf", F.lit(_ALL_PRODUCTS)))
    )
    popularity = exploded.groupBy("shelf", "category_shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    ranked = number_rows(
        popularity, ["shelf", F.desc("buyers"), "product_id"]
    ).withColumnRenamed("position", "slot")
    group_stats = ranked.groupBy("shelf").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.sum("buyers").alias("shelf_purchases"),
    )

    history = exploded.groupBy("customer_id", "shelf").agg(F.count("*").alias("owned"))
    history = skew_aware_join(
        history,
        materialize_unless_small(group_stats, "shelves"),
        "shelf",
        origin=exploded,
    )
    affinity = F.when(
        F.col("shelf") != _ALL_PRODUCTS, F.col("owned") / F.col("shelf_purchases")
    ).otherwise(0.0)
    max_rank = F.least(F.col("first") + F.col("owned") + limit - 1, "last")
    candidates = history.select(
        "customer_id",
        affinity.alias("taste"),
        F.explode(F.sequence("first", max_rank)).alias("slot"),
    )

    prior = (
        _PRIOR_PURCHASES / purchases.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    )
    scored = skew_aware_join(
        candidates, ranked.select("slot", "product_id", "buyers"), "slot"
    )
    scored = scored.withColumn("score", F.col("buyers") * (F.col("taste") + prior))
    # Deduplicate products that appear in two groups, and exclude past purchases, which have a null score.
    pairs = union_by_name([scored, purchases]).groupBy("customer_id", "product_id")
    eligible = pairs.agg(
        F.max("score").alias("score"), F.bool_and(F.isnotnull("score")).alias("is_new")
    ).filter("is_new")
    top_products = top_rows_per_group(
        eligible, ["customer_id"], [F.desc("score"), "product_id"], limit
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def _get_distinct_purchases(
    orders: DataFrame, customers: DataFrame, inventory: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return distinct customer-product purchases before the cutoff, excluding unknown customers and products."""
    pairs = (
        orders.filter(F.col("sold_at") < timestamp_literal(cutoff))
        .select("customer_id", "product_id")
        .distinct()
    )
    category_key = F.concat(
        F.lit("category:"), F.coalesce("category", F.lit(UNKNOWN))
    ).alias("category_shelf")
    categorized = skew_aware_join(
        pairs, inventory.select("product_id", category_key), "product_id", origin=orders
    )
    return skew_aware_join(
        categorized, customers, "customer_id", "left_semi", origin=orders
    )
