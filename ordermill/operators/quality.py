"""Data quality checks for the raw and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import line_total
from ordermill.operators import documents
from ordermill.operators.frames import union_with_labels, materialize, union_by_name
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.keys import find_duplicate_key_rows
from ordermill.operators.ordering import running_total
from ordermill.schemas import ORDER_VALUES, PRICE

# Maps each payload rule's flag column to its label in reports.
PAYLOAD_RULES = {
    "null_order_id": "NULL order_id",
    "null_product_id": "NULL product_id",
    "negative_price": "Negative unit_price",
}


def flag_payloads(events: DataFrame) -> DataFrame:
    """Add one boolean column per payload rule. Flat and malformed payloads are flagged as missing both ids."""
    price = {
        "price_json": (
            documents.get_field("order.unit_price"),
            F.lit("order.unit_price"),
        )
    }
    parsed = documents.with_exact_json_text(
        documents.with_document(events, F.col("payload")), "payload", price
    ).select(
        *events.columns,
        documents.is_missing("order.id").alias("null_order_id"),
        documents.is_missing("order.product_id").alias("null_product_id"),
        "price_json",
    )
    is_negative = F.coalesce(
        documents.parse_json_value(F.col("price_json"), PRICE) < 0, F.lit(False)
    )
    return parsed.withColumn("negative_price", is_negative).drop("price_json")


def count_issues(events: DataFrame) -> DataFrame:
    """Count the events that violate each payload rule in a single pass, including rules with no violations."""
    counts = flag_payloads(events).agg(
        *[F.count_if(flag).alias(issue) for flag, issue in PAYLOAD_RULES.items()]
    )
    return counts.unpivot([], None, "issue_type", "issue_count")


def find_issue_events(events: DataFrame) -> DataFrame:
    """Return one row per event and violated payload rule."""
    issues = F.array(
        *[F.when(F.col(flag), issue) for flag, issue in PAYLOAD_RULES.items()]
    )
    exploded = flag_payloads(events).select(
        F.explode(issues).alias("issue_type"), *events.columns
    )
    return exploded.filter(F.isnotnull("issue_type"))


def find_duplicate_ids(df: DataFrame, key: str, value_columns: list[str]) -> DataFrame:
    """Count the rows and distinct versions of each duplicate id. Values are compared only for duplicate ids."""
    versions = (
        find_duplicate_key_rows(df.select(key, *value_columns), key)
        .groupBy(key, *value_columns)
        .count()
    )
    duplicates = versions.groupBy(key).agg(
        F.sum("count").alias("duplicate_count"), F.count("*").alias("versions")
    )
    return duplicates.select(
        F.col(key).cast("string").alias("record_id"), "duplicate_count", "versions"
    )


def list_duplicates(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Run ``find_duplicate_ids`` on the raw and typed layers. Version counts ignore landing and ingestion times."""
    layers = {
        "raw": find_duplicate_ids(events, "event_id", ["payload"]),
        "prod": find_duplicate_ids(orders, "order_id", ORDER_VALUES.names),
    }
    return union_with_labels("layer", layers)


def orphan_orders(
    orders: DataFrame, customers: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return one row per order and foreign key that has no match in its dimension table."""
    dimensions = {
        "product": (inventory, "product_id"),
        "customer": (customers, "customer_id"),
    }
    return union_by_name(
        skew_aware_join(orders, dimension, key, "left_anti").select(
            "order_id",
            F.lit(dimension_name).alias("missing"),
            F.col(key).alias("missing_id"),
            "sold_at",
            line_total().alias("total_amount"),
        )
        for dimension_name, (dimension, key) in dimensions.items()
    )


def typed_order_quality(orders: DataFrame) -> DataFrame:
    """Count null keys, negative prices and non-positive quantities in one row. ``total_issues`` counts failed rules."""
    counts = orders.agg(
        F.count_if(
            F.isnull("order_id") | F.isnull("product_id") | F.isnull("customer_id")
        ).alias("null_keys"),
        F.count_if(F.col("unit_price") < 0).alias("negative_prices"),
        F.count_if(F.col("quantity") <= 0).alias("invalid_quantities"),
    )
    num_failed_rules = sum((F.col(rule) > 0).cast("bigint") for rule in counts.columns)
    status = F.when(num_failed_rules == 0, "PASS").otherwise("FAIL")
    return counts.withColumns({"total_issues": num_failed_rules, "status": status})


def median_prices(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return the exact lower median of positive prices for each product with at least ``min_orders`` such orders.

    The median is computed from counts per distinct price, so a product's orders are never sorted or collected.
    """
    counts = materialize(
        orders.filter(F.col("unit_price") > 0)
        .groupBy("product_id", "unit_price")
        .count(),
        "prices",
    )
    totals = (
        counts.groupBy("product_id")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_orders)
    )
    price_bucket = F.floor(F.col("unit_price") / 1000)
    cumulative = running_total(
        counts, "up_to", F.col("count"), ["unit_price"], price_bucket, ["product_id"]
    )
    median_rank = F.shiftright(F.col("size") + 1, 1)
    is_median = (F.col("up_to") - F.col("count") < median_rank) & (
        median_rank <= F.col("up_to")
    )
    medians = cumulative.join(totals, "product_id").filter(is_median)
    return medians.select("product_id", F.col("unit_price").alias("usual_price"))


def find_price_anomalies(orders: DataFrame, factor: int = 3) -> DataFrame:
    """Return the orders priced more than ``factor`` times above or below their product's median price."""
    price = F.col("unit_price")
    median = F.col("usual_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    sales = orders.select("order_id", "product_id", "sold_at", "unit_price")
    with_medians = skew_aware_join(
        sales, materialize(median_prices(orders), "usual-prices"), "product_id"
    )
    return with_medians.select(
        *sales.columns, median, direction.alias("direction")
    ).filter(F.isnotnull("direction"))
