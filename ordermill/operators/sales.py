"""Sales metrics over the orders fact table and the customer and inventory dimensions.

Revenue always uses the price paid, not the list price. To avoid skew from hot keys, orders are aggregated by product or
customer before joining a dimension where possible; the remaining joins use ``skew_aware_join``.
"""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.functions.money import format_dollars, line_total, safe_divide, revenue
from ordermill.functions.times import date_of, days_since, in_last_days, in_last_hours
from ordermill.operators.frames import materialize
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.ordering import number_rows, top_rows, top_rows_per_group

UNKNOWN = "unknown"
_SHORTLIST_FACTOR = 50


def newest_first() -> list[Column | str]:
    """Return sort keys that list orders newest first, with deterministic tie-breakers."""
    return [
        F.desc("sold_at"),
        "order_id",
        "product_id",
        "customer_id",
        "quantity",
        "unit_price",
    ]


def highest_revenue_first() -> list[Column | str]:
    """Return sort keys that list products by descending ``revenue``.

    High-precision decimals are slow to compare, so revenue is sorted as a double and the decimal only breaks ties.
    """
    return [F.col("revenue").cast("double").desc(), F.desc("revenue"), "product_id"]


def kpis(orders: DataFrame) -> DataFrame:
    """Return one row of KPIs with exact distinct counts and formatted dashboard labels."""
    metrics = orders.agg(
        F.count("*").alias("total_orders"),
        revenue().alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.avg("quantity").alias("avg_quantity"),
    )
    return metrics.withColumns(
        {
            "orders_label": F.format_number("total_orders", 0),
            "revenue_label": format_dollars(F.col("total_revenue")),
        }
    )


def kpis_with_last_day(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return all-time totals and the order count for the last 24 hours."""
    return orders.agg(
        F.count("*").alias("total_orders"),
        F.zeroifnull(revenue()).alias("total_revenue"),
        F.count_if(in_last_hours("sold_at", 24, as_of)).alias("orders_24h"),
    )


def product_sales(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return units sold, revenue and order count for each inventory product with sales."""
    product_totals = orders.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        revenue().alias("total_revenue"),
        F.count("*").alias("order_count"),
    )
    return inventory.select("product_id", "product_name", "category").join(
        product_totals, "product_id"
    )


def top_products(
    orders: DataFrame,
    inventory: DataFrame,
    limit: int = 5,
    by: Literal["total_revenue", "total_quantity"] = "total_revenue",
) -> DataFrame:
    """Return the top ``limit`` rows of ``product_sales``, breaking ties by ascending product ID."""
    return top_rows(product_sales(orders, inventory), [F.desc(by), "product_id"], limit)


def wide_orders(
    orders: DataFrame, customers: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Enrich orders with customer and product attributes and the line total, dropping unmatched orders."""
    customer_dim = customers.select(
        "customer_id", F.col("name").alias("customer_name"), "city", "channel"
    )
    product_dim = inventory.select("product_id", "product_name", "category")
    sale_columns = [
        "quantity",
        "unit_price",
        "sold_at",
        line_total().alias("total_amount"),
    ]
    joined = skew_aware_join(
        skew_aware_join(orders, customer_dim, "customer_id"),
        product_dim,
        "product_id",
        origin=orders,
    )
    return joined.select(
        "order_id", *customer_dim.columns, *product_dim.columns, *sale_columns
    )


def recent_orders(
    orders: DataFrame,
    customers: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    hours: int = 24,
    limit: int = 20,
) -> DataFrame:
    """Return the latest orders in the last ``hours`` hours that match a customer and a product, with both names."""
    return _latest_with_names(
        orders.filter(in_last_hours("sold_at", hours, as_of)),
        customers,
        inventory,
        limit,
    )


def latest_orders(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest orders, including those without a matching customer or product."""
    return top_rows(orders, [*newest_first(), F.asc_nulls_last("ingested_at")], limit)


def latest_orders_with_names(
    orders: DataFrame, customers: DataFrame, inventory: DataFrame, limit: int = 20
) -> DataFrame:
    """Return ``recent_orders`` without the time filter.

    To avoid joining the full history for a few rows, only the most recent orders are joined first. If at least ``limit``
    of them match a customer and a product, older orders cannot affect the result. Otherwise all orders are joined.
    """
    candidates = orders.orderBy(*newest_first()).limit(limit * _SHORTLIST_FACTOR)
    enriched = materialize(
        _latest_with_names(candidates, customers, inventory, limit), "latest-orders"
    )
    return (
        enriched
        if len(enriched.take(limit)) == limit
        else _latest_with_names(orders, customers, inventory, limit)
    )


def sorted_orders(orders: DataFrame) -> DataFrame:
    """Assign each order a global row number, newest first."""
    return number_rows(orders, [*newest_first(), F.asc_nulls_last("ingested_at")])


def daily_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return order count, revenue and any ``extra_aggs`` for each date with sales."""
    by_date = orders.groupBy(date_of("sold_at").alias("order_date"))
    return by_date.agg(
        F.count("*").alias("order_count"), revenue().alias("daily_revenue"), *extra_aggs
    )


def daily_orders(orders: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Return ``daily_totals`` starting at midnight ``days`` days before ``as_of``."""
    return daily_totals(orders.filter(in_last_days("sold_at", days, as_of)))


def with_category(df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the product category, keeping all rows and using ``unknown`` for a missing product or category."""
    categories = inventory.select("product_id", "category")
    return skew_aware_join(df, categories, "product_id", "left").fillna(
        {"category": UNKNOWN}
    )


def category_channel_revenue(
    orders: DataFrame, customers: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return KPIs by category and channel, with subtotals and a grand total. Rolled-up dimensions show ``ALL``."""
    channels = customers.select("customer_id", "channel")
    # A cube expands its input rows, and two distinct counts would triple them again. To limit this, pre-aggregate orders
    # by (customer, category) and by (product, channel), then cube each separately.
    by_customer = with_category(
        orders.select("customer_id", "product_id", "quantity", "unit_price"), inventory
    )
    by_customer = by_customer.groupBy("customer_id", "category")
    by_customer = by_customer.agg(
        F.count("*").alias("orders"), revenue().alias("revenue")
    )
    by_product = skew_aware_join(
        orders.select("customer_id", "product_id"), channels, "customer_id", "left"
    )
    by_product = by_product.select("product_id", "channel").distinct()

    customer_cube = _category_channel_cube(
        by_customer.join(channels, "customer_id", "left"),
        F.sum("orders").alias("order_count"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    product_cube = _category_channel_cube(
        by_product.join(inventory, "product_id", "left"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return customer_cube.join(product_cube, ["level", "category", "channel"])


def top_products_per_category(
    orders: DataFrame, inventory: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top products by revenue per month and category, with their share of category revenue."""
    month = F.trunc(date_of("sold_at"), "month").alias("sale_month")
    monthly_revenue = orders.groupBy(month, "product_id").agg(
        revenue().alias("revenue")
    )
    products = inventory.select("product_id", "product_name", "category").fillna(
        {"category": UNKNOWN}
    )
    product_revenue = monthly_revenue.join(products, "product_id")

    group_keys = ["sale_month", "category"]
    totals = product_revenue.groupBy(*group_keys).agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_n = top_rows_per_group(
        product_revenue, group_keys, highest_revenue_first(), limit
    )
    share = safe_divide(F.col("revenue"), F.col("category_revenue")).alias(
        "revenue_share"
    )
    return top_n.join(totals, group_keys).select(
        *group_keys, "position", "product_id", "product_name", "revenue", share
    )


def customer_value(
    orders: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Return order count, revenue, recency and revenue rank for each customer; ties share a rank."""
    customer_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        revenue().alias("revenue"),
        F.count_distinct("product_id").alias("unique_products"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )
    all_customers = customers.select("customer_id").join(
        customer_totals, "customer_id", "left"
    )
    all_customers = all_customers.fillna(
        0, ["order_count", "revenue", "unique_products"]
    )
    numbered = number_rows(all_customers, [F.desc("revenue"), "customer_id"])
    ranks = numbered.groupBy("revenue").agg(F.min("position").alias("revenue_rank"))
    recency = days_since(F.col("last_sold_at"), as_of).alias("days_since_last")
    return skew_aware_join(numbered, ranks, "revenue").select(
        *all_customers.columns, recency, "revenue_rank"
    )


def stock_cover(orders: DataFrame, inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Return days of stock cover for each product, based on its sales rate over the last 30 days."""
    days = 30
    recent = orders.filter(in_last_hours("sold_at", days * 24, as_of))
    units_sold = recent.groupBy("product_id").agg(F.sum("quantity").alias("units_30d"))
    joined = (
        inventory.select("product_id", "stock_quantity")
        .join(units_sold, "product_id", "left")
        .fillna({"units_30d": 0})
    )

    stock = F.col("stock_quantity")
    units = F.col("units_30d")
    status = first_matching_label(
        {UNKNOWN: stock.isNull(), "out": stock <= 0, "idle": units <= 0}, "selling"
    )
    days_of_cover = F.when(stock <= 0, 0.0).when(
        units > 0, stock.cast("double") * days / units
    )
    return joined.withColumns({"status": status, "days_of_cover": days_of_cover})


def _category_channel_cube(df: DataFrame, *aggs: Column) -> DataFrame:
    dimensions = ["category", "channel"]
    level = F.get(
        F.lit(["both", *dimensions, "total"]), F.grouping_id().cast("int")
    ).alias("level")
    return (
        df.fillna(UNKNOWN, dimensions)
        .cube(*dimensions)
        .agg(level, *aggs)
        .fillna("ALL", dimensions)
    )


def _latest_with_names(
    orders: DataFrame, customers: DataFrame, inventory: DataFrame, limit: int
) -> DataFrame:
    enriched = wide_orders(orders, customers, inventory).drop(
        "city", "channel", "category"
    )
    return top_rows(enriched, newest_first(), limit)
