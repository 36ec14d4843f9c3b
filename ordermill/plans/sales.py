"""Sales metrics for the dashboard and for analysts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import midnight_before
from ordermill.jobs.catalog import run_sql
from ordermill.jobs.dashboard import publish_snapshot
from ordermill.operators import sales, trends
from ordermill.plans.trial import EXPORTED_AT, create_trial_warehouse
from ordermill.sources.dataset import Dataset

CITY_SALES = """
SELECT coalesce(city, 'unknown') AS city, sum(orders) AS order_count, count(*) AS buyers, sum(spent) AS revenue
FROM (
    SELECT customer_id, count(*) AS orders, sum(quantity * unit_price) AS spent
    FROM prod_orders
    WHERE sold_at >= CAST(:since AS TIMESTAMP_NTZ)
    GROUP BY customer_id
) JOIN customers USING (customer_id)
WHERE channel = :channel
GROUP BY 1
"""
CITY_SALES_PARAMETERS = {"channel": "online", "since": "2025-01-01 00:00:00"}


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time order count, revenue, distinct customer and product counts, and average quantity."""
    return sales.kpis(Dataset(spark, data_dir)["prod_orders"])


def kpis_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Compute all-time totals and the order count for the last 24 hours."""
    return sales.kpis_with_last_day(Dataset(spark, data_dir)["prod_orders"], as_of)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold, revenue and order count by product."""
    return sales.product_sales(
        *Dataset(spark, data_dir).read("prod_orders", "inventory")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue."""
    return sales.top_products(
        *Dataset(spark, data_dir).read("prod_orders", "inventory")
    )


def top_products_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold."""
    return sales.top_products(
        *Dataset(spark, data_dir).read("prod_orders", "inventory"), by="total_quantity"
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per month and category, with their share of category revenue."""
    return sales.top_products_per_category(
        *Dataset(spark, data_dir).read("prod_orders", "inventory")
    )


def recent_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the twenty latest orders from the last 24 hours, with customer and product names."""
    return sales.recent_orders(
        *Dataset(spark, data_dir).star(sold_since=midnight_before(as_of, 1)), as_of
    )


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest rows of the orders table without dimension joins, including orphan orders."""
    return sales.latest_orders(Dataset(spark, data_dir)["prod_orders"])


def latest_orders_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest orders overall, with customer and product names."""
    return sales.latest_orders_with_names(*Dataset(spark, data_dir).star()).drop(
        "customer_id", "product_id", "total_amount"
    )


def sorted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, numbered from newest to oldest."""
    return sales.sorted_orders(Dataset(spark, data_dir)["prod_orders"])


def daily_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Aggregate order count and revenue by day for the last week."""
    recent = (
        Dataset(spark, data_dir)
        .source("prod_orders")
        .read_since("sold_at", midnight_before(as_of, 7))
    )
    return sales.daily_orders(recent, as_of, days=7)


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders, customers and products into one denormalized table."""
    return sales.wide_orders(*Dataset(spark, data_dir).star())


def category_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sales KPIs by category and channel, with subtotals."""
    return sales.category_channel_revenue(*Dataset(spark, data_dir).star())


def customer_value(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Compute purchase totals, recency and revenue rank for each customer."""
    return sales.customer_value(
        *Dataset(spark, data_dir).read("prod_orders", "customers"), as_of
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Estimate the number of days until each product is out of stock."""
    return sales.stock_cover(
        *Dataset(spark, data_dir).read("prod_orders", "inventory"), as_of
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for every calendar day, with rolling 7-day and cumulative totals."""
    return trends.revenue_trend(Dataset(spark, data_dir)["prod_orders"])


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORTED_AT,
    time_range: str = "7d",
) -> DataFrame:
    """Publish and return a snapshot of the dashboard's four panels."""
    dataset = Dataset(spark, data_dir)
    read_since = dataset.source("prod_orders").read_since
    return publish_snapshot(
        create_trial_warehouse(spark, as_of),
        *dataset.star(),
        as_of,
        time_range,
        read_since,
    )


def sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = CITY_SALES,
    parameters: Mapping[str, object] = CITY_SALES_PARAMETERS,
) -> DataFrame:
    """Run a SQL statement against the exported tables; defaults to online sales by city since 2025-01-01."""
    dataset = Dataset(spark, data_dir)
    return run_sql(
        spark, statement, {name: dataset[name] for name in dataset.names()}, parameters
    )
