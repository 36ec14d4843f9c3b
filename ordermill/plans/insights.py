"""Queries for approximate aggregations, identity resolution and machine learning models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import (
    anomalies,
    categories,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from ordermill.operators import identity, sketches
from ordermill.operators.frames import union_by_name
from ordermill.plans.trial import EXPORTED_AT, create_trial_warehouse
from ordermill.sources.dataset import Dataset

# By default, models train only on sales before these dates, leaving later sales in the export as a holdout set.
FORECAST_START = date(2025, 8, 4)
LEARNING_CUTOFF = datetime(2025, 6, 1)


def approx_rolling_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day distinct customers and products per sale date from stored daily sketches."""
    sketch_table = create_trial_warehouse(spark).table(
        "marts/daily_sketches", sketches.DAILY_SKETCHES
    )
    sketch_table.replace(
        sketches.daily_sketches(Dataset(spark, data_dir)["prod_orders"])
    )
    return sketches.rolling_uniques(sketch_table.read())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of message ingestion latency."""
    return sketches.latency_percentiles(
        *Dataset(spark, data_dir).read("topic_messages", "orders_events")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles for each category."""
    return sketches.order_value_quantiles(
        *Dataset(spark, data_dir).read("prod_orders", "inventory")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys, product IDs and customer IDs that each account for roughly 1% of rows or more."""
    messages, orders = Dataset(spark, data_dir).read("topic_messages", "prod_orders")
    sources_by_column = {
        "msg_key": messages,
        "product_id": orders,
        "customer_id": orders,
    }
    return union_by_name(
        sketches.find_heavy_hitters(df, column)
        for column, df in sources_by_column.items()
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer account to an identity group, with the group's orders and revenue."""
    return identity.identity_groups(
        *Dataset(spark, data_dir).read("customers", "prod_orders")
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders per category."""
    return forecast.forecast_demand(
        *Dataset(spark, data_dir).read("prod_orders", "inventory"), start
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = LEARNING_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days."""
    return repeat_purchase.repeat_purchase_scores(
        *Dataset(spark, data_dir).read("prod_orders", "customers"), cutoff
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Assign each customer with orders to one of five segments."""
    return segments.customer_segments(
        *Dataset(spark, data_dir).read("prod_orders", "customers"), as_of
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, primarily to impute missing categories."""
    return categories.impute_categories(Dataset(spark, data_dir)["inventory"])


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = LEARNING_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    return recommendations.recommend_products(*Dataset(spark, data_dir).star(), cutoff)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score and the reason for it."""
    return anomalies.order_anomaly_scores(*Dataset(spark, data_dir).star())
