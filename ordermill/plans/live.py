"""Queries that run the streaming aggregations and monitors over the full export and return their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.trial import exported_topic, create_trial_warehouse
from ordermill.sources.dataset import Dataset
from ordermill.streaming.alerts import BurstWatch, LandingWatch, QualityMonitor
from ordermill.streaming.figures import LiveDailyRevenue, LiveKpis, LiveTopProducts


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs from the typed order stream."""
    return (
        LiveKpis(
            create_trial_warehouse(spark),
            Dataset(spark, data_dir).source("prod_orders"),
        )
        .drain()
        .read()
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per sale date from the raw event stream, with order updates applied."""
    return (
        LiveDailyRevenue(
            create_trial_warehouse(spark),
            Dataset(spark, data_dir).source("orders_events"),
        )
        .drain()
        .read()
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five products by revenue from the typed order stream."""
    dataset = Dataset(spark, data_dir)
    return (
        LiveTopProducts(
            create_trial_warehouse(spark),
            dataset.source("prod_orders"),
            dataset["inventory"],
        )
        .drain()
        .read()
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payload data quality violations in one-hour sliding windows over the raw event stream."""
    return (
        QualityMonitor(
            create_trial_warehouse(spark),
            Dataset(spark, data_dir).source("orders_events"),
        )
        .drain()
        .read()
    )


def stream_resend_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of messages with the same key."""
    return (
        BurstWatch(create_trial_warehouse(spark), exported_topic(spark, data_dir))
        .drain()
        .read()
    )


def stream_landing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that were not ingested into the raw table by their deadline."""
    events = Dataset(spark, data_dir).source("orders_events")
    return (
        LandingWatch(
            create_trial_warehouse(spark), exported_topic(spark, data_dir), events
        )
        .drain()
        .close()
        .read()
    )
