"""Pipeline health metrics and reconciliation between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import history, monitoring, reconcile, trends
from ordermill.sources.dataset import Dataset


def throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records processed per minute at each pipeline stage."""
    tables = Dataset(spark, data_dir).read(
        "topic_messages", "orders_events", "prod_orders"
    )
    return monitoring.throughput_per_minute(*tables)


def layer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publish-to-raw and raw-to-prod latency per day."""
    return monitoring.layer_latency(
        *Dataset(spark, data_dir).read("orders_events", "prod_orders")
    )


def backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of orders waiting for the merge task."""
    return monitoring.backlog_by_hour(
        *Dataset(spark, data_dir).read("orders_events", "prod_orders")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by ingestion date and lateness bucket."""
    return trends.late_arrivals(Dataset(spark, data_dir)["prod_orders"])


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per topic partition."""
    return monitoring.consumer_lag(
        *Dataset(spark, data_dir).read("topic_messages", "consumer_commits")
    )


def latest_task_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run and overall run statistics for each scheduled task."""
    return monitoring.latest_task_runs(Dataset(spark, data_dir)["task_runs"])


def task_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive task failures and count the events that landed during each."""
    return monitoring.task_outages(
        *Dataset(spark, data_dir).read("task_runs", "orders_events")
    )


def reconcile_topic_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic offsets that do not map one-to-one to rows in the raw table."""
    return reconcile.reconcile_topic_with_raw(
        *Dataset(spark, data_dir).read("topic_messages", "orders_events")
    )


def reconcile_raw_to_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the typed table contains the first version of each order in the raw table."""
    return reconcile.reconcile_raw_with_orders(
        *Dataset(spark, data_dir).read("orders_events", "prod_orders")
    )


def reconcile_batch_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outputs of the batch and streaming pipelines by month."""
    return reconcile.reconcile_batch_with_stream(
        *Dataset(spark, data_dir).read("orders_analytics", "prod_orders")
    )


def ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing orders with change feed records that the merge task will ignore."""
    return reconcile.find_ignored_changes(
        *Dataset(spark, data_dir).read("orders_stream", "prod_orders")
    )


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order in the raw events, with its validity interval."""
    return history.build_order_versions(Dataset(spark, data_dir)["orders_events"])
