"""Data quality checks and profiling for the warehouse tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.jobs.validation import read_report, validate
from ordermill.operators import checks, profiles, quality
from ordermill.operators.frames import union_with_labels
from ordermill.plans.trial import EXPORTED_AT
from ordermill.session import work_folder
from ordermill.sources.dataset import Dataset


def validation_report(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Run all ingestion checks and return the saved report as a single row."""
    readers = [
        Dataset(spark, data_dir).source(name).read
        for name in ("orders_events", "prod_orders", "task_runs")
    ]
    return read_report(
        spark, validate(spark, *readers, as_of, work_folder(spark, "reports")).path
    )


def check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw table has at least as many rows as the typed table."""
    return checks.check_counts(
        *Dataset(spark, data_dir).read("orders_events", "prod_orders")
    )


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that event IDs and order IDs are unique."""
    return checks.check_duplicates(
        *Dataset(spark, data_dir).read("orders_events", "prod_orders")
    )


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all raw payloads pass the validation rules; see ``quality_issues`` for per-rule counts."""
    return checks.check_quality(Dataset(spark, data_dir)["orders_events"]).drop(
        "issues"
    )


def check_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Check that raw events have landed in the last hour."""
    recent = (
        Dataset(spark, data_dir)
        .source("orders_events")
        .read_since("created_at", as_of - timedelta(hours=1))
    )
    return checks.check_activity(recent, as_of)


def check_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the merge task's latest run succeeded."""
    return checks.check_task(Dataset(spark, data_dir)["task_runs"])


def check_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for a processing backlog between the raw and typed tables."""
    return checks.check_backlog(
        *Dataset(spark, data_dir).read("orders_events", "prod_orders")
    )


def check_prod_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both typed order tables for null keys, negative prices and non-positive quantities."""
    dataset = Dataset(spark, data_dir)
    table_names = ("prod_orders", "orders_analytics")
    return union_with_labels(
        "table_name",
        {name: quality.typed_order_quality(dataset[name]) for name in table_names},
    )


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the raw and typed layers along with the sales KPIs."""
    return checks.build_summary(
        *Dataset(spark, data_dir).read("orders_events", "prod_orders")
    )


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events that violate each payload validation rule."""
    return quality.count_issues(Dataset(spark, data_dir)["orders_events"])


def quality_issue_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw events that violate each payload validation rule."""
    invalid_events = quality.find_issue_events(
        Dataset(spark, data_dir)["orders_events"]
    )
    return invalid_events.select(*invalid_events.drop("payload").columns, "payload")


def duplicate_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate IDs in the raw and typed layers, with the number of distinct versions of each."""
    return quality.list_duplicates(
        *Dataset(spark, data_dir).read("orders_events", "prod_orders")
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that reference an unknown product or customer."""
    return quality.orphan_orders(*Dataset(spark, data_dir).star())


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose unit price is an outlier relative to the product's median."""
    return quality.find_price_anomalies(Dataset(spark, data_dir)["prod_orders"])


def layer_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the row counts and freshness of the raw and typed layers."""
    events, orders = Dataset(spark, data_dir).read("orders_events", "prod_orders")
    layer_stats = {
        "Raw Events": profiles.time_span(events, "created_at", as_of),
        "Production Orders": profiles.time_span(orders, "ingested_at", as_of),
    }
    return union_with_labels("table_name", layer_stats)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage size of each warehouse table."""
    dataset = Dataset(spark, data_dir)
    table_names = (
        "orders_events",
        "prod_orders",
        "customers",
        "inventory",
        "orders_analytics",
    )
    table_paths = {name: dataset.source(name).location() for name in table_names}
    sizes = {
        name: profiles.storage_size(dataset[name], path)
        for name, path in table_paths.items()
        if path
    }
    return union_with_labels("table_name", sizes)


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten customers and products and the ten latest orders, with each table's row count."""
    orders, customers, inventory = Dataset(spark, data_dir).star()
    tables = {
        "customers": (
            customers.select("customer_id", "name").toDF("record_id", "label"),
            ["record_id"],
        ),
        "inventory": (
            inventory.select("product_id", "product_name").toDF("record_id", "label"),
            ["record_id"],
        ),
        "prod_orders": (
            orders.selectExpr("order_id AS record_id", "sold_at"),
            [F.desc("sold_at"), "record_id"],
        ),
    }
    previews = union_with_labels(
        "table_name",
        {name: profiles.preview(df, sort_by) for name, (df, sort_by) in tables.items()},
    )
    return previews.select(
        "table_name", "position", "record_id", "label", "sold_at", "row_count"
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in raw payloads, including when each was first and last seen."""
    return profiles.profile_payload_fields(Dataset(spark, data_dir)["orders_events"])
