"""Batch loads, exports and table maintenance."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.jobs import catalog, loads, maintenance
from ordermill.jobs.daily_revenue import DailyRevenue
from ordermill.jobs.exports import export_orders
from ordermill.operators.extracts import clean_extract
from ordermill.operators.frames import run_concurrently
from ordermill.operators.generate import with_list_prices
from ordermill.plans.trial import (
    EXPORTED_AT,
    register_trial_warehouse,
    create_trial_warehouse,
)
from ordermill.schemas import ORDER_RECORD
from ordermill.session import work_folder
from ordermill.sources.csv_files import read_csv
from ordermill.sources.dataset import Dataset, live_tables


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate and deduplicate the extract to one row per order."""
    return clean_extract(Dataset(spark, data_dir)["orders_extract"])


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the list price for each extract row, using a fallback price for unknown products."""
    extract, inventory = Dataset(spark, data_dir).read("orders_extract", "inventory")
    return with_list_prices(
        extract.select("row_id", F.col("id").alias("order_id"), "product_id"),
        inventory,
        "row_id",
    )


def batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all extract batches and return the updated analytics table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_trial_warehouse(spark)
    warehouse.analytics.replace(dataset["orders_analytics"])
    loads.load_extract(warehouse, dataset["orders_extract"])
    return warehouse.analytics.read()


def append_sales_fact(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Append all extract batches and return the updated sales fact table."""
    warehouse = create_trial_warehouse(spark, as_of)
    loads.append_sales(warehouse, Dataset(spark, data_dir)["orders_extract"])
    return warehouse.sales.read()


def load_customers_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Load the customer CSV files and return the updated customers table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_trial_warehouse(spark, as_of)
    warehouse.customers.replace(dataset["customers"])
    loads.load_customers(warehouse, dataset.delivered_lines("customers").read())
    return warehouse.customers.read()


def load_inventory_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Load the product CSV files and return the updated inventory table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_trial_warehouse(spark, as_of)
    warehouse.inventory.replace(dataset["inventory"])
    loads.load_inventory(warehouse, dataset.delivered_lines("inventory").read())
    return warehouse.inventory.read()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics rows quarantined by the typed orders table's constraints, with their violations."""
    warehouse = create_trial_warehouse(spark)
    loads.split_valid_orders(warehouse, Dataset(spark, data_dir)["orders_analytics"])
    return warehouse.unfit_orders.read().withColumnRenamed("reason", "violations")


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a new warehouse, load it from the export, rerun the setup and list the catalog's tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_trial_warehouse(spark)
    prefix = register_trial_warehouse(warehouse)
    tables = live_tables(warehouse)
    table_names = ("orders_events", "customers", "inventory", "prod_orders")
    run_concurrently(
        spark,
        [
            partial(tables[name].append, dataset[name], "initial_load")
            for name in table_names
        ],
    )
    catalog.set_up_catalog(warehouse, prefix)
    return catalog.list_tables(spark, prefix)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders to CSV and read them back."""
    export_dir = export_orders(
        Dataset(spark, data_dir)["prod_orders"], work_folder(spark, "export")
    )
    return read_csv(spark, export_dir, ORDER_RECORD)


def repair_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the orders table to one row per order and return the result."""
    warehouse = create_trial_warehouse(spark)
    repaired = warehouse.table("prod/repaired_orders", maintenance.REPAIRED_ORDERS)
    maintenance.deduplicate_orders(
        Dataset(spark, data_dir)["prod_orders"], repaired, warehouse.removed_orders
    )
    return repaired.read()


def rebuild_orders_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the orders from the raw table alone, including events with flat payloads."""
    warehouse = create_trial_warehouse(spark)
    maintenance.rebuild_orders(warehouse, Dataset(spark, data_dir)["orders_events"])
    return warehouse.rebuilt_orders.read()


def compact_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw events, compact them into large files and return the result."""
    compacted = create_trial_warehouse(spark).table(
        "raw/compacted_events", maintenance.COMPACTED_EVENTS
    )
    maintenance.compact_events(Dataset(spark, data_dir)["orders_events"], compacted)
    return compacted.read()


def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Yesterday's daily revenue table, refreshed with all orders ingested since, post-dated ones included."""
    orders = Dataset(spark, data_dir)["prod_orders"]
    daily_revenue = DailyRevenue(create_trial_warehouse(spark, as_of))
    daily_revenue.rebuild(orders, until=as_of - timedelta(days=1))
    daily_revenue.refresh(orders, until=datetime.max)
    return daily_revenue.read()
