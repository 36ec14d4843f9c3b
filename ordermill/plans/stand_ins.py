"""Synthetic data sized to match the export, for testing jobs without real customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs.exports import audit_seed, export_seed
from ordermill.operators.generate import (
    DEFAULT_SEED,
    generate_customers,
    generate_inventory,
    generate_orders,
)
from ordermill.session import work_folder
from ordermill.sources.dataset import Dataset

ORDERS_PER_CUSTOMER = 5
MIN_ORDERS = 5000


def gen_customers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic customers, matching the export's customer count."""
    return generate_customers(
        spark, Dataset(spark, data_dir)["customers"].count(), seed
    )


def gen_inventory(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic products, matching the export's product count."""
    return generate_inventory(
        spark, Dataset(spark, data_dir)["inventory"].count(), seed
    )


def gen_orders(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic orders that reference the export's customers and products."""
    customers, inventory = Dataset(spark, data_dir).read("customers", "inventory")
    return generate_orders(
        spark,
        max(ORDERS_PER_CUSTOMER * customers.count(), MIN_ORDERS),
        customers,
        inventory,
        seed,
    )


def seed_export(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a full synthetic dataset to CSV, read it back and return the audit results."""
    customer_count, product_count = (
        df.count() for df in Dataset(spark, data_dir).read("customers", "inventory")
    )
    output_dir = work_folder(spark, "seed")
    export_seed(
        spark,
        output_dir,
        customer_count,
        product_count,
        ORDERS_PER_CUSTOMER * customer_count,
        seed,
    )
    return audit_seed(spark, output_dir)
