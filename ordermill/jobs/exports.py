"""Export orders from the warehouse to CSV files or a message topic."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.parsing import iso_time
from ordermill.functions.times import timestamp_literal
from ordermill.operators import generate
from ordermill.operators.events import encode_orders
from ordermill.operators.frames import (
    run_concurrently,
    materialize_unless_small,
    repartition_if_small,
    union_by_name,
)
from ordermill.operators.joins import skew_aware_join
from ordermill.schemas import CSV_RECORDS, ORDER_RECORD
from ordermill.sources.csv_files import read_csv, read_header, write_csv
from ordermill.sources.topics import Topic


def export_orders(orders: DataFrame, output_dir: str) -> str:
    """Write typed orders as replayable CSV files and return their directory under ``output_dir``."""
    write_csv(_to_order_records(repartition_if_small(orders)), f"{output_dir}/orders")
    return f"{output_dir}/orders"


def backfill_topic(orders: DataFrame, topic: Topic, published_at: datetime) -> None:
    """Publish one event per stored order."""
    topic.publish(
        encode_orders(_to_order_records(repartition_if_small(orders)), published_at)
    )


def export_seed(
    spark: SparkSession,
    output_dir: str,
    customers: int = 1000,
    products: int = 200,
    orders: int = 5000,
    seed: int = generate.DEFAULT_SEED,
) -> None:
    """Generate consistent customers, products and orders, and write each to a CSV directory under ``output_dir``."""
    tables = {
        "customers": generate.generate_customers(spark, customers, seed),
        "inventory": generate.generate_inventory(spark, products, seed),
    }
    tables["orders"] = generate.generate_orders(spark, orders, **tables, seed=seed)
    run_concurrently(
        spark,
        [
            partial(write_csv, df, f"{output_dir}/{entity}")
            for entity, df in tables.items()
        ],
    )


def audit_seed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a seed export and report each entity's header, row count, ID statistics and ``bad_records`` count.

    A record is invalid if any field is empty. An order must also reference an exported customer and product, match
    that product's price, and have a quantity and timestamp that the generator can produce.
    """
    tables = {
        entity: read_csv(spark, f"{output_dir}/{entity}", schema)
        for entity, schema in CSV_RECORDS.items()
    }
    customer_ids = (
        tables["customers"]
        .select("customer_id", F.lit(True).alias("has_customer"))
        .distinct()
    )
    list_prices = (
        tables["inventory"]
        .groupBy("product_id")
        .agg(F.min("unit_price").alias("list_price"))
    )
    exported_orders = tables["orders"]
    for join_key, lookup_df in (
        ("customer_id", customer_ids),
        ("product_id", list_prices),
    ):
        tables["orders"] = skew_aware_join(
            tables["orders"],
            materialize_unless_small(lookup_df, "seed-ids"),
            join_key,
            "left",
            origin=exported_orders,
        )

    def audit_entity(entity: str) -> DataFrame:
        key, *value_cols = CSV_RECORDS[entity].names
        rules = [F.isnotnull(name) for name in (key, *value_cols)] + (
            _order_validation_rules() if entity == "orders" else []
        )
        return tables[entity].agg(
            F.lit(entity).alias("entity"),
            F.lit(read_header(spark, f"{output_dir}/{entity}")).alias("header"),
            F.count("*").alias("records"),
            F.count_distinct(key).alias("distinct_ids"),
            F.min(key).alias("min_id"),
            F.max(key).alias("max_id"),
            (F.count("*") - F.count_if(reduce(and_, rules))).alias("bad_records"),
        )

    return union_by_name(map(audit_entity, CSV_RECORDS))


def _order_validation_rules() -> list[Column]:
    return [
        F.col("has_customer"),
        F.col("unit_price") == F.col("list_price"),
        F.col("quantity").isin(*generate.QUANTITY_WEIGHTS),
        F.col("sold_at").like("__________T________.000000Z"),
        iso_time(F.col("sold_at")).between(
            timestamp_literal(generate.SALES_START),
            timestamp_literal(generate.SALES_END),
        ),
    ]


def _to_order_records(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed("order_id", "id").select(*ORDER_RECORD.names)
