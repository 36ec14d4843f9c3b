"""Load extracts and incoming CSV files into the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.operators.constraints import (
    apply_defaults,
    default_value,
    with_violations,
)
from ordermill.operators.csv_records import LINE_ORDER, enforce_constraints, parse_lines
from ordermill.operators.extracts import cast_extract
from ordermill.operators.frames import materialize_unless_small, persisted
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.keys import last_per_key
from ordermill.operators.merge import upsert
from ordermill.sources.table import Table
from ordermill.sources.warehouse import Warehouse


def load_extract(warehouse: Warehouse, extract: DataFrame) -> None:
    """Stage the batches and upsert them, in order, into the analytics table. Rows without an ID are quarantined.

    The extract is cast once and staged with one partition per batch. A single write then replaces the affected ID
    ranges. The load is idempotent.
    """
    rejects_table = warehouse.rejected_extract_rows
    null_id_df = extract.filter(F.isnull("id")).join(
        rejects_table.read(), ["batch_no", "row_id"], "left_anti"
    )
    rejects_table.append(null_id_df.withColumn("reason", F.lit("missing_id")))

    typed_df = cast_extract(extract.filter(F.isnotnull("id")))
    warehouse.staged_orders.replace(
        last_per_key(typed_df, ["batch_no", "order_id"], ["row_id"])
    )
    staged_df = warehouse.staged_orders.read(hidden=True)
    latest_df = last_per_key(staged_df, ["order_id"], ["batch_no"]).drop("batch_no")
    warehouse.analytics.restate(
        staged_df, lambda existing_df: upsert(existing_df, latest_df, "order_id")
    )


def append_sales(warehouse: Warehouse, extract: DataFrame) -> None:
    """Cast the extract and append all its rows to the keyless sales table, skipping batches already loaded."""
    loaded_batches = (
        warehouse.sales.read_near(extract, "batch_no", hidden=True)
        .select("batch_no")
        .distinct()
    )
    new_rows = skew_aware_join(
        extract,
        materialize_unless_small(loaded_batches, "deliveries"),
        "batch_no",
        "left_anti",
    )
    ingested_at = default_value(schemas.SALES["_ingested_at"], warehouse.clock())
    warehouse.sales.append(
        cast_extract(new_rows).withColumn("_ingested_at", ingested_at)
    )


def load_customers(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the last valid CSV record for each customer, preserving ``created_at`` for existing customers."""
    _load_dimension(
        warehouse, warehouse.customers, "customers", schemas.CUSTOMERS_CSV, lines
    )


def load_inventory(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the last valid CSV record for each product, preserving existing stock if the stock field is omitted."""
    _load_dimension(
        warehouse, warehouse.inventory, "inventory", schemas.INVENTORY_CSV, lines
    )


def split_valid_orders(warehouse: Warehouse, analytics_df: DataFrame) -> None:
    """Split batch-loaded orders into valid and invalid rows according to the typed orders table's constraints."""
    with persisted(
        with_violations(analytics_df, schemas.ORDERS, "order_id")
    ) as validated_df:
        is_valid = F.col("violations") == ""
        warehouse.unfit_orders.replace(
            validated_df.filter(~is_valid).withColumnRenamed("violations", "reason")
        )
        warehouse.fit_orders.replace(validated_df.filter(is_valid))


def _load_dimension(
    warehouse: Warehouse,
    table: Table,
    entity: str,
    csv_schema: StructType,
    lines: DataFrame,
) -> None:
    key, now = csv_schema.names[0], warehouse.clock()
    with persisted(
        enforce_constraints(parse_lines(lines, csv_schema), csv_schema)
    ) as records:
        invalid_df = records.filter(F.isnotnull("reason")).withColumn(
            "entity", F.lit(entity)
        )
        rejects_table = warehouse.rejected_lines
        rejects_table.append(
            invalid_df.join(
                rejects_table.read(), schemas.DELIVERED_LINES.names, "left_anti"
            )
        )

        valid_df = records.filter(F.isnull("reason")).select(
            *csv_schema.names, "is_short", *LINE_ORDER
        )
        latest_df = last_per_key(valid_df, [key], LINE_ORDER)
        existing_df = table.read_near(valid_df, key)
        joined_df = latest_df.join(
            existing_df.select(key, F.struct("*").alias("stored")), key, "left"
        )

        def get_existing_or_default(name: str) -> Column:
            return F.when(
                F.isnull("stored"), default_value(table.schema[name], now)
            ).otherwise(F.col(f"stored.{name}"))

        optional_col = csv_schema.names[-1]
        filled_df = joined_df.withColumns(
            {
                "created_at": get_existing_or_default("created_at"),
                optional_col: F.when(
                    F.col("is_short"), get_existing_or_default(optional_col)
                ).otherwise(F.col(optional_col)),
            }
        )
        with persisted(apply_defaults(filled_df, table.schema, now)) as updates_df:
            table.upsert(updates_df, [key])
