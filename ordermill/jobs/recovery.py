"""Backfill rows that were lost or skipped between the stages of a live warehouse.

Each stage reconciles full tables instead of relying on a checkpoint and appends only the missing rows, so reruns are
idempotent, even after a failure. Pause the consumer and the merge job during recovery.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import revenue
from ordermill.functions.times import timestamp_literal
from ordermill.operators import events
from ordermill.operators.frames import (
    union_with_labels,
    materialize,
    scratch,
    combine_single_rows,
    spooled,
    union_by_name,
)
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.keys import first_per_key
from ordermill.operators.merge import filter_new_rows
from ordermill.operators.reconcile import POSITION_COLUMNS, select_landed_offsets
from ordermill.sources.table import Table
from ordermill.sources.topics import FileTopic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.consumer import Consumer


def recover(warehouse: Warehouse, topic: FileTopic) -> DataFrame:
    """Ingest missing messages and merge skipped orders. Return an ``audit`` from before and after each stage.

    Each stage backfills the rows counted by the preceding audit, so those rows are computed once and shared.
    """
    orders = warehouse.orders
    with scratch(warehouse.spark, "screened-events") as store:
        events_table = _ValidatedEventsTable(warehouse.events, store)
        with _spool_missing_messages(warehouse, topic) as missing_messages:
            audits = {
                "before": audit(
                    warehouse,
                    topic,
                    _find_missing_order_ids(events_table.read(), orders.read()),
                    missing_messages,
                )
            }
            recover_missing_messages(warehouse, topic, missing_messages)

        validated_df = events_table.read()
        missing_order_ids = materialize(
            _find_missing_order_ids(validated_df, orders.read()), "missing-orders"
        )
        audits["landed"] = audit(warehouse, topic, missing_order_ids)
        merge_skipped_orders(warehouse, validated_df, missing_order_ids)

        audits["merged"] = audit(
            warehouse,
            topic,
            _find_missing_order_ids(events_table.read(), orders.read()),
        )
    return union_with_labels("stage", audits)


def recover_missing_messages(
    warehouse: Warehouse, topic: FileTopic, missing_messages: DataFrame | None = None
) -> None:
    """Append messages whose offsets are missing from the raw table, and quarantine invalid ones with a reason.

    Pass freshly computed and validated ``missing_messages`` to avoid recomputing them.
    """
    rejects_table = Consumer(warehouse, topic).rejects
    with (
        _spool_missing_messages(warehouse, topic)
        if missing_messages is None
        else nullcontext(missing_messages)
    ) as validated_df:
        rejects_table.append(
            validated_df.filter(F.isnotnull("reason")).join(
                rejects_table.read(), POSITION_COLUMNS, "left_anti"
            )
        )
        warehouse.events.append(events.raw_rows(validated_df, warehouse.clock()))


def merge_skipped_orders(
    warehouse: Warehouse,
    validated_df: DataFrame | None = None,
    missing: DataFrame | None = None,
) -> None:
    """Insert the first valid raw row for each order missing from the orders table, and quarantine invalid rows.

    Pass freshly validated raw events (``validated_df``) or the ``missing`` order IDs to avoid recomputing them.
    """
    orders = warehouse.orders
    rejects_table = warehouse.rejected_events
    with scratch(warehouse.spark, "screened-events") as store:
        if validated_df is None:
            validated_df = store(events.screen_events(warehouse.events.read()))
        rejects_table.append(
            validated_df.filter(F.isnotnull("reason"))
            .select(*rejects_table.schema.names)
            .exceptAll(rejects_table.read())
        )
        if missing is None:
            missing = materialize(
                _find_missing_order_ids(validated_df, orders.read()), "missing-orders"
            )
        valid_orders = events.get_valid_orders(validated_df)
        earliest_df = first_per_key(
            skew_aware_join(valid_orders, missing, "order_id", "left_semi"),
            ["order_id"],
            events.ARRIVAL_ORDER,
        )
        metadata_cols = {
            "ingested_at": timestamp_literal(warehouse.clock()),
            "payload_hash": events.payload_hash(),
        }
        orders.append(earliest_df.withColumns(metadata_cols))


def audit(
    warehouse: Warehouse,
    topic: FileTopic,
    missing: DataFrame | None = None,
    missing_messages: DataFrame | None = None,
) -> DataFrame:
    """Return one materialized row of current table metrics and counts of rows missing between stages.

    Pass the ``missing`` order IDs or ``missing_messages`` to reuse results computed since the last write.
    """
    raw = warehouse.events.read()
    orders = warehouse.orders.read()
    if missing is None:
        missing = _find_missing_order_ids(events.screen_events(raw), orders)
    if missing_messages is None:
        missing_messages = _find_missing_messages(topic.read(), raw)
    metrics = combine_single_rows(
        raw.agg(F.count("*").alias("raw_rows")),
        _compute_order_metrics(
            orders, warehouse.customers.read(), warehouse.inventory.read()
        ),
        missing_messages.agg(F.count("*").alias("unlanded_messages")),
        missing.agg(F.count("*").alias("missing_orders")),
    )
    return materialize(
        metrics.select(*metrics.drop("orphan_rows").columns, "orphan_rows"), "audit"
    )


class _ValidatedEventsTable:
    """A cached ``screen_events`` view of a raw table. Stored parts are immutable, so each is parsed only once."""

    def __init__(self, table: Table, store: Callable[[DataFrame], DataFrame]) -> None:
        self._table = table
        self._store = store
        self._screened: dict[frozenset[str], DataFrame] = {}

    def read(self) -> DataFrame:
        """Return the validated rows of the table's current parts."""
        current_parts = frozenset(self._table.parts())
        self._screened = {
            parts: df for parts, df in self._screened.items() if parts <= current_parts
        }
        uncached_parts = current_parts.difference(*self._screened)
        if uncached_parts or not self._screened:
            self._screened[uncached_parts] = self._store(
                events.screen_events(self._table.scan(sorted(uncached_parts)))
            )
        return union_by_name(self._screened.values())


def _compute_order_metrics(
    orders: DataFrame, customers: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute order totals. Aggregating before the customer join avoids an extra pass to detect skewed keys."""
    joined_df = skew_aware_join(
        orders, _distinct_keys_with_flag(inventory, "product_id"), "product_id", "left"
    )
    customer_totals = joined_df.groupBy("customer_id").agg(
        F.count("*").alias("order_rows"),
        revenue().alias("revenue"),
        F.count_if(F.isnull("has_product_id")).alias("without_product"),
    )
    orphan_count = F.when(F.col("has_customer_id"), F.col("without_product")).otherwise(
        F.col("order_rows")
    )
    return customer_totals.join(
        _distinct_keys_with_flag(customers, "customer_id"), "customer_id", "left"
    ).agg(
        F.zeroifnull(F.sum("order_rows")).alias("order_rows"),
        F.zeroifnull(F.sum("revenue")).alias("revenue"),
        F.zeroifnull(F.sum(orphan_count)).alias("orphan_rows"),
    )


def _distinct_keys_with_flag(table: DataFrame, key: str) -> DataFrame:
    return table.select(key).distinct().withColumn(f"has_{key}", F.lit(True))


def _spool_missing_messages(
    warehouse: Warehouse, topic: FileTopic
) -> AbstractContextManager[DataFrame]:
    return spooled(
        events.validate_messages(
            _find_missing_messages(topic.read(), warehouse.events.read())
        ),
        "screened-messages",
    )


def _find_missing_messages(messages: DataFrame, raw: DataFrame) -> DataFrame:
    return messages.join(
        select_landed_offsets(raw).select(*POSITION_COLUMNS).distinct(),
        POSITION_COLUMNS,
        "left_anti",
    )


def _find_missing_order_ids(validated_df: DataFrame, orders: DataFrame) -> DataFrame:
    return filter_new_rows(
        orders,
        events.get_valid_orders(validated_df).select("order_id").distinct(),
        "order_id",
    )
