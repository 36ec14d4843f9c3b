"""Merge raw events into the typed orders table.

Sales can arrive years late, so there is no watermark or streaming state. The orders table itself tracks which ids
exist and which event each row came from.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_literal
from ordermill.operators.checks import MERGE_TASK
from ordermill.operators.events import (
    ARRIVAL_ORDER,
    filter_inserted_events,
    screen_events,
    get_valid_orders,
)
from ordermill.operators.frames import (
    run_concurrently,
    persisted,
    spooled,
    union_by_name,
)
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.merge import upsert
from ordermill.schemas import ARRIVAL
from ordermill.sources.parquet import Source
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.arrivals import counting_events, find_existing_orders
from ordermill.streaming.job import StreamJob
from ordermill.streaming.run_history import recorded_run


class MergeTask(StreamJob):
    """Inserts the first valid event of each order that is not yet in the orders table.

    ``changes`` defaults to the warehouse's raw table, but can be any source or change feed of raw events.
    ``max_bytes`` is a soft limit on the input size of a batch. Invalid events are quarantined with a rejection reason,
    and every run is recorded.

    ``order`` defines the event ordering across batches: if an earlier event arrives after a later one for the same
    order was inserted, it replaces that row. Rows are never updated otherwise.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        changes: Source | None = None,
        order: list[str] = ARRIVAL_ORDER,
        max_bytes: int | None = 16 * 2**30,
    ) -> None:
        super().__init__(warehouse, "merge")
        self.changes = changes or warehouse.events
        self.order = order
        self.max_bytes = max_bytes

    def stream(self) -> DataFrame:
        return filter_inserted_events(
            self.changes.read_stream(self.checkpoint, self.max_bytes)
        )

    def waiting(self) -> DataFrame:
        """Return the warehouse's unconsumed raw events as change records, without advancing the checkpoint."""
        return self.warehouse.events.read_waiting(self.checkpoint).withColumn(
            "change_action", F.lit("INSERT")
        )

    def has_waiting(self) -> bool:
        return not self.waiting().isEmpty()

    def process(self, batch: DataFrame, token: str) -> None:
        rejects = self.warehouse.rejected_events
        with recorded_run(self.warehouse, MERGE_TASK) as run, persisted(
            screen_events(batch)
        ) as screened:
            total_count, invalid_count = screened.agg(
                F.count("*"), F.count("reason")
            ).first()
            writes = []
            if invalid_count:
                writes.append(
                    partial(
                        rejects.append, screened.filter(F.isnotnull("reason")), token
                    )
                )
            if total_count > invalid_count:
                writes.append(partial(self.apply, get_valid_orders(screened), token))
            run_concurrently(batch.sparkSession, writes)
            if not writes:
                run.state = "SKIPPED"

    def apply(self, incoming: DataFrame, token: str) -> None:
        """Merge a batch's valid orders into the orders table."""
        orders = self.warehouse.orders
        existing = find_existing_orders(orders, incoming).select(
            "order_id", *ARRIVAL.names
        )
        with counting_events(
            incoming, existing, self.changes, self.order, latest=False
        ) as first_events:
            changed = first_events.filter("is_new").withColumn(
                "ingested_at", timestamp_literal(self.warehouse.clock())
            )
            orders.append(changed.filter(~F.col("is_known")), token)
            updates = changed.filter("is_known")
            if updates.count():
                self._upsert(
                    updates, find_existing_orders(orders, updates), f"{token}_overtaken"
                )

    def _upsert(self, updates: DataFrame, replaced: DataFrame, token: str) -> None:
        """Upsert ``updates``, rewriting their target partitions and those that contain the ``replaced`` rows."""
        affected = union_by_name([replaced, updates])
        self.warehouse.orders.restate(
            affected,
            lambda df: upsert(df, updates.select(df.columns), "order_id"),
            token,
        )


class UpsertTask(MergeTask):
    """A merge task that upserts the latest valid event of each order, using its landing time as ``ingested_at``."""

    def apply(self, incoming: DataFrame, token: str) -> None:
        """Upsert a batch, using one orders table lookup both to deduplicate events and to find affected partitions."""
        orders = self.warehouse.orders
        matched = find_existing_orders(orders, incoming).select(
            *[level.column for level in orders.levels], *ARRIVAL.names
        )
        with spooled(matched, "stored-orders") as existing:
            existing_events = existing.select("order_id", *ARRIVAL.names)
            with counting_events(
                incoming, existing_events, self.changes, self.order, latest=True
            ) as latest_events:
                changed = latest_events.filter("is_new").withColumn(
                    "ingested_at", F.col("created_at")
                )
                self._upsert(
                    changed,
                    skew_aware_join(existing, changed, "order_id", "left_semi"),
                    token,
                )
