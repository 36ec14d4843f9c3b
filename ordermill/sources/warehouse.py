"""Warehouse table definitions and directory layout."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from ordermill import schemas
from ordermill.functions.times import utc_now
from ordermill.schemas import LONG, TEXT, field, make_schema
from ordermill.sources.files import FileSystem
from ordermill.sources.followers import IncrementalReader
from ordermill.sources.partitions import (
    PartitionLevel,
    by_day,
    by_id,
    by_month,
    by_range,
)
from ordermill.sources.table import Table
from ordermill.sources.topics import OFFSET_RANGES, FileTopic

# The source file of an archived row.
_ORIGIN_FIELDS = [field("origin", TEXT)]
# The consumer batch that ingested a row.
_BATCH_FIELDS = [schemas.CONSUMER_BATCHES["batch"]]


class Warehouse:
    """The tables shared by all jobs, under one root directory. Each table is created on first write.

    ``clock`` supplies the timestamps that jobs write to rows; pass a fixed clock for reproducible runs.
    """

    def __init__(
        self, spark: SparkSession, root: str, clock: Callable[[], datetime] = utc_now
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock

        # Partition by ID first so that a merge lists only the ID ranges in its batch.
        order_levels = by_id("order_id"), by_month("sold_at"), by_month("ingested_at")
        batch_level = by_range("batch_no", bits=0)
        batch_no_fields = [schemas.EXTRACT["batch_no"]]

        self.topic = FileTopic(
            self.table("topics/orders", schemas.MESSAGES, OFFSET_RANGES)
        )
        self.archived_messages = self.table(
            "archive/topic",
            schemas.MESSAGES,
            by_day("published_at"),
            hidden=_ORIGIN_FIELDS,
        )
        self.events = self.table(
            "raw/orders_events",
            schemas.EVENTS,
            by_day("created_at"),
            hidden=_BATCH_FIELDS,
        )
        self.archived_events = self.table(
            "archive/events",
            schemas.EVENTS,
            by_day("created_at"),
            hidden=_ORIGIN_FIELDS,
        )
        self.staged_orders = self.table(
            "staging/orders_stg", schemas.ANALYTICS, batch_level, hidden=batch_no_fields
        )
        self.fit_orders = self.table("staging/fit_orders", schemas.ANALYTICS)
        self.customers = self.table(
            "prod/customers", schemas.CUSTOMERS, by_id("customer_id")
        )
        self.inventory = self.table(
            "prod/inventory", schemas.INVENTORY, by_id("product_id")
        )
        self.orders = self.table(
            "prod/orders",
            schemas.ORDERS,
            *order_levels,
            hidden=schemas.ARRIVAL,
            gather=True,
        )
        self.analytics = self.table(
            "prod/orders_analytics", schemas.ANALYTICS, by_id("order_id")
        )
        self.sales = self.table(
            "prod/sales", schemas.SALES, batch_level, hidden=batch_no_fields
        )
        self.rebuilt_orders = self.table(
            "prod/rebuilt_orders", make_schema(*schemas.ORDERS, field("layout", TEXT))
        )
        self.task_runs = self.table(
            "ops/task_runs", schemas.TASK_RUNS, by_day("scheduled_time")
        )
        self.consumer_batches = self.table(
            "ops/consumer_batches", schemas.CONSUMER_BATCHES, by_day("committed_at")
        )

        self.rejected_lines = self.quarantine("lines", schemas.DELIVERED_LINES)
        self.rejected_events = self.quarantine("events", schemas.EVENTS)
        self.rejected_extract_rows = self.quarantine("extract_rows", schemas.EXTRACT)
        self.unfit_orders = self.quarantine("unfit_orders", schemas.ANALYTICS)
        self.removed_orders = self.table(
            "quarantine/removed_orders",
            make_schema(*schemas.ORDERS, field("copies", LONG)),
        )

    def tables(self) -> dict[str, Table]:
        """Return the shared tables, keyed by attribute name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def exists(self) -> bool:
        """Return whether any job has written topic, raw or production data under the root directory."""
        return bool(
            FileSystem(self.spark, self.root).glob(f"{self.root}/{{topics,raw,prod}}")
        )

    def table(
        self,
        name: str,
        schema: StructType,
        *levels: PartitionLevel,
        hidden: Sequence[StructField] = (),
        gather: bool = False,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            *levels,
            hidden=hidden,
            gather=gather,
        )

    def quarantine(
        self, name: str, schema: StructType, hidden: Sequence[StructField] = ()
    ) -> Table:
        """Return a quarantine table for rejected rows, with an added ``reason`` column."""
        return self.table(
            f"quarantine/{name}",
            make_schema(*schema, field("reason", TEXT)),
            hidden=hidden,
            gather=True,
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint directory of a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def followers(self, table: Table) -> list[IncrementalReader]:
        """Return a reader for each streaming job that has ever started consuming the table."""
        readers = [
            IncrementalReader(table.folder, checkpoint)
            for checkpoint in table.folder.files.glob(self.checkpoint("*"))
        ]
        return [reader for reader in readers if reader.has_begun()]
