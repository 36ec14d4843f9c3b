"""Read-only access to the shop's tables, in an export or in a live warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.sources.parquet import ParquetSource
from ordermill.sources.table import Table
from ordermill.sources.warehouse import Warehouse

TABLES = {
    "customers": schemas.CUSTOMERS,
    "inventory": schemas.INVENTORY,
    "prod_orders": schemas.ORDERS,
    "topic_messages": schemas.MESSAGES,
    "consumer_commits": schemas.COMMITS,
    "orders_events": schemas.EVENTS,
    "orders_stream": schemas.EVENT_CHANGES,
    "task_runs": schemas.TASK_RUNS,
    "orders_extract": schemas.EXTRACT,
    "orders_analytics": schemas.ANALYTICS,
    "csv_lines": schemas.DELIVERED_LINES,
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables from a warehouse root, or from an export that stores each of ``TABLES`` as ``<name>.parquet``.

    ``dataset[name]`` reads a table. A warehouse has every table except the external inputs and the change feed.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.source(name).read()

    def names(self) -> list[str]:
        """List the names of the tables that exist in the directory."""
        return [name for name in TABLES if self.source(name).location()]

    def read(self, *table_names: str) -> list[DataFrame]:
        return [self[name] for name in table_names]

    def star(self, sold_since: datetime | None = None) -> list[DataFrame]:
        """Read the star schema: orders (optionally filtered by ``sold_since``), customers and inventory."""
        orders_source = self.source("prod_orders")
        orders = (
            orders_source.read_since("sold_at", sold_since)
            if sold_since
            else orders_source.read()
        )
        return [orders, *self.read("customers", "inventory")]

    def source(self, name: str) -> ParquetSource | Table:
        return self._live_tables.get(name) or ParquetSource(
            self.spark, f"{self.folder}/{name}.parquet", TABLES[name]
        )

    def delivered_lines(self, entity: str) -> ParquetSource:
        """Return a source of the incoming CSV lines for ``orders``, ``customers`` or ``inventory``."""
        path = f"{self.folder}/csv_lines.parquet"
        return ParquetSource(
            self.spark, path, TABLES["csv_lines"], F.col("entity") == entity
        )

    @cached_property
    def _live_tables(self) -> dict[str, Table]:
        warehouse = Warehouse(self.spark, self.folder)
        return live_tables(warehouse) if warehouse.exists() else {}


def live_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Map export table names to the corresponding warehouse tables."""
    return {
        "customers": warehouse.customers,
        "inventory": warehouse.inventory,
        "prod_orders": warehouse.orders,
        "topic_messages": warehouse.topic.log,
        "consumer_commits": warehouse.consumer_batches,
        "orders_events": warehouse.events,
        "task_runs": warehouse.task_runs,
        "orders_analytics": warehouse.analytics,
    }
