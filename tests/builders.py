"""Builders for small, synthetic test data."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordermill.sources.files import FileSystem
from ordermill.sources.table import Table

NOW = datetime(2025, 9, 1, 12)
SOLD = datetime(2025, 8, 1, 9, 30)


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after a base time of one hour before ``NOW``."""
    return NOW - timedelta(hours=1) + timedelta(seconds=seconds)


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [(column.name, to_arrow_type(column.dataType)) for column in schema]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset, for order-insensitive comparisons that preserve duplicates."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def order(
    order_id,
    product=1000,
    customer=1,
    quantity=1,
    price="10.00",
    sold_at=SOLD,
    ingested_at=None,
) -> tuple:
    return (order_id, product, customer, quantity, Decimal(price), sold_at, ingested_at)


def make_payload(order_id, **overrides) -> str:
    record = {
        "id": order_id,
        "product_id": 1000,
        "customer_id": 1,
        "quantity": 1,
        "unit_price": 10,
    }
    record |= {"sold_at": f"{SOLD.isoformat()}Z", **overrides}
    return json.dumps(
        {
            "event_type": "order_created",
            "timestamp": f"{time_at(0).isoformat()}+00:00",
            "order": record,
        }
    )


def make_event(
    offset: int, payload: str, created_at: datetime | None = NOW, partition: int = 0
) -> tuple:
    return (
        f"event-{partition}-{offset}",
        "order_created",
        payload,
        created_at,
        partition,
        offset,
    )


def message(
    offset: int,
    value: str | bytes | None = "{}",
    key="1",
    published_at=NOW,
    partition: int = 0,
) -> tuple:
    return (
        partition,
        offset,
        key,
        value.encode() if isinstance(value, str) else value,
        published_at,
    )


@contextmanager
def crash_before_commit(table_name: str, after_renames: int = 0) -> Iterator[None]:
    """Inject a failure into the table's commit after ``after_renames`` renames, and assert that the block raises it."""
    original_rename = FileSystem.rename
    rename_counter = count()

    def failing_rename(self: FileSystem, source: str, target: str) -> None:
        if (
            f"/{table_name}/" in f"{target}/"
            and "/_staging/" not in target
            and next(rename_counter) >= after_renames
        ):
            raise OSError("crash made up for the test")
        original_rename(self, source, target)

    with patch.object(FileSystem, "rename", failing_rename), pytest.raises(
        Exception, match="crash made up"
    ):
        yield


@contextmanager
def rows_read(table: Table) -> Iterator[Accumulator]:
    """Count the rows that Spark tasks read from a table within the block, across all scans."""
    counter = table.spark.sparkContext.accumulator(0)
    scan = table.scan

    def count_row() -> bool:
        counter.add(1)
        return True

    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    with patch.object(
        table,
        "scan",
        lambda paths, hidden=False: scan(paths, hidden).where(count_row_udf()),
    ):
        yield counter
