"""Schemas for the shop's tables and files.

Parquet does not enforce constraints, so they are declared on the fields here and enforced by
``ordermill.operators.constraints``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
TOTAL = DecimalType(12, 2)
MONEY = DecimalType(38, 2)

# Sentinel column default that resolves to the load timestamp.
NOW = "now"


def field(
    name: str, data_type: DataType, required: bool = False, **constraints: int | str
) -> StructField:
    """Build a schema field. ``constraints`` may include ``max_length`` and ``default``."""
    return StructField(name, data_type, nullable=not required, metadata=constraints)


def make_schema(*fields: StructField) -> StructType:
    """Build a schema from the given fields."""
    return StructType(list(fields))


CUSTOMERS_CSV = make_schema(
    field("customer_id", LONG, required=True),
    field("name", TEXT, required=True, max_length=255),
    field("email", TEXT, required=True, max_length=255),
    field("city", TEXT, max_length=255),
    field("channel", TEXT, max_length=50),
)
INVENTORY_CSV = make_schema(
    field("product_id", LONG, required=True),
    field("product_name", TEXT, required=True, max_length=255),
    field("category", TEXT, max_length=100),
    field("unit_price", PRICE, required=True),
    field("stock_quantity", LONG, default=0),
)
ORDER_VALUES = make_schema(
    field("product_id", LONG, required=True),
    field("customer_id", LONG, required=True),
    field("quantity", LONG, required=True),
    field("unit_price", PRICE, required=True),
    field("sold_at", TIME, required=True),
)
# Order schema in CSV files and JSON events; in tables, the key is named order_id.
ORDER_RECORD = make_schema(field("id", LONG, required=True), *ORDER_VALUES)
CSV_RECORDS = {
    "customers": CUSTOMERS_CSV,
    "inventory": INVENTORY_CSV,
    "orders": ORDER_RECORD,
}

_AUDIT_TIMES = (
    field("created_at", TIME, default=NOW),
    field("updated_at", TIME, default=NOW),
)
CUSTOMERS = make_schema(*CUSTOMERS_CSV, *_AUDIT_TIMES)
INVENTORY = make_schema(*INVENTORY_CSV, *_AUDIT_TIMES)
ORDERS = make_schema(
    field("order_id", LONG, required=True),
    *ORDER_VALUES,
    field("ingested_at", TIME, default=NOW),
)

LINES = make_schema(
    field("file_name", TEXT), field("line_no", LONG), field("line_text", TEXT)
)
DELIVERED_LINES = make_schema(*LINES, field("entity", TEXT))

MESSAGES = make_schema(
    field("topic_partition", LONG, required=True),
    field("topic_offset", LONG, required=True),
    field("msg_key", TEXT),
    field("msg_value", BinaryType()),
    field("published_at", TIME, required=True),
)
COMMITS = make_schema(
    field("group_id", TEXT, required=True),
    field("topic_partition", LONG, required=True),
    field("committed_offset", LONG, required=True),
    field("committed_at", TIME, required=True),
)
EVENTS = make_schema(
    field("event_id", TEXT, required=True, max_length=36),
    field("event_type", TEXT, required=True, max_length=50),
    field("payload", TEXT, required=True),
    field("created_at", TIME, default=NOW),
    field("source_partition", LONG),
    field("source_offset", LONG),
)
CONSUMER_COUNTS = ("received", "processed", "failed", "value_bytes")
CONSUMER_BATCHES = make_schema(
    *COMMITS,
    field("batch", TEXT),
    *[field(name, LONG) for name in (*CONSUMER_COUNTS, "first_offset")],
)
# Lineage columns identifying an order's source event. All are null for orders that were not loaded from an event.
ARRIVAL = make_schema(
    field("created_at", TIME),
    EVENTS["source_partition"],
    EVENTS["source_offset"],
    field("payload_hash", LONG),
)
EVENT_CHANGES = make_schema(
    *EVENTS, field("change_action", TEXT), field("is_update", BooleanType())
)
TASK_RUNS = make_schema(
    field("task_name", TEXT, required=True),
    field("state", TEXT, required=True),
    field("scheduled_time", TIME, required=True),
    field("completed_time", TIME),
    field("error_message", TEXT),
)

EXTRACT = make_schema(
    field("row_id", LONG, required=True),
    field("batch_no", LONG, required=True),
    field("id", LONG),
    field("product_id", LONG),
    field("customer_id", LONG),
    field("quantity", TEXT),
    field("unit_price", TEXT),
    field("order_total", TEXT),
    field("sold_at", TEXT),
)
ANALYTICS = make_schema(
    field("order_id", LONG),
    field("customer_id", LONG),
    field("product_id", LONG),
    field("quantity", LONG),
    field("unit_price", PRICE),
    field("order_total", TOTAL),
    field("sold_at", TIME),
)
SALES = make_schema(*ANALYTICS, field("_ingested_at", TIME, default=NOW))
