"""Snapshot table for the sales dashboard."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import midnight_before
from ordermill.operators import sales
from ordermill.operators.frames import union_with_labels
from ordermill.schemas import DATE, LONG, MONEY, TEXT, TIME, field, make_schema
from ordermill.sources.warehouse import Warehouse

RANGE_DAYS = {"24h": 1, "7d": 7, "30d": 30}

_SNAPSHOT_SCHEMA = make_schema(
    field("panel", TEXT),
    field("position", LONG),
    field("order_id", LONG),
    field("product_id", LONG),
    field("product_name", TEXT),
    field("customer_name", TEXT),
    field("sold_at", TIME),
    field("order_date", DATE),
    field("quantity", LONG),
    field("order_count", LONG),
    field("revenue", MONEY),
    field("unique_customers", LONG),
    field("unique_products", LONG),
)
_COLUMN_RENAMES = {
    "total_orders": "order_count",
    "total_quantity": "quantity",
    "total_revenue": "revenue",
    "total_amount": "revenue",
    "daily_revenue": "revenue",
}


def publish_snapshot(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    time_range: str = "7d",
    read_since: Callable[[str, datetime], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite the snapshot table with the four dashboard panels and return its contents.

    ``kpis`` and ``top_products`` cover all time; ``recent_orders`` and ``daily_orders`` cover ``time_range``. All panels
    are written atomically to one table, so readers always see a consistent snapshot. Pass the orders table's
    ``read_since`` method to prune older files for the time-range panels.
    """
    if time_range not in RANGE_DAYS:
        raise ValueError(
            f"the range must be one of {', '.join(RANGE_DAYS)}, not {time_range!r}"
        )
    days = RANGE_DAYS[time_range]
    recent_df = (
        read_since("sold_at", midnight_before(as_of, days)) if read_since else orders
    )
    day_number = F.row_number().over(Window.orderBy("order_date"))
    panels = {
        "kpis": sales.kpis(orders).withColumn("position", F.lit(1)),
        "top_products": sales.top_products(orders, inventory),
        "recent_orders": sales.recent_orders(
            recent_df, customers, inventory, as_of, hours=24 * days
        ),
        "daily_orders": sales.daily_orders(recent_df, as_of, days).withColumn(
            "position", day_number
        ),
    }
    snapshot = warehouse.table("marts/dashboard", _SNAPSHOT_SCHEMA)
    snapshot.replace(
        union_with_labels(
            "panel",
            {
                name: df.withColumnsRenamed(_COLUMN_RENAMES)
                for name, df in panels.items()
            },
        )
    )
    return snapshot.read()
