"""A stored daily revenue table that is refreshed from newly ingested orders only."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_literal
from ordermill.operators.sales import daily_totals
from ordermill.schemas import DATE, LONG, MONEY, TIME, field, make_schema
from ordermill.sources.warehouse import Warehouse

_DAILY_REVENUE_SCHEMA = make_schema(
    field("order_date", DATE),
    field("order_count", LONG),
    field("daily_revenue", MONEY),
    field("added_orders", LONG),
    field("added_revenue", MONEY),
    field("covered_until", TIME),
)


class DailyRevenue:
    """Order count and revenue per sale date.

    Every write stores a watermark in its rows: the ingestion time up to which the table is complete. The aggregates and
    watermark are committed atomically, so a failure cannot make a refresh double-count an order. This assumes an
    append-only orders table with increasing ingestion times; call ``rebuild`` after upserts or a repair.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._days = warehouse.table("marts/daily_revenue", _DAILY_REVENUE_SCHEMA)
        self._clock = warehouse.clock

    def rebuild(self, orders: DataFrame, until: datetime) -> None:
        """Recompute the table from orders whose ingestion time is null or before ``until``."""
        eligible_df = orders.filter(
            F.isnull("ingested_at") | (F.col("ingested_at") < timestamp_literal(until))
        )
        refresh_columns = {
            "added_orders": F.lit(0),
            "added_revenue": F.lit(0),
            "covered_until": timestamp_literal(until),
        }
        self._days.replace(daily_totals(eligible_df).withColumns(refresh_columns))

    def covered_until(self) -> datetime | None:
        """Return the ingestion-time watermark that the next refresh resumes from, or None before the first write."""
        return self._days.read().agg(F.max("covered_until")).first()[0]

    def refresh(self, orders: DataFrame, until: datetime | None = None) -> None:
        """Add orders ingested since the watermark, including late-arriving ones, and upsert only the affected dates.

        Orders ingested at or after ``until`` (default: now) are deferred to a later refresh, so a future-dated order
        cannot advance the watermark past orders that have not arrived yet.
        """
        existing_df = self._days.read()
        watermark = self.covered_until()
        ingested_at = F.col("ingested_at")
        eligible_df = orders.filter(
            F.isnull(ingested_at)
            | (ingested_at < timestamp_literal(until or self._clock()))
        )
        new_orders_df = (
            eligible_df
            if watermark is None
            else eligible_df.filter(ingested_at >= timestamp_literal(watermark))
        )
        delta_df = daily_totals(new_orders_df, F.max("ingested_at")).toDF(
            "order_date", "added_orders", "added_revenue", "newest"
        )
        # The unpartitioned window is cheap because there is only one row per sale date.
        max_ingested_at = F.coalesce(
            F.max("newest").over(Window.partitionBy()), timestamp_literal(datetime.min)
        )
        affected_df = delta_df.join(
            existing_df.select("order_date", "order_count", "daily_revenue"),
            "order_date",
            "left",
        )
        updated_columns = {
            "order_count": F.zeroifnull("order_count") + F.col("added_orders"),
            "daily_revenue": F.zeroifnull("daily_revenue") + F.col("added_revenue"),
            "covered_until": max_ingested_at + F.expr("INTERVAL 1 MICROSECOND"),
        }
        self._days.upsert(affected_df.withColumns(updated_columns), ["order_date"])

    def read(self) -> DataFrame:
        """Return each date's totals and the amounts added by the latest refresh."""
        daily_df = self._days.read()
        in_latest_refresh = (
            F.col("covered_until") == daily_df.agg(F.max("covered_until")).scalar()
        )
        delta_columns = {
            name: F.when(in_latest_refresh, F.col(name)).otherwise(0)
            for name in ("added_orders", "added_revenue")
        }
        return daily_df.withColumns(delta_columns).drop("covered_until")
