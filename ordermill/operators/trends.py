"""Time series metrics for revenue and late-arriving orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.functions.money import safe_divide, revenue
from ordermill.functions.times import date_of
from ordermill.operators.sales import daily_totals

# Exclusive upper bounds. Each delay is assigned to the first matching bucket.
LATENESS_BUCKETS = {
    "early": timedelta(0),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(days=7),
    "month": timedelta(days=30),
}


def revenue_trend(orders: DataFrame) -> DataFrame:
    """The daily revenue curve with quiet days filled in, weekly and cumulative totals, and week-on-week change.

    The windows see one row per calendar day, however many orders there are.
    """
    date_window = Window.orderBy("order_date")
    days_to_next = F.coalesce(
        F.datediff(F.lead("order_date").over(date_window), "order_date"), F.lit(1)
    )
    sale_days = daily_totals(orders).withColumn("days_to_next", days_to_next)
    all_days = sale_days.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("days_to_next") - 1))
    )
    has_sales = F.col("step") == 0
    daily_series = all_days.select(
        F.date_add("order_date", "step").alias("order_date"),
        F.when(has_sales, F.col("order_count")).otherwise(0).alias("order_count"),
        F.when(has_sales, F.col("daily_revenue")).otherwise(0).alias("revenue"),
    )
    prior_week_revenue = F.lag("revenue", 7).over(date_window)
    return daily_series.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rowsBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(date_window),
            "week_change": safe_divide(
                F.col("revenue") - prior_week_revenue, prior_week_revenue
            ),
        }
    )


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Summarize order count, revenue and affected sale dates by ingestion date and lateness bucket."""
    bounds = {
        name: F.make_dt_interval(secs=F.lit(int(bound.total_seconds())))
        for name, bound in LATENESS_BUCKETS.items()
    }
    lateness = first_matching_label(
        {name: F.col("delay") < bound for name, bound in bounds.items()}, "older"
    )
    ingested = orders.filter(F.isnotnull("ingested_at")).withColumn(
        "delay", F.col("ingested_at") - F.col("sold_at")
    )
    return ingested.groupBy(
        date_of("ingested_at").alias("ingest_date"), lateness.alias("lateness")
    ).agg(
        F.count("*").alias("order_count"),
        revenue().alias("revenue"),
        F.count_distinct(date_of("sold_at")).alias("sale_dates"),
        F.min("sold_at").alias("oldest_sale"),
    )
