"""Approximate aggregations that use mergeable, bounded-size sketches to avoid shuffling entire columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ordermill.functions.money import line_total
from ordermill.functions.times import date_of, seconds_between
from ordermill.operators.joins import estimate_frequent_values
from ordermill.operators.reconcile import POSITION_COLUMNS, select_landed_offsets
from ordermill.operators.sales import with_category
from ordermill.schemas import DATE, LONG, field, make_schema

DAILY_SKETCHES = make_schema(
    field("order_date", DATE),
    field("order_count", LONG),
    field("customers", BinaryType()),
    field("products", BinaryType()),
)

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def daily_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and HyperLogLog sketches of customer and product IDs for each sale date."""
    return orders.groupBy(date_of("sold_at").alias("order_date")).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        F.hll_sketch_agg("product_id", _HLL_LG_CONFIG_K).alias("products"),
    )


def rolling_uniques(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return order counts and approximate distinct customers and products for windows ending on each sale date."""
    exploded = sketches.withColumn("range_days", F.explode(F.lit(list(window_days))))
    exploded = exploded.withColumn(
        "days_on", F.explode(F.sequence(F.lit(0), F.col("range_days") - 1))
    )
    windows = exploded.groupBy(
        F.date_add("order_date", "days_on").alias("order_date"),
        F.col("range_days").cast("bigint").alias("range_days"),
    )
    merged = windows.agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("unique_products"),
        (F.min("days_on") == 0).alias("ends_on_sale_date"),
    )
    return merged.filter("ends_on_sale_date").drop("ends_on_sale_date")


def latency_percentiles(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return median and tail latency from publish to first ingestion, in microseconds, by publish date and partition."""
    first_ingested = (
        select_landed_offsets(events)
        .dropna()
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("created_at").alias("landed_at"))
    )
    latency_micros = (
        seconds_between(F.col("published_at"), F.col("landed_at")) * 1_000_000
    ).cast("bigint")
    latencies = messages.join(first_ingested, POSITION_COLUMNS).withColumn(
        "delay", latency_micros
    )
    return latencies.groupBy(
        date_of("published_at").alias("publish_date"), "topic_partition"
    ).agg(
        F.count("*").alias("messages"),
        *_quantiles(
            "delay", {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
        ),
        F.max("delay").alias("max_micros"),
    )


def order_value_quantiles(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact minimum and maximum of line totals for each category."""
    order_values = with_category(
        orders.select("product_id", "quantity", "unit_price"), inventory
    )
    order_values = order_values.withColumn("value", line_total())
    return order_values.groupBy("category").agg(
        F.count("*").alias("order_count"),
        F.min("value").alias("min_value"),
        *_quantiles("value", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}),
        F.max("value").alias("max_value"),
    )


def find_heavy_hitters(df: DataFrame, column: str) -> DataFrame:
    """Return a column's frequent values: all that occur in at least 1% of non-null rows, and none below 0.5%."""
    return estimate_frequent_values(df, column, share=0.0075).select(
        F.lit(column).alias("key_name"),
        F.col("item").cast("string").alias("key_value"),
        F.col("count").alias("estimated_rows"),
        "total_rows",
    )


def _quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return named quantiles from one sketch. It stores doubles, so results are clamped to the exact min and max."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [
        F.least(F.greatest(estimates[index], F.min(column)), F.max(column)).alias(name)
        for index, name in enumerate(probabilities)
    ]
