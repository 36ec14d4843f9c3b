"""Ingestion checks. Each returns one row of metrics with a ``status``: PASS, WARN, FAIL or ERROR.

The checks read different columns, so running them all scans each column of a table once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import in_last_hours
from ordermill.operators.frames import combine_single_rows
from ordermill.operators.keys import find_duplicate_keys
from ordermill.operators.monitoring import latest_task_runs
from ordermill.operators.quality import PAYLOAD_RULES, flag_payloads
from ordermill.operators.sales import kpis

MERGE_TASK = "INGEST_ORDERS_TASK"


def check_counts(
    events: DataFrame, orders: DataFrame, row_counts: tuple[int, int] | None = None
) -> DataFrame:
    """Fail if the typed table has more rows than its raw source table.

    Pass precomputed event and order counts as ``row_counts`` to avoid rescanning the tables.
    """
    if row_counts is None:
        counts = combine_single_rows(
            _count_rows(events, "raw_count"), _count_rows(orders, "prod_count")
        )
    else:
        single_row = events.sparkSession.range(1, numPartitions=1)
        counts = single_row.select(*[F.lit(n).cast("bigint") for n in row_counts]).toDF(
            "raw_count", "prod_count"
        )
    difference = F.col("raw_count") - F.col("prod_count")
    return _with_status(counts.withColumn("difference", difference), difference >= 0)


def check_duplicates(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Fail on duplicate event or order ids. The metrics count duplicated ids, not their extra rows."""
    counts = combine_single_rows(
        _count_rows(find_duplicate_keys(events, "event_id"), "raw_duplicates"),
        _count_rows(find_duplicate_keys(orders, "order_id"), "prod_duplicates"),
    )
    return _with_status(counts, F.col("raw_duplicates") + F.col("prod_duplicates") == 0)


def check_quality(events: DataFrame) -> DataFrame:
    """Fail if any event violates a payload rule. ``issues`` lists the violation count for each rule."""
    counts = {issue: F.count_if(flag) for flag, issue in PAYLOAD_RULES.items()}
    issues = [
        F.struct(F.lit(issue).alias("issue_type"), count.alias("issue_count"))
        for issue, count in counts.items()
    ]
    metrics = flag_payloads(events).agg(
        F.array(*issues).alias("issues"), sum(counts.values()).alias("total_issues")
    )
    return _with_status(metrics, F.col("total_issues") == 0)


def check_activity(events: DataFrame, as_of: datetime) -> DataFrame:
    """Warn if no events were ingested in the last hour."""
    metrics = _count_rows(
        events.filter(in_last_hours("created_at", 1, as_of)), "events_last_hour"
    )
    return _with_status(metrics, F.col("events_last_hour") > 0, otherwise="WARN")


def check_task(task_runs: DataFrame, task_name: str = MERGE_TASK) -> DataFrame:
    """Fail unless the task's latest run succeeded. Report ERROR if the task has never run."""
    latest_run = latest_task_runs(task_runs.filter(F.col("task_name") == task_name))
    run = latest_run.selectExpr(
        "task_state AS state",
        "last_scheduled",
        "last_completed",
        "error_message",
        "status",
    )
    return combine_single_rows(run).fillna({"status": "ERROR"})


def check_backlog(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Warn if the typed table lags behind the raw table, or has rows while the raw table is empty."""
    metrics = combine_single_rows(
        events.agg(
            F.count("*").alias("raw_count"), F.max("created_at").alias("last_raw_event")
        ),
        orders.agg(
            F.count("*").alias("prod_count"),
            F.max("ingested_at").alias("last_processed_order"),
        ),
    )
    raw = F.col("raw_count")
    prod = F.col("prod_count")
    result = _with_status(
        metrics, (raw <= prod) & ((raw > 0) | (prod == 0)), otherwise="WARN"
    )
    backlog = F.greatest(raw - prod, F.lit(0)).alias("waiting")
    return result.select(
        raw, prod, backlog, "status", "last_raw_event", "last_processed_order"
    )


def build_summary(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with both layers' row counts and the sales KPIs, without a status column."""
    sales = kpis(orders).select(
        F.col("total_orders").alias("prod_orders"),
        "unique_customers",
        "unique_products",
        F.zeroifnull("total_revenue").alias("total_revenue"),
    )
    return combine_single_rows(_count_rows(events, "raw_events"), sales)


def _count_rows(df: DataFrame, output_col: str) -> DataFrame:
    return df.agg(F.count("*").alias(output_col))


def _with_status(
    metrics: DataFrame, pass_condition: Column, otherwise: str = "FAIL"
) -> DataFrame:
    return metrics.withColumn(
        "status", F.when(pass_condition, "PASS").otherwise(otherwise)
    )
