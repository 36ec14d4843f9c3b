"""Run the ingestion stages in sequence. Each has its own checkpoint, so a rerun resumes where it left off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.jobs.validation import Report, validate
from ordermill.operators.events import INTERLEAVED_ORDER
from ordermill.operators.frames import combine_single_rows
from ordermill.schemas import MONEY
from ordermill.sources.parquet import Source
from ordermill.sources.topics import Topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.consumer import Consumer
from ordermill.streaming.merge_task import MergeTask
from ordermill.streaming.replay import Replay


def ingest_files(
    warehouse: Warehouse, source: Source, topic: Topic, max_files: int | None = None
) -> None:
    """Ingest order CSV files into the orders table via the topic and the raw table."""
    Replay(warehouse, source, topic, max_files).drain()
    Consumer(warehouse, topic).drain()
    MergeTask(warehouse, order=INTERLEAVED_ORDER).drain()


def validate_warehouse(warehouse: Warehouse) -> Report:
    """Validate the warehouse tables as of the current time and save the report in the ``reports`` directory."""
    readers = [
        table.read_existing
        for table in (warehouse.events, warehouse.orders, warehouse.task_runs)
    ]
    return validate(
        warehouse.spark, *readers, warehouse.clock(), f"{warehouse.root}/reports"
    )


def ingest_and_report(warehouse: Warehouse, topic: Topic) -> DataFrame:
    """Drain the topic, merge and validate, then return a single row of per-stage row counts and KPIs.

    The KPIs are reused from the validation report, which computes them from the persisted orders table.
    """
    warehouse.events.create()
    warehouse.orders.create()
    consumer = Consumer(warehouse, topic).drain()
    MergeTask(warehouse, order=INTERLEAVED_ORDER).drain()
    report = validate_warehouse(warehouse)
    summary = report.content["summary"]
    duplicate_check = report.content["checks"]["duplicates"]
    if "ERROR" in (summary.get("status"), duplicate_check["status"]):
        raise RuntimeError(f"the written tables cannot be read; see {report.path}")

    message_counts_df = consumer.totals().agg(
        F.zeroifnull(F.sum("received")).alias("received"),
        F.zeroifnull(F.sum("processed")).alias("landed"),
    )
    kpi_columns = {
        "total_orders": F.lit(summary["prod_orders"]).cast("bigint"),
        "total_revenue": F.lit(summary["total_revenue"]).cast(MONEY),
        "unique_customers": F.lit(summary["unique_customers"]).cast("bigint"),
        "unique_products": F.lit(summary["unique_products"]).cast("bigint"),
        "duplicate_orders": F.lit(duplicate_check["prod_duplicates"]).cast("bigint"),
    }
    rejected_count_df = warehouse.rejected_events.read().agg(
        F.count("*").alias("unusable")
    )
    inserted_count_df = warehouse.orders.read_appended().agg(
        F.count("*").alias("inserted")
    )
    valid_count = (F.col("landed") - F.col("unusable")).alias("usable")
    stage_counts_df = combine_single_rows(
        message_counts_df, rejected_count_df, inserted_count_df
    ).select("received", "landed", valid_count, "inserted")
    return stage_counts_df.withColumns(kpi_columns)
