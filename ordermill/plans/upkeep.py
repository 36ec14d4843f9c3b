"""Live warehouse maintenance: partition layout, backlog processing, archival and recovery."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_literal
from ordermill.jobs.archive import archive_events
from ordermill.jobs.recovery import recover
from ordermill.operators.checks import MERGE_TASK
from ordermill.operators.events import filter_inserted_events
from ordermill.operators.frames import union_with_labels
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.reconcile import POSITION_COLUMNS
from ordermill.plans.trial import (
    EXPORTED_AT,
    create_populated_warehouse,
    exported_topic,
    register_trial_warehouse,
    create_trial_warehouse,
)
from ordermill.sources.dataset import Dataset
from ordermill.streaming.consumer import Consumer
from ordermill.streaming.merge_task import MergeTask


def layout_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its data file path, after partitioning by id, sale month and ingestion month."""
    warehouse = create_populated_warehouse(
        spark, data_dir, "prod_orders", "orders_events"
    )
    register_trial_warehouse(warehouse)
    return warehouse.orders.read().withColumn("data_file", F.col("_metadata.file_path"))


def stream_bounded_catchup(
    spark: SparkSession, data_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Return the batch in which each message is landed or rejected. Batch size defaults to a fifth of the topic."""
    topic = exported_topic(spark, data_dir)
    batch_size = max_messages or max(10, ceil(topic.read().count() / 5))
    consumer = Consumer(
        create_trial_warehouse(spark), topic, max_messages=batch_size
    ).drain()
    first_position = F.min(F.struct("first_offset", "topic_partition")).alias("start")
    batch_starts = consumer.batches.read().groupBy("batch").agg(first_position)
    # The unpartitioned window is safe because its input has only one row per batch.
    batch_numbers = batch_starts.select(
        "batch",
        F.row_number().over(Window.orderBy("start")).cast("bigint").alias("batch_no"),
    )
    return skew_aware_join(consumer.outcomes(), batch_numbers, "batch").select(
        *POSITION_COLUMNS, "outcome", "batch_no"
    )


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events pending merge, treating those landed by the last successful merge run as consumed."""
    raw_events, task_runs = Dataset(spark, data_dir).read("orders_events", "task_runs")
    successful_runs = task_runs.filter(
        (F.col("task_name") == MERGE_TASK) & (F.col("state") == "SUCCEEDED")
    )
    last_run_time = successful_runs.agg(F.max("scheduled_time")).first()[0]
    landed_by_last_run = (
        (F.col("created_at") <= timestamp_literal(last_run_time)).eqNullSafe(True)
        if last_run_time
        else F.lit(False)
    )

    warehouse = create_trial_warehouse(spark)
    warehouse.events.append(raw_events.filter(landed_by_last_run))
    merge_task = MergeTask(warehouse).drain()
    warehouse.events.append(raw_events.filter(~landed_by_last_run))
    return merge_task.waiting()


def archive_raw_events(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Archive consumed raw events older than seven days and return every event with its storage location."""
    warehouse = create_populated_warehouse(
        spark, data_dir, "orders_events", as_of=as_of
    )
    archive_events(
        warehouse,
        as_of,
        keep_days=7,
        waiting=filter_inserted_events(Dataset(spark, data_dir)["orders_stream"]),
    )
    all_events = union_with_labels(
        "stored_in",
        {"live": warehouse.events.read(), "archive": warehouse.archived_events.read()},
    )
    return all_events.select(*warehouse.events.schema.names, "stored_in")


def recover_and_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Audit row counts and gaps before recovery, after landing lost messages and after merging skipped orders."""
    warehouse = create_populated_warehouse(
        spark,
        data_dir,
        "orders_events",
        "prod_orders",
        "customers",
        "inventory",
        as_of=as_of,
    )
    register_trial_warehouse(warehouse)
    return recover(warehouse, exported_topic(spark, data_dir))
