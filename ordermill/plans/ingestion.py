"""Queries for each stage of order ingestion: CSV files, topic, raw table and orders table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.jobs import chain
from ordermill.jobs.exports import backfill_topic
from ordermill.operators import documents, events
from ordermill.operators.csv_records import LINE_ORDER, enforce_constraints, parse_lines
from ordermill.operators.events import ORDER_COLUMNS
from ordermill.operators.frames import union_by_name
from ordermill.operators.reconcile import POSITION_COLUMNS
from ordermill.plans.trial import (
    EXPORTED_AT,
    create_populated_warehouse,
    exported_topic,
    create_trial_warehouse,
)
from ordermill.schemas import CSV_RECORDS, EVENTS, LINES, ORDER_RECORD
from ordermill.sources.dataset import Dataset
from ordermill.streaming.consumer import Consumer, get_group_offsets
from ordermill.streaming.merge_task import MergeTask, UpsertTask
from ordermill.streaming.replay import Replay


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order CSV lines into typed records and flag malformed ones."""
    records = parse_lines(
        Dataset(spark, data_dir).delivered_lines("orders").read(), ORDER_RECORD
    )
    return records.select(
        *LINE_ORDER, *ORDER_RECORD.names, F.isnotnull("reason").alias("is_malformed")
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all input CSV files in a dry run and return each rejected line with its reason."""
    dataset = Dataset(spark, data_dir)
    records = union_by_name(
        enforce_constraints(
            parse_lines(dataset.delivered_lines(entity).read(), record_spec),
            record_spec,
        )
        for entity, record_spec in CSV_RECORDS.items()
    )
    return records.filter(F.isnotnull("reason")).select(
        "entity", *LINES.names, "reason"
    )


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order files to the topic and return the decoded messages."""
    warehouse = create_trial_warehouse(spark)
    Replay(
        warehouse, Dataset(spark, data_dir).delivered_lines("orders"), warehouse.topic
    ).drain()
    published = events.decode_orders(warehouse.topic.read())
    return published.select("msg_key", "topic_partition", "event_type", *ORDER_COLUMNS)


def event_encode(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Backfill the topic from the orders table and return the published messages."""
    warehouse = create_trial_warehouse(spark, as_of)
    backfill_topic(Dataset(spark, data_dir)["prod_orders"], warehouse.topic, as_of)
    published = events.decode_orders(warehouse.topic.read())
    return published.select(
        "msg_key", F.col("msg_value").cast("string"), *ORDER_COLUMNS
    )


def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each message for the required event envelope fields."""
    return events.check_envelopes(Dataset(spark, data_dir)["topic_messages"])


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the raw table with each payload's unparsed ``sold_at`` string."""
    raw = documents.with_document(
        _drained_consumer(spark, data_dir).raw.read(), F.col("payload")
    )
    sold_at_text = documents.get_string("order.sold_at").alias("sold_at_text")
    return raw.select(
        "source_partition",
        "source_offset",
        "event_id",
        "event_type",
        "payload",
        sold_at_text,
    )


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages rejected by the consumer, with their rejection reasons."""
    rejects = _drained_consumer(spark, data_dir).rejects.read()
    value_bytes = (
        F.zeroifnull(F.length("msg_value")).cast("bigint").alias("value_bytes")
    )
    return rejects.select(
        *POSITION_COLUMNS, "msg_key", "published_at", "reason", value_bytes
    )


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer metrics for each topic partition."""
    return _drained_consumer(spark, data_dir).totals()


def stream_resume(
    spark: SparkSession, data_dir: str, group: str = "archive"
) -> DataFrame:
    """Resume a consumer group from its committed offsets and return each message's outcome."""
    start_offsets = get_group_offsets(
        Dataset(spark, data_dir)["consumer_commits"], group
    )
    consumer = Consumer(
        create_trial_warehouse(spark),
        exported_topic(spark, data_dir),
        group,
        start_offsets,
    ).drain()
    return consumer.outcomes().select(
        *POSITION_COLUMNS, "msg_key", "outcome", "event_type"
    )


def payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed order columns from each raw payload and list the fields that cannot be parsed."""
    extracted = events.extract_orders(Dataset(spark, data_dir)["orders_events"])
    return extracted.select("event_id", "layout", *ORDER_COLUMNS, "bad_fields")


def unusable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events that the merge task would reject, with their rejection reasons."""
    validated = events.screen_events(Dataset(spark, data_dir)["orders_events"])
    return validated.filter(F.isnotnull("reason")).select(*EVENTS.names, "reason")


def stream_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Run the merge task over the entire raw table and return the resulting orders table."""
    warehouse = create_populated_warehouse(spark, data_dir, "prod_orders", as_of=as_of)
    MergeTask(warehouse, Dataset(spark, data_dir).source("orders_events")).drain()
    return warehouse.orders.read()


def merge_change_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Run the merge task once over the pending change feed and return the inserted orders."""
    warehouse = create_populated_warehouse(spark, data_dir, "prod_orders", as_of=as_of)
    MergeTask(warehouse, Dataset(spark, data_dir).source("orders_stream")).drain()
    return warehouse.orders.read_appended()


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest raw event for each order and return the resulting orders table."""
    warehouse = create_populated_warehouse(spark, data_dir, "prod_orders")
    UpsertTask(warehouse, Dataset(spark, data_dir).source("orders_events")).drain()
    return warehouse.orders.read()


def stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay, ingest and merge the order files, then return the resulting orders table."""
    warehouse = create_trial_warehouse(spark)
    chain.ingest_files(
        warehouse, Dataset(spark, data_dir).delivered_lines("orders"), warehouse.topic
    )
    return warehouse.orders.read().select(*ORDER_COLUMNS)


def topic_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Ingest, merge and validate the topic, then return row counts per stage and the updated KPIs."""
    warehouse = create_populated_warehouse(spark, data_dir, "prod_orders", as_of=as_of)
    return chain.ingest_and_report(warehouse, exported_topic(spark, data_dir))


def _drained_consumer(spark: SparkSession, data_dir: str) -> Consumer:
    return Consumer(
        create_trial_warehouse(spark), exported_topic(spark, data_dir)
    ).drain()
