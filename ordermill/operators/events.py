"""Serialize orders to messages, convert messages to raw events, and parse raw events back into typed orders.

An event is ``{"event_type": ..., "timestamp": ..., "order": {...}}``, where ``order`` has the fields of
``schemas.ORDER_RECORD``. Legacy producers sent the order without this envelope, which is called a flat payload.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import all_matching_labels, first_matching_label
from ordermill.functions.times import format_iso_timestamp, timestamp_literal
from ordermill.operators import documents
from ordermill.operators.frames import with_columns_no_pushdown, repartition_if_small
from ordermill.schemas import EVENTS, ORDER_RECORD, ORDER_VALUES

# Events in a batch share an ingestion timestamp, so topic partition and offset break ties.
ARRIVAL_ORDER = ["created_at", "source_partition", "source_offset", "payload"]
# Sorting by offset before partition interleaves the partitions within a batch.
INTERLEAVED_ORDER = ["created_at", "source_offset", "source_partition", "payload"]
ORDER_COLUMNS = ["order_id", *ORDER_VALUES.names]


def encode_orders(records: DataFrame, published_at: datetime) -> DataFrame:
    """Serialize each order as an ``order_created`` event, adding ``msg_key``, ``msg_value`` and ``published_at``."""
    order = F.struct(*ORDER_RECORD.names).withField(
        "sold_at", format_iso_timestamp(F.col("sold_at"))
    )
    event = F.struct(
        F.lit("order_created").alias("event_type"),
        format_iso_timestamp(timestamp_literal(published_at), zone="+00:00").alias(
            "timestamp"
        ),
        order.alias("order"),
    )
    return records.withColumns(
        {
            "msg_key": F.col("id").cast("string"),
            "msg_value": F.to_json(event, {"ignoreNullFields": "false"}).cast("binary"),
            "published_at": timestamp_literal(published_at),
        }
    )


def decode_orders(messages: DataFrame) -> DataFrame:
    """Deserialize ``encode_orders`` output, adding ``event_type`` and the order columns. Assumes valid messages."""
    field_types = {
        field.name: field.dataType.simpleString() for field in ORDER_RECORD
    } | {"sold_at": "string"}
    schema = f"event_type string, order struct<{', '.join(f'{name}: {dtype}' for name, dtype in field_types.items())}>"
    parsed = repartition_if_small(messages).withColumn(
        "event", F.from_json(F.col("msg_value").cast("string"), schema)
    )
    flat = parsed.select(
        *messages.columns, "event.event_type", "event.order.*"
    ).withColumnRenamed("id", "order_id")
    return flat.withColumn("sold_at", F.col("sold_at").cast("timestamp_ntz"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``event_type`` to messages accepted for the raw table, and a rejection ``reason`` to the rest.

    Invalid order fields do not cause rejection: the raw table keeps those events for the data quality checks.
    """
    parsed = _with_message_document(messages).withColumn(
        "event_type", documents.get_string("event_type")
    )
    is_valid_type = (
        F.length("event_type") <= EVENTS["event_type"].metadata["max_length"]
    )
    reason = first_matching_label(
        {
            "empty": F.zeroifnull(F.length("msg_value")) == 0,
            "not_utf8": F.isnull("document")
            & ~F.is_valid_utf8(F.col("msg_value").cast("string")),
            "not_json": F.isnull("document"),
            "not_object": ~documents.is_object(),
            "bad_event_type": ~F.coalesce(
                is_valid_type, documents.get_field("event_type").isNull()
            ),
        }
    )
    event_type = F.when(F.isnull("reason"), F.coalesce("event_type", F.lit("unknown")))
    return with_columns_no_pushdown(parsed, {"reason": reason}).select(
        *messages.columns, event_type.alias("event_type"), "reason"
    )


def raw_rows(validated_messages: DataFrame, ingested_at: datetime) -> DataFrame:
    """Convert messages that passed validation into raw table rows.

    The event id is a hash of the partition and offset, so a message ingested twice shows up as a duplicate.
    """
    digest = F.md5(F.concat_ws(":", "topic_partition", "topic_offset"))
    uuid_groups = [
        digest.substr(start, length)
        for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    ]
    return validated_messages.filter(F.isnull("reason")).select(
        F.concat_ws("-", *uuid_groups).alias("event_id"),
        "event_type",
        F.col("msg_value").cast("string").alias("payload"),
        timestamp_literal(ingested_at).alias("created_at"),
        F.col("topic_partition").alias("source_partition"),
        F.col("topic_offset").alias("source_offset"),
        "msg_key",
    )


def check_envelopes(messages: DataFrame) -> DataFrame:
    """Check that each message is a JSON object with a string event type, a string timestamp and an order object."""
    checked = _with_message_document(messages).select(
        "topic_partition",
        "topic_offset",
        documents.is_object().alias("is_object"),
        documents.is_string("event_type").alias("type_ok"),
        documents.is_string("timestamp").alias("timestamp_ok"),
        documents.is_object("order").alias("order_ok"),
    )
    return checked.withColumn(
        "is_valid", F.col("type_ok") & F.col("timestamp_ok") & F.col("order_ok")
    )


def extract_orders(events: DataFrame) -> DataFrame:
    """Parse each payload, adding its ``layout`` (envelope, flat or other), typed order columns and ``bad_fields``.

    Missing or unparseable fields become null and are listed in ``bad_fields``; other fields are unaffected.
    """
    parsed = documents.with_document(events, F.col("payload"))
    parsed = parsed.withColumn(
        "wrapped", documents.get_fields("order", ORDER_RECORD.names)
    )
    flat_order = F.when(
        documents.get_field("order").isNull(),
        documents.get_fields("", ORDER_RECORD.names),
    )
    parsed = parsed.withColumn("record", F.coalesce("wrapped", flat_order))

    fields = dict(zip(ORDER_COLUMNS, ORDER_RECORD))
    prefix = F.when(F.isnotnull("wrapped"), "order.").otherwise("")
    json_fields = {
        column: (F.col(f"record.{field.name}"), F.concat(prefix, F.lit(field.name)))
        for column, field in fields.items()
    }
    layout = first_matching_label(
        {"envelope": F.isnotnull("wrapped"), "flat": F.isnotnull("record")}, "other"
    )
    text_df = documents.with_exact_json_text(
        parsed.withColumn("layout", layout), "payload", json_fields
    )
    values = {
        column: documents.parse_json_value(F.col(column), field.dataType)
        for column, field in fields.items()
    }
    typed = with_columns_no_pushdown(
        text_df.select(*events.columns, "layout", *fields),
        {"layout": F.col("layout"), **values},
    )
    return typed.withColumn(
        "bad_fields",
        all_matching_labels(
            {field.name: F.isnull(name) for name, field in fields.items()}
        ),
    )


def screen_events(events: DataFrame, accept_flat: bool = False) -> DataFrame:
    """Validate events for the orders table, adding typed order columns and a rejection ``reason`` (null if valid)."""
    rejected_layouts = {"no_order": F.col("layout") == "other"}
    if not accept_flat:
        rejected_layouts["no_envelope"] = F.col("layout") == "flat"
    bad_fields_reason = F.when(
        F.col("bad_fields") != "", F.concat(F.lit("bad_fields:"), "bad_fields")
    )
    reason = F.coalesce(first_matching_label(rejected_layouts), bad_fields_reason)
    return extract_orders(events).select(
        *events.columns, *ORDER_COLUMNS, "layout", reason.alias("reason")
    )


def get_valid_orders(validated_events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the orders from events that passed validation, including the ``ARRIVAL_ORDER`` columns."""
    return validated_events.filter(F.isnull("reason")).select(
        *ORDER_COLUMNS, *ARRIVAL_ORDER, *extra_columns
    )


def payload_hash() -> Column:
    """Return a hash to use instead of the full payload when payloads only need to be distinguished."""
    return F.xxhash64("payload")


def filter_inserted_events(changes: DataFrame) -> DataFrame:
    """Return the inserted events from a change feed. A feed without ``change_action`` is treated as insert-only."""
    inserts = (
        changes.filter(F.col("change_action") == "INSERT")
        if "change_action" in changes.columns
        else changes
    )
    return inserts.select(*EVENTS.names)


def _with_message_document(messages: DataFrame) -> DataFrame:
    return documents.with_document(
        messages, F.try_validate_utf8(F.col("msg_value").cast("string"))
    )
