"""Row-level reconciliation between adjacent layers to detect missing, duplicate or changed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.functions.money import line_total
from ordermill.operators.events import (
    ARRIVAL_ORDER,
    ORDER_COLUMNS,
    screen_events,
    get_valid_orders,
)
from ordermill.operators.frames import (
    union_with_labels,
    materialize,
    materialize_unless_small,
    union_by_name,
)
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.keys import first_per_key
from ordermill.operators.merge import filter_existing_rows
from ordermill.schemas import ORDER_VALUES

POSITION_COLUMNS = ["topic_partition", "topic_offset"]


def select_landed_offsets(events: DataFrame) -> DataFrame:
    """Return the partition, offset and landing time of each raw row that came from the topic."""
    offsets = events.select("source_partition", "source_offset", "created_at").toDF(
        *POSITION_COLUMNS, "created_at"
    )
    return offsets.dropna(subset=POSITION_COLUMNS)


def reconcile_topic_with_raw(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return the offsets that do not match one-to-one between the topic and the raw table.

    ``expired`` offsets are no longer on the topic and ``repeated`` offsets landed more than once. An offset that has
    not landed is ``missing`` if a later offset in its partition has landed, and ``pending`` otherwise.
    """
    landed = select_landed_offsets(events).select(*POSITION_COLUMNS)
    all_offsets = union_by_name(
        [
            messages.select(*POSITION_COLUMNS, F.lit(True).alias("on_topic")),
            landed.withColumn("on_topic", F.lit(False)),
        ]
    )
    offset_counts = all_offsets.groupBy(*POSITION_COLUMNS).agg(
        F.bool_or("on_topic").alias("on_topic"),
        F.count_if(~F.col("on_topic")).alias("landings"),
    )
    mismatches = offset_counts.filter(~F.col("on_topic") | (F.col("landings") != 1))
    max_offsets = materialize_unless_small(
        landed.groupBy("topic_partition").agg(
            F.max("topic_offset").alias("last_landed")
        ),
        "progress",
    )
    mismatches = skew_aware_join(
        mismatches, max_offsets, "topic_partition", "left", origin=messages
    )
    status = first_matching_label(
        {
            "expired": ~F.col("on_topic"),
            "repeated": F.col("landings") > 1,
            "missing": F.col("topic_offset") < F.col("last_landed"),
        },
        "pending",
    )
    return mismatches.select(*POSITION_COLUMNS, "landings", status.alias("status"))


def reconcile_raw_with_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare each order's first raw event with the typed table, reporting ``matches``, ``differs`` or ``missing``."""
    earliest = first_per_key(
        get_valid_orders(screen_events(events)),
        ["order_id"],
        ARRIVAL_ORDER,
        raw_rows=F.count("*"),
    )
    expected = earliest.select(
        "order_id", "raw_rows", F.struct(*ORDER_VALUES.names).alias("expected")
    )
    expected = materialize(expected, "first-events")
    actual = (
        skew_aware_join(orders, expected, "order_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("prod_rows"),
            F.bool_or(F.struct(*ORDER_VALUES.names) == F.col("expected")).alias(
                "matches"
            ),
        )
    )
    status = first_matching_label(
        {"missing": F.isnull("matches"), "matches": F.col("matches")}, "differs"
    ).alias("status")
    compared = expected.join(actual, "order_id", "left").fillna({"prod_rows": 0})
    return compared.select("order_id", "raw_rows", "prod_rows", status)


def find_ignored_changes(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Count a change feed's valid deletes, updates and resends per existing order. An insert-only load ignores them."""
    is_insert = F.col("change_action") == "INSERT"
    is_update = F.col("is_update")
    change_types = {
        "deletions": (F.col("change_action") == "DELETE") & ~is_update,
        "edits": is_insert & is_update,
        "resends": is_insert & ~is_update,
    }
    valid = get_valid_orders(screen_events(changes), "change_action", "is_update")
    counts = valid.groupBy("order_id").agg(
        *[F.count_if(cond).alias(name) for name, cond in change_types.items()]
    )
    counts = materialize_unless_small(
        counts.filter(F.greatest(*change_types) > 0), "changed-orders"
    )
    return filter_existing_rows(orders, counts, "order_id")


def reconcile_batch_with_stream(analytics: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order counts and revenue by sale month for batch-only, stream-only, matching and differing orders.

    An order matches if both tables contain the same set of distinct versions of it.
    """
    sources = {"batch": analytics, "stream": orders}
    combined = union_with_labels("path", sources)
    revenue_columns = [f"{source}_revenue" for source in sources]

    versions = combined.filter(F.isnotnull("order_id")).groupBy(*ORDER_COLUMNS)
    versions = versions.agg(
        *[
            F.count_if(F.col("path") == source).alias(f"{source}_rows")
            for source in sources
        ]
    )
    exists_in = {source: F.col(f"{source}_rows") > 0 for source in sources}
    versions = versions.withColumns(
        {
            f"{source}_revenue": F.when(
                exists_in[source], F.col(f"{source}_rows") * line_total()
            )
            for source in sources
        }
    )
    status = first_matching_label(
        {
            "batch_only": ~F.bool_or(exists_in["stream"]),
            "stream_only": ~F.bool_or(exists_in["batch"]),
            "same": F.bool_and(exists_in["batch"] & exists_in["stream"]),
        },
        "different",
    )
    month = F.coalesce(
        F.min("sold_at").cast("date").cast("string").substr(1, 7), F.lit("unknown")
    )
    per_order = versions.groupBy("order_id").agg(
        month.alias("sale_month"),
        status.alias("status"),
        *[F.sum(name).alias(name) for name in revenue_columns],
    )
    return per_order.groupBy("sale_month", "status").agg(
        F.count("*").alias("order_ids"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in revenue_columns],
    )
