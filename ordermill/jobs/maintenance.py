"""Maintenance jobs that rewrite a table. A failure leaves the previous version intact.

To rewrite in place, read the input from ``target.rewriting()``. Deduplication and compaction also compute a per-key
row count, which is stored only if the target schema includes that column.
"""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.events import ARRIVAL_ORDER, screen_events, get_valid_orders
from ordermill.operators.frames import (
    estimated_bytes,
    materialize_unless_small,
    persisted,
    spooled,
    union_by_name,
)
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.keys import first_per_key, find_duplicate_key_rows
from ordermill.schemas import EVENTS, LONG, ORDERS, field, make_schema
from ordermill.sources.table import Table
from ordermill.sources.warehouse import Warehouse

REPAIRED_ORDERS = make_schema(*ORDERS, field("removed_rows", LONG))
COMPACTED_EVENTS = make_schema(*EVENTS, field("copies", LONG))

_INGESTION_ORDER = [
    "ingested_at",
    "sold_at",
    "product_id",
    "customer_id",
    "quantity",
    "unit_price",
]


def deduplicate_orders(
    orders: DataFrame, target: Table, duplicates_table: Table
) -> None:
    """Keep the earliest ingested row for each order and record the number of dropped rows in ``removed_rows``.

    Dropped rows are first appended to ``duplicates_table``, with identical rows collapsed into one with a ``copies``
    count. Only rows with duplicate IDs are compared; the rest pass through.
    """
    input_files = orders.inputFiles()
    duplicates_df = find_duplicate_key_rows(orders, "order_id")
    with persisted(
        duplicates_df.groupBy(*ORDERS.names).agg(F.count("*").alias("copies"))
    ) as version_counts:
        retained_df = first_per_key(
            version_counts,
            ["order_id"],
            _INGESTION_ORDER,
            removed_rows=F.sum("copies") - 1,
        )
        retained_df = materialize_unless_small(
            retained_df.drop("copies"), "kept-orders"
        )
        count_deltas = version_counts.unionByName(
            retained_df.select(*ORDERS.names, F.lit(-1).alias("copies"))
        )
        removed_counts = count_deltas.groupBy(*ORDERS.names).agg(
            F.sum("copies").alias("copies")
        )
        # Derive the token from the input files so a retry after a later failure does not append the same rows again.
        idempotency_token = sha256("\n".join(sorted(input_files)).encode()).hexdigest()
        duplicates_table.append(
            removed_counts.filter(F.col("copies") > 0),
            idempotency_token if input_files else None,
        )
        unique_df = skew_aware_join(
            orders, retained_df, "order_id", "left_anti"
        ).withColumn("removed_rows", F.lit(0))
        target.replace(union_by_name([unique_df, retained_df]))


def rebuild_orders(warehouse: Warehouse, events: DataFrame) -> None:
    """Build ``rebuilt_orders`` from the raw log alone, using the first valid event (wrapped or flat) per order ID.

    The orders table is not modified, since it may contain orders from other sources.
    """
    with spooled(
        screen_events(events, accept_flat=True), "screened-events"
    ) as validated_events:
        warehouse.quarantine("rebuild_events", EVENTS).replace(
            validated_events.filter(F.isnotnull("reason"))
        )
        earliest_df = first_per_key(
            get_valid_orders(validated_events, "layout"), ["order_id"], ARRIVAL_ORDER
        )
        warehouse.rebuilt_orders.replace(
            earliest_df.withColumnRenamed("created_at", "ingested_at")
        )


def compact_events(
    events: DataFrame, target: Table, file_bytes: int = 64 * 2**20
) -> None:
    """Write the earliest row per event ID, with its ``copies`` count, to files of about ``file_bytes``.

    ``events`` must be read directly from files, because their size determines the number of output files.
    """
    file_count = max(1, math.ceil(estimated_bytes(events) / file_bytes))
    earliest_df = first_per_key(
        events, ["event_id"], [*ARRIVAL_ORDER, "event_type"], copies=F.count("*")
    )
    target.replace(
        earliest_df.repartition(file_count, "event_id").sortWithinPartitions(
            "created_at"
        )
    )


def compact_partitions(table: Table, parts: list[str] | None = None) -> None:
    """Compact partitions fragmented by multiple writes and partition rows inserted via SQL. The data is unchanged.

    A streaming reader would miss rows moved before it reads them, so for a streaming source pass only the ``parts``
    that have already been consumed.
    """
    version_dir, parts = table.location(), table.parts() if parts is None else parts
    write_counts = Counter(part.rpartition("/")[0] for part in parts)
    if parts_to_compact := [
        part
        for part in parts
        if (parent_dir := part.rpartition("/")[0]) == version_dir
        or write_counts[parent_dir] > 1
    ]:
        table.replace_parts(parts_to_compact, table.scan(parts_to_compact, hidden=True))
