"""Build the version history of each order from the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.events import ARRIVAL_ORDER, screen_events, get_valid_orders
from ordermill.operators.frames import materialize, spooled
from ordermill.operators.ordering import range_partition_and_sort
from ordermill.schemas import ORDER_VALUES

# A slice is the set of events for one order within one range partition.
_SLICE_KEY = ["order_id", "range_no"]
_VERSION_COLUMNS = ["order_id", "version_no", *ORDER_VALUES.names]


def build_order_versions(events: DataFrame) -> DataFrame:
    """Collapse each order's consecutive events with equal values into numbered versions with validity intervals.

    A faulty producer can heavily skew events towards one id, so no window is partitioned by order alone. Events are
    range-partitioned and compared within each partition. Only orders that may cross a boundary need a further merge.
    """
    with spooled(
        get_valid_orders(screen_events(events.filter(F.isnotnull("created_at")))),
        "timed-events",
    ) as valid:
        sorted_events = range_partition_and_sort(
            valid, ["order_id", *map(F.asc_nulls_last, ARRIVAL_ORDER)]
        )
        versions = materialize(_versions_within_slices(sorted_events), "order-runs")

    # One row per shuffle partition: an order that crosses a boundary is the first order in the next range.
    boundary_ids = F.broadcast(
        versions.groupBy("range_no")
        .agg(F.min("order_id").alias("order_id"))
        .select("order_id")
    )
    complete = versions.join(boundary_ids, "order_id", "left_anti").drop("range_no")
    return complete.unionByName(
        _merge_versions_across_slices(
            versions.join(boundary_ids, "order_id", "left_semi")
        )
    )


def _versions_within_slices(sorted_events: DataFrame) -> DataFrame:
    values = F.struct(*ORDER_VALUES.names)
    arrival_window = Window.partitionBy(*_SLICE_KEY).orderBy("row_no")
    slice_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = sorted_events.withColumns(
        {
            "slice_end": F.max("row_no").over(slice_window) + 1,
            "is_new": ~values.eqNullSafe(F.lag(values).over(arrival_window)),
        }
    )
    return flagged.filter("is_new").select(
        *_SLICE_KEY,
        F.row_number().over(arrival_window).cast("bigint").alias("version_no"),
        *ORDER_VALUES.names,
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(arrival_window).alias("valid_to"),
        (
            F.coalesce(F.lead("row_no").over(arrival_window), "slice_end")
            - F.col("row_no")
        ).alias("event_count"),
    )


def _merge_versions_across_slices(versions: DataFrame) -> DataFrame:
    """Renumber each order's versions across its slices and merge versions split by a partition boundary."""
    values = F.struct(*ORDER_VALUES.names)
    slices = versions.groupBy(*_SLICE_KEY).agg(
        F.count("*").alias("runs"),
        F.min("valid_from").alias("begins_at"),
        F.min_by(values, "version_no").alias("opening"),
        F.max_by(values, "version_no").alias("closing"),
    )
    range_window = Window.partitionBy("order_id").orderBy("range_no")
    continues_previous = (
        F.col("opening").eqNullSafe(F.lag("closing").over(range_window)).cast("int")
    )
    # At most two rows per shuffle partition.
    slice_offsets = slices.withColumn(
        "new_versions", F.col("runs") - continues_previous
    ).select(
        *_SLICE_KEY,
        (F.sum("new_versions").over(range_window) - F.col("runs")).alias(
            "versions_before"
        ),
        F.lead("begins_at").over(range_window).alias("next_slice_at"),
    )
    renumbered = versions.join(F.broadcast(slice_offsets), _SLICE_KEY)
    renumbered = renumbered.withColumn(
        "version_no", F.col("versions_before") + F.col("version_no")
    )
    ends_at = F.coalesce("valid_to", "next_slice_at")
    return renumbered.groupBy(*_VERSION_COLUMNS).agg(
        F.min("valid_from").alias("valid_from"),
        F.when(F.bool_and(ends_at.isNotNull()), F.max(ends_at)).alias("valid_to"),
        F.sum("event_count").alias("event_count"),
    )
