"""Throughput, latency and reliability metrics for the order pipeline, from the topic to the typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import safe_divide
from ordermill.functions.times import date_of, seconds_between, truncate_timestamp
from ordermill.operators import documents
from ordermill.operators.frames import (
    materialize,
    materialize_unless_small,
    union_by_name,
)
from ordermill.operators.keys import last_per_key
from ordermill.operators.ordering import running_total
from ordermill.schemas import COMMITS, LONG, TIME

_OFFSET_BLOCK_BITS = 16
_END_OF_TIME = "TIMESTAMP_NTZ '+100000-01-01'"


def throughput_per_minute(
    messages: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count messages published, events landed and orders ingested per active minute, plus peak messages per second."""
    per_second = messages.groupBy(
        _truncate_to_minute("published_at"), F.second("published_at")
    ).count()
    counts = [per_second.select("minute_start", F.col("count").alias("published"))]
    for metric, df, time_column in (
        ("landed", events, "created_at"),
        ("ingested", orders, "ingested_at"),
    ):
        counts.append(
            df.filter(F.isnotnull(time_column)).select(
                _truncate_to_minute(time_column), F.lit(1).alias(metric)
            )
        )
    totals = [
        F.zeroifnull(F.sum(metric)).alias(metric)
        for metric in ("published", "landed", "ingested")
    ]
    peak = F.zeroifnull(F.max("published")).alias("peak_published_per_second")
    return union_by_name(counts).groupBy("minute_start").agg(*totals, peak)


def layer_latency(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute publish-to-raw latency (per event) and raw-to-typed latency (per order) for each landing date."""
    landed = _landed_order_ids(events)
    landed = documents.with_typed_field(
        landed, "payload", "published_at", "timestamp", TIME
    )
    # Both hops need payload fields; materialize these three columns to avoid parsing twice.
    landed = materialize(
        landed.select("order_id", "published_at", "created_at"), "landings"
    )
    order_times = _first_landings(landed).join(_first_ingestions(orders), "order_id")

    hops = {
        "publish_to_raw": (landed, "published_at", "created_at"),
        "raw_to_prod": (order_times, "created_at", "ingested_at"),
    }
    samples = union_by_name(
        df.select(
            F.lit(hop).alias("hop"),
            "created_at",
            seconds_between(F.col(start), F.col(end)).alias("delay"),
        )
        for hop, (df, start, end) in hops.items()
    )
    per_day = samples.filter(F.isnotnull("delay")).groupBy(
        "hop", date_of("created_at").alias("landing_date")
    )
    return per_day.agg(
        F.count("*").alias("samples"),
        safe_divide(F.sum("delay"), F.count("*")).alias("avg_seconds"),
        F.max("delay").cast("double").alias("max_seconds"),
    )


def backlog_by_hour(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Count landed, merged and pending orders for each hour with activity.

    Orders ingested before they landed, or stored without an ingestion time, never count as pending. The final
    unpartitioned window processes only one row per hour.
    """
    ingestions = _first_ingestions(orders).withColumn("is_merged", F.lit(True))
    order_times = _first_landings(_landed_order_ids(events)).join(
        ingestions, "order_id", "left"
    )
    merged_at = F.when(F.col("is_merged"), F.greatest("created_at", "ingested_at"))
    steps = order_times.unpivot(
        [],
        [F.col("created_at").alias("arrived"), merged_at.alias("merged")],
        "step",
        "time",
    )
    by_hour = steps.filter(F.isnotnull("time")).groupBy(
        truncate_timestamp("hour", F.col("time")).alias("hour_start")
    )
    hourly = by_hour.agg(
        *[
            F.count_if(F.col("step") == step).alias(step)
            for step in ("arrived", "merged")
        ]
    )
    return hourly.withColumn(
        "waiting",
        F.sum(F.col("arrived") - F.col("merged")).over(Window.orderBy("hour_start")),
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset for each consumer group and partition.

    The latest commit is used even if an older one has a higher offset, because offsets can be reset.
    """
    latest_commits = last_per_key(
        commits.select(*COMMITS.names),
        ["group_id", "topic_partition"],
        ["committed_at", "committed_offset"],
    )
    return latest_commits.drop("committed_at")


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the messages at or after the committed offset for each consumer group and partition.

    Lag is null if there is no commit. Offsets have gaps, so subtracting them would not give the message count.
    """
    keys = ["group_id", "topic_partition"]
    offsets = materialize_unless_small(latest_committed_offsets(commits), "positions")
    lag = _count_pending_messages(messages, offsets).groupBy(*keys)
    lag = lag.agg(
        F.sum("messages").alias("waiting"),
        F.min("published_at").alias("oldest_waiting"),
    )

    # A topic's partition count is set by configuration, so this list stays small regardless of message volume.
    end_offsets = messages.groupBy("topic_partition").agg(
        (F.max("topic_offset") + 1).alias("end_offset")
    )
    end_offsets_array = end_offsets.agg(
        F.collect_list(F.struct(*end_offsets.columns))
    ).scalar()
    groups = offsets.select("group_id").distinct().withColumn("ends", end_offsets_array)
    group_partitions = (
        groups.select("group_id", F.inline("ends"))
        .join(offsets, keys, "left")
        .join(lag, keys, "left")
    )
    lag_messages = F.when(
        F.isnotnull("committed_offset"), F.zeroifnull("waiting")
    ).alias("lag_messages")
    return group_partitions.select(
        *keys, "committed_offset", "end_offset", lag_messages, "oldest_waiting"
    )


def latest_task_runs(task_runs: DataFrame) -> DataFrame:
    """Return each task's latest run and its status, with the task's run count, failure count and mean duration."""
    duration_seconds = seconds_between(F.col("scheduled_time"), F.col("completed_time"))
    aggregates = {
        "runs": F.count("*"),
        "failed_runs": F.count_if(F.col("state") == "FAILED"),
        "avg_seconds": safe_divide(F.sum(duration_seconds), F.count(duration_seconds)),
    }
    latest_runs = last_per_key(
        task_runs,
        ["task_name"],
        ["scheduled_time", "completed_time", "state", "error_message"],
        **aggregates,
    )
    return latest_runs.select(
        "task_name",
        F.col("state").alias("task_state"),
        F.col("scheduled_time").alias("last_scheduled"),
        F.col("completed_time").alias("last_completed"),
        "error_message",
        F.when(F.col("state") == "SUCCEEDED", "PASS").otherwise("FAIL").alias("status"),
        *aggregates,
    )


def task_outages(task_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each streak of failed runs, with the number of events that landed between its start and the next success.

    Outages of different tasks overlap, so a range join would fan out the events. Instead, a cumulative event count is
    computed over a single timeline, and the count before each start is subtracted from the count before its end.
    """
    outages = materialize(_failure_streaks(task_runs), "outages")
    end = F.coalesce("recovered_at", F.expr(_END_OF_TIME)).alias("end")
    bounds = outages.unpivot(
        outages.columns, [F.col("first_failed").alias("start"), end], "bound", "time"
    )

    landings = events.select(
        F.col("created_at").alias("time"), F.lit(1).alias("events")
    ).dropna()
    timeline = landings.unionByName(
        bounds.select("time", F.lit(0).alias("events"))
    ).groupBy("time")
    timeline = timeline.agg(F.sum("events").alias("events"))
    cumulative = running_total(
        timeline,
        "up_to",
        F.col("events"),
        ["time"],
        truncate_timestamp("minute", F.col("time")),
    )

    events_before = F.col("up_to") - F.col("events")
    events_during = F.sum(
        F.when(F.col("bound") == "end", events_before).otherwise(-events_before)
    )
    return (
        bounds.join(cumulative, "time")
        .groupBy(*outages.columns)
        .agg(events_during.alias("events_landed"))
    )


def _count_pending_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return partial counts of the messages at or after each committed offset.

    Joining on the partition alone would duplicate every message per consumer group and use only a few tasks. Instead,
    messages are pre-aggregated into offset blocks, and only the block containing the commit is joined row by row.
    """
    messages = messages.withColumn(
        "block", F.shiftright("topic_offset", _OFFSET_BLOCK_BITS)
    )
    offsets = offsets.withColumn(
        "own_block", F.shiftright("committed_offset", _OFFSET_BLOCK_BITS)
    )
    blocks = messages.groupBy("topic_partition", "block")
    blocks = blocks.agg(
        F.count("*").alias("messages"), F.min("published_at").alias("published_at")
    )
    in_later_blocks = blocks.join(offsets, "topic_partition").filter(
        F.col("block") > F.col("own_block")
    )
    in_commit_block = messages.join(
        offsets.withColumnRenamed("own_block", "block"), ["topic_partition", "block"]
    )
    in_commit_block = in_commit_block.filter(
        F.col("topic_offset") >= F.col("committed_offset")
    )
    return union_by_name(
        [in_later_blocks, in_commit_block.withColumn("messages", F.lit(1))]
    )


def _failure_streaks(task_runs: DataFrame) -> DataFrame:
    """Group failures into streaks by their number of preceding successes. The next success ends a streak."""
    order_by = ["scheduled_time", F.asc_nulls_last("completed_time"), "state"]
    is_failed = F.col("state") == "FAILED"
    finished = task_runs.filter(F.col("state").isin("SUCCEEDED", "FAILED"))
    runs = finished.groupBy(
        "task_name", "scheduled_time", "completed_time", "state"
    ).count()
    successes = F.when(is_failed, 0).otherwise(F.col("count"))
    runs = running_total(
        runs, "successes", successes, order_by, date_of("scheduled_time"), ["task_name"]
    )
    streaks = runs.groupBy(
        "task_name", (F.col("successes") - successes).alias("streak")
    ).agg(
        F.min(F.when(is_failed, F.col("scheduled_time"))).alias("first_failed"),
        F.min(F.when(~is_failed, F.col("scheduled_time"))).alias("recovered_at"),
        F.sum(F.when(is_failed, F.col("count"))).alias("failed_runs"),
    )
    outages = streaks.filter(F.isnotnull("first_failed"))
    outages = running_total(
        outages,
        "outage_no",
        F.lit(1),
        ["streak"],
        date_of("first_failed"),
        ["task_name"],
    )
    return outages.select(
        "task_name", "outage_no", "first_failed", "recovered_at", "failed_runs"
    )


def _truncate_to_minute(time_column: str) -> Column:
    return truncate_timestamp("minute", F.col(time_column)).alias("minute_start")


def _landed_order_ids(events: DataFrame) -> DataFrame:
    parsed = documents.with_document(
        events.filter(F.isnotnull("created_at")), F.col("payload")
    )
    return documents.with_typed_field(parsed, "payload", "order_id", "order.id", LONG)


def _first_landings(landed: DataFrame) -> DataFrame:
    return (
        landed.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.min("created_at").alias("created_at"))
    )


def _first_ingestions(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(F.min("ingested_at").alias("ingested_at"))
