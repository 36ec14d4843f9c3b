"""Ranking, row numbering and running totals that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.frames import materialize

Ordering = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Ordering, limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. Each task emits only its local top rows."""
    position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def top_rows_per_group(
    df: DataFrame, group_by: list[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows with their ``position``. Spark also applies the limit pre-shuffle."""
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_n = df.withColumn("position", position).filter(F.col("position") <= limit)
    return top_n.withColumn("position", F.col("position").cast("bigint"))


def range_partition_and_sort(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort into balanced range partitions, adding ``range_no`` and a ``row_no`` that is consecutive within each range.

    Spark may choose different bounds for each action, so materialize the result before reusing it. The input partition
    id is the last sort key, which lets a large run of equal rows span several ranges.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    return sorted_df.withColumns(
        {"range_no": F.spark_partition_id(), "row_no": F.monotonically_increasing_id()}
    )


def number_rows(
    df: DataFrame,
    order_by: Ordering,
    persist: Callable[[DataFrame], DataFrame] = partial(materialize, label="sorted"),
) -> DataFrame:
    """Add a global 1-based ``position``: the row number within its range plus the sizes of all preceding ranges."""
    sorted_df = persist(range_partition_and_sort(df, order_by))
    # One row per shuffle partition.
    ranges = sorted_df.groupBy("range_no").agg(
        F.count("*").alias("size"), F.max("row_no").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("range_no")) - F.col("last")
    with_offsets = sorted_df.join(
        F.broadcast(ranges.select("range_no", offset.alias("_shift"))), "range_no"
    )
    return with_offsets.select(
        (F.col("row_no") + F.col("_shift")).alias("position"), *df.columns
    )


def running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Ordering,
    bucket: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``value`` per group, including the current row and its ties.

    ``bucket`` must be a coarse, non-null value that is non-decreasing along ``order_by``, such as a timestamp truncated
    to the hour. Buckets are summed in parallel, and the group-wide window processes only one total per bucket.
    """
    bucketed = df.withColumn("_band", bucket)
    totals = bucketed.groupBy(*group_by, "_band").agg(F.sum(value).alias("total"))
    cumulative_total = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("_band")
    )
    offsets = totals.select(
        *group_by, "_band", (cumulative_total - F.col("total")).alias("_carried")
    )
    local_sums = bucketed.withColumn(
        name,
        F.sum(value).over(Window.partitionBy(*group_by, "_band").orderBy(*order_by)),
    )
    joined = local_sums.join(offsets, [*group_by, "_band"])
    return joined.select(*df.columns, (F.col(name) + F.col("_carried")).alias(name))
