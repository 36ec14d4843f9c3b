"""Deduplicate rows by key and detect duplicate keys.

These operators use aggregations rather than windows: partial aggregation reduces each key to one row per task before
the shuffle, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import materialize_unless_small
from ordermill.operators.joins import skew_aware_join


def first_per_key(
    rows: DataFrame, key: list[str], order_by: list[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ascending ``order_by``, nulls last, plus any aggregates over all the key's rows.

    The remaining columns break ties, so the result does not depend on partitioning.
    """
    return _select_row_per_key(F.min, rows, key, order_by, aggregates)


def last_per_key(
    rows: DataFrame, key: list[str], order_by: list[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row, with the same ordering and aggregates as ``first_per_key``."""
    return _select_row_per_key(F.max, rows, key, order_by, aggregates)


def nulls_last_sort_fields(order_by: list[str]) -> list[Column]:
    """Return the fields of a struct that sorts by the given columns, nulls last."""
    return [
        field
        for name in order_by
        for field in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the non-null key values that appear in more than one row."""
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    return counts.filter(F.col("count") > 1).select(key)


def find_duplicate_key_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key. When few keys are duplicated, only the key column is shuffled."""
    return skew_aware_join(
        rows,
        materialize_unless_small(find_duplicate_keys(rows, key), "repeated-keys"),
        key,
        "left_semi",
    )


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    key: list[str],
    order_by: list[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_columns = [
        name for name in rows.columns if name not in key and name not in order_by
    ]
    aggregated = rows.groupBy(*key).agg(
        agg_func(F.struct(*nulls_last_sort_fields(order_by), *other_columns)).alias(
            "chosen"
        ),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return aggregated.select(
        *[name if name in key else f"chosen.{name}" for name in rows.columns],
        *aggregates,
    )
