"""Merge operations, implemented as joins because plain Parquet has no ``MERGE INTO``.

The source of an upsert must have one row per key. Full outer joins are avoided so that a small source can be broadcast
without shuffling the target.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import fits_broadcast
from ordermill.operators.joins import skew_aware_join
from ordermill.schemas import TIME


def filter_new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in the target. Only the target's key column is read."""
    return source.join(
        _get_existing_keys(target, source, key), key, "left_anti"
    ).select(*source.columns)


def filter_existing_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is already in the target (the complement of ``filter_new_rows``)."""
    return source.join(
        _get_existing_keys(target, source, key), key, "left_semi"
    ).select(*source.columns)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Update matched target rows with all source values, including nulls, and insert unmatched source rows.

    Duplicate keys in the target are preserved.
    """
    value_columns = [name for name in target.columns if name != key]
    joined = skew_aware_join(
        target,
        source.select(key, F.struct(*value_columns).alias("update")),
        key,
        "left",
    )
    is_unmatched = F.isnull("update")
    updated = joined.withColumns(
        {
            name: F.when(is_unmatched, F.col(name)).otherwise(F.col(f"update.{name}"))
            for name in value_columns
        }
    )
    return updated.select(*target.columns).unionByName(
        filter_new_rows(target, source, key)
    )


def upsert_unique(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Upsert in a single pass. The target must have one row per key."""
    return (
        target.join(source, key, "left_anti")
        .select(*target.columns)
        .unionByName(source)
    )


def prune_by_key_ranges(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Filter the target to ranges covering the source's keys, so that predicate pushdown skips other row groups.

    There is one range per key length, so a low outlier id does not widen the range of new, high ids to the whole table.
    Small targets are not pruned, as they do not justify the extra pass over the source. Neither are timestamp keys,
    which Spark cannot use for data skipping.
    """
    if fits_broadcast(target) or target.schema[key].dataType == TIME:
        return target
    ranges = (
        source.groupBy(F.length(key))
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .collect()
    )
    return target.filter(
        reduce(
            or_,
            [F.col(key).between(bounds.low, bounds.high) for bounds in ranges],
            F.lit(False),
        )
    )


def _get_existing_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the target keys to use as the right side of an anti or semi join.

    These joins can broadcast only their right side, so a large target is first filtered to a small source's keys.
    """
    target_keys = target.select(key)
    source_keys = source.select(key)
    if fits_broadcast(target_keys):
        return target_keys
    if fits_broadcast(source_keys):
        # The matching keys are a subset of the source keys, so they are also small enough to broadcast.
        return F.broadcast(
            target_keys.join(F.broadcast(source_keys), key, "left_semi").distinct()
        )
    return target_keys.distinct()
