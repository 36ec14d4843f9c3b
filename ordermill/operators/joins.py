"""Skew-aware joins between a large DataFrame and a lookup table with one row per key."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import fits_broadcast, input_bytes

# With this many counters, the error in a frequent value's count is below 0.1% of all rows.
_SKETCH_CAPACITY = 4000
# Per-task sketches are merged in two levels so that no single task has to read every sketch of a large scan.
_SKETCHES_PER_MERGE = 1000
_HOT_KEY_MIN_SHARE = 0.005
_SAMPLE_BYTES = 4 * 2**20


def estimate_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Estimate which values account for at least ``share`` of a column's non-null rows.

    Returns at most 1 / ``share`` rows (``item``, ``count``, ``total_rows``), in one pass without shuffling the column.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    sketches = values.groupBy(
        F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    ).agg(
        F.expr(f"approx_top_k_accumulate(value, {_SKETCH_CAPACITY})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_SKETCH_CAPACITY}), {int(1 / share)})"
    )
    estimates = sketches.groupBy(F.lit(True)).agg(
        top_k.alias("top"), F.sum("rows").alias("total_rows")
    )
    return estimates.select(F.inline("top"), "total_rows").filter(
        F.col("count") >= F.col("total_rows") * share
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, key, how)`` without sending all rows of a hot key to one task.

    ``lookup`` is broadcast if it fits the session's broadcast threshold. Otherwise, a first pass over the join key
    detects hot keys. Their rows are salted across all shuffle partitions, and only their lookup rows are replicated.
    Adaptive query execution also splits skewed partitions, but not before an aggregation that reuses the join key.

    If ``df`` is expensive to compute, pass its materialized source as ``origin`` to use for hot key detection.
    """
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(key)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use several salts per partition, since hashing distributes them unevenly.
    num_salts = 4 * num_partitions
    # Skip keys with fewer rows than salts: the replicated lookup rows would outnumber them.
    is_hot = F.col(key).isin(
        find_hot_keys(df if origin is None else origin, key, min_rows=num_salts)
    )
    # Hash another column and the input partition id: unlike a random salt, this is stable across task retries.
    salt = F.pmod(
        F.hash(*df.drop(key).columns[:1], F.spark_partition_id()), F.lit(num_salts)
    )
    salted = df.withColumn("_salt", F.when(is_hot | F.isnull(key), salt).otherwise(0))
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    if fits_broadcast(lookup, num_partitions):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid a sort.
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: str, min_rows: int = 1) -> list:
    """Return up to 200 hot keys, estimated from a sample. Sampling error affects partitioning, not join results."""
    fraction = min(1.0, _SAMPLE_BYTES / (input_bytes(df) + 1))
    frequent = estimate_frequent_values(
        df.select(key).sample(fraction=fraction, seed=1), key, _HOT_KEY_MIN_SHARE
    )
    return [
        row.item
        for row in frequent.filter(F.col("count") >= fraction * min_rows).collect()
    ]
