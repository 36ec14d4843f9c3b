"""DataFrame utilities for materialization, caching, size estimation, parallelism and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import setting, work_folder
from ordermill.sources.files import FileSystem

Result = TypeVar("Result")

_SCAN_TASK_BYTES = 4 * 2**20
_LEAST_TASK_BYTES = 128 * 2**10
_MOST_SPREAD_TASKS = 16
# The size Spark reports when statistics are unavailable.
_UNKNOWN_BYTES = 2**63 - 1


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through expensive expressions.

    Spark pushes a downstream filter below a projection by inlining the projection's expressions, which would reparse
    the same text for each reference. Filters on a generator's output are not pushed down.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(
        *other_cols,
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared work folder and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size statistics, so
    a join broadcasts the result if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return _stored_in(work_folder(rows.sparkSession, label), rows)


@contextmanager
def scratch(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose files are deleted on exit. Do not read its results after the block."""
    folder = work_folder(spark, label)
    try:
        yield lambda rows: _stored_in(f"{folder}/{uuid4().hex}", rows)
    finally:
        FileSystem(spark, folder).remove(folder)


@contextmanager
def spooled(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame to ``scratch`` files for the block. Prefer this to ``persisted`` for full, wide tables.

    A cached partition is many times larger than its source files, and a task must fetch all of it to read one column.
    Parquet files are compressed, are split across tasks by their actual size, and support column pruning.
    """
    with scratch(rows.sparkSession, label) as materialize_temp:
        yield materialize_temp(rows)


def _stored_in(folder: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    # Shuffle files are not needed after the write, so clean them up without waiting for garbage collection.
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(rows: DataFrame) -> int:
    """Return the size of a DataFrame's largest source table. Unlike ``estimated_bytes``, joins do not inflate it."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def fits_broadcast(rows: DataFrame, num_parts: int = 1) -> bool:
    """Whether the rows, or each of several even parts, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows)
        <= num_parts * rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_unless_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame unless it is known to be broadcastable. Useful for small results of large inputs."""
    return rows if fits_broadcast(rows) else materialize(rows, label)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work. Large inputs are returned unchanged.

    Spark assigns each task at least 4 MB of files, which takes seconds to parse while a micro-batch's other cores idle.
    """
    if rows.isStreaming:
        return rows
    size = estimated_bytes(rows)
    num_partitions = min(
        size // _LEAST_TASK_BYTES,
        _MOST_SPREAD_TASKS,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions >= 2 * (size // _SCAN_TASK_BYTES + 1)
        else rows
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes and unpersist it on exit. Lost blocks are recomputed."""
    # Persisting a DataFrame known to be empty would prevent the optimizer from propagating the empty relation.
    if estimated_bytes(rows.select("*")) > 0:
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames with ``union_by_name``, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )
