"""Retention jobs that archive old rows from the raw table and the topic once every job has consumed them.

Streaming jobs list their source table's files in every micro-batch. Archiving and compacting consumed data keeps that
listing cost from growing with the table's history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import midnight_before, timestamp_literal
from ordermill.jobs.maintenance import compact_partitions
from ordermill.operators.frames import materialize_unless_small
from ordermill.operators.joins import skew_aware_join
from ordermill.sources.commits import TABLE_RELATIVE_PATH_PATTERN, table_relative_path
from ordermill.sources.followers import IncrementalReader
from ordermill.sources.table import Table
from ordermill.sources.topics import OFFSET_RANGES
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.consumer import Consumer
from ordermill.streaming.merge_task import MergeTask


def archive_events(
    warehouse: Warehouse,
    as_of: datetime,
    keep_days: int = 7,
    waiting: DataFrame | None = None,
) -> None:
    """Move raw rows ingested before the retention cutoff to ``archived_events``.

    The cutoff is midnight ``keep_days`` days before ``as_of``. Rows that a stream has not read yet and rows with a null
    ingestion time are retained. If the merge reads from another source, pass its pending events as ``waiting`` to also
    retain rows with those event ids. Safe to retry after a failure.
    """
    table = warehouse.events
    cutoff = midnight_before(as_of, keep_days)
    [day_level] = table.levels
    awaited = [MergeTask(warehouse).checkpoint] if waiting is None else []
    consumed_parts = _consumed(warehouse, table, awaited)
    candidate_parts = [
        part
        for part in consumed_parts
        if (day_level.number_in(part) or 0) < day_level.number_at(cutoff)
    ]
    _move_to_archive(table, warehouse.archived_events, candidate_parts, cutoff, waiting)


def archive_messages(warehouse: Warehouse, as_of: datetime, keep_days: int = 7) -> None:
    """Move consumed messages older than the retention cutoff from the warehouse's topic to ``archived_messages``.

    The latest offset range is always retained because new offsets are derived from it.
    """
    table = warehouse.topic.log
    latest_range = max(map(OFFSET_RANGES.number_in, table.parts()), default=0)
    consumed_parts = _consumed(
        warehouse, table, [Consumer(warehouse, warehouse.topic).checkpoint]
    )
    candidate_parts = [
        part for part in consumed_parts if OFFSET_RANGES.number_in(part) < latest_range
    ]
    _move_to_archive(
        table,
        warehouse.archived_messages,
        candidate_parts,
        midnight_before(as_of, keep_days),
    )


def compact_consumed_batches(warehouse: Warehouse) -> None:
    """Compact the consumed batches remaining in the raw table and the topic into one directory per partition."""
    for table in (warehouse.events, warehouse.topic.log):
        compact_partitions(table, _consumed(warehouse, table, awaited=[]))


def _consumed(warehouse: Warehouse, table: Table, awaited: list[str]) -> list[str]:
    """Return the part paths that every stream has consumed, and retire superseded versions that no stream needs.

    ``awaited`` lists the checkpoints of jobs that count as readers even if they have never run.
    """
    parts = table.parts()
    superseded_versions = table.folder.versions()[:-1]
    readers = [
        *warehouse.followers(table),
        *(IncrementalReader(table.folder, checkpoint) for checkpoint in awaited),
    ]
    pending_files = {path for reader in readers for path in reader.waiting_files()}
    pending_paths = (
        pending_files
        | {path.rpartition("/")[0] for path in pending_files}
        | {path.partition("/")[0] for path in pending_files}
    )
    for version in superseded_versions:
        if table_relative_path(version) not in pending_paths:
            table.folder.retire(version)
    return [part for part in parts if table_relative_path(part) not in pending_paths]


def _move_to_archive(
    table: Table,
    archive: Table,
    parts: list[str],
    cutoff: datetime,
    waiting: DataFrame | None = None,
) -> None:
    """Move rows older than ``cutoff`` from ``parts`` to ``archive``, excluding the event ids in ``waiting``.

    The archive is written first and records each row's source file, so retrying after a failure adds no duplicates.
    """
    if not parts:
        return
    timestamp_column = archive.levels[0].column
    if waiting is not None:
        waiting = materialize_unless_small(
            waiting.select("event_id", F.lit(True).alias("waits")).distinct(), "waiting"
        )

    def read_with_archive_flag(paths: list[str]) -> DataFrame:
        df = table.scan(paths).withColumn(
            "origin",
            F.regexp_extract("_metadata.file_path", TABLE_RELATIVE_PATH_PATTERN, 1),
        )
        is_expired = (F.col(timestamp_column) < timestamp_literal(cutoff)).eqNullSafe(
            True
        )
        if waiting is None:
            return df.withColumn("goes", is_expired)
        return skew_aware_join(df, waiting, "event_id", "left").withColumn(
            "goes", is_expired & F.isnull("waits")
        )

    affected_files = {
        row.origin
        for row in read_with_archive_flag(parts)
        .filter("goes")
        .select("origin")
        .distinct()
        .collect()
    }
    affected_paths = affected_files | {
        path.rpartition("/")[0] for path in affected_files
    }
    if parts := [part for part in parts if table_relative_path(part) in affected_paths]:
        flagged_df = read_with_archive_flag(parts)
        to_archive_df = flagged_df.filter("goes")
        archived_files_df = (
            archive.read_near(to_archive_df, timestamp_column, hidden=True)
            .select("origin")
            .distinct()
        )
        archive.append(
            skew_aware_join(
                to_archive_df,
                materialize_unless_small(archived_files_df, "archived-files"),
                "origin",
                "left_anti",
            )
        )
        table.replace_parts(parts, flagged_df.filter(~F.col("goes")))
