"""Ingest messages from the order topic into the raw table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_literal
from ordermill.operators.events import raw_rows, validate_messages
from ordermill.operators.frames import union_with_labels, persisted
from ordermill.operators.monitoring import latest_committed_offsets
from ordermill.operators.reconcile import POSITION_COLUMNS
from ordermill.schemas import (
    CONSUMER_BATCHES,
    CONSUMER_COUNTS,
    EVENTS,
    MESSAGES,
    make_schema,
)
from ordermill.sources.files import FileSystem
from ordermill.sources.partitions import by_day
from ordermill.sources.topics import StartingOffsets, Topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.job import BoundedJob

# The consumer group that writes the warehouse's raw table. Other groups each get their own, including message keys.
LANDING = "landing"
# Roughly 10 GB of payloads.
MAX_MESSAGES = 50_000_000

_KEYED_EVENTS = make_schema(*EVENTS, MESSAGES["msg_key"])


def get_group_offsets(commits_df: DataFrame, group: str) -> dict[int, int]:
    """Return a consumer group's latest committed offset per partition from a commit log, usable as ``start``."""
    offsets_df = latest_committed_offsets(commits_df.filter(F.col("group_id") == group))
    return dict(offsets_df.select("topic_partition", "committed_offset").collect())


class Consumer(BoundedJob):
    """Ingests full events into an append-only raw table and quarantines invalid messages with a rejection reason.

    ``start`` applies only to a group's first run; later runs resume from its checkpoint. After each batch is written,
    its counts and the group's new offsets are appended to ``batches``, which also serves as the commit log. A batch
    contains at most ``max_messages``, taken in ascending offset order.
    """

    interval = "5 seconds"

    def __init__(
        self,
        warehouse: Warehouse,
        topic: Topic,
        group: str = LANDING,
        start: StartingOffsets = "earliest",
        max_messages: int | None = MAX_MESSAGES,
    ) -> None:
        super().__init__(
            warehouse,
            f"consumer-{group}",
            ["topic_offset", "topic_partition"],
            max_messages,
        )
        self.topic = topic
        self.group = group
        self._start = start
        batch_fields = [CONSUMER_BATCHES["batch"]]
        group_table = warehouse.table(
            f"raw/{group}_copy",
            _KEYED_EVENTS,
            by_day("created_at"),
            hidden=batch_fields,
        )
        self.raw = warehouse.events if group == LANDING else group_table
        self.rejects = warehouse.quarantine(
            f"{group}_messages", MESSAGES, hidden=batch_fields
        )
        self.batches = warehouse.consumer_batches

    def stream(self) -> DataFrame:
        return self.topic.read_stream(self.checkpoint, self._first_start())

    def rows_of(self, offsets_df: DataFrame) -> DataFrame:
        offset_ranges = (
            offsets_df.groupBy("topic_partition")
            .agg(F.min("topic_offset"), F.max("topic_offset"))
            .collect()
        )
        return self.topic.read_between(
            *({row[0]: row[index] for row in offset_ranges} for index in (1, 2))
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        now = self.warehouse.clock()
        with persisted(validate_messages(batch_df)) as validated_df:
            self.raw.append(
                raw_rows(validated_df, now).withColumn("batch", F.lit(token)), token
            )
            self.rejects.append(
                validated_df.filter(F.isnotnull("reason")).withColumn(
                    "batch", F.lit(token)
                ),
                token,
            )
            counts_df = validated_df.groupBy("topic_partition").agg(
                F.count("*").alias("received"),
                F.count_if(F.isnull("reason")).alias("processed"),
                F.count("reason").alias("failed"),
                F.zeroifnull(F.sum(F.length("msg_value"))).alias("value_bytes"),
                F.min("topic_offset").alias("first_offset"),
                (F.max("topic_offset") + 1).alias("committed_offset"),
            )
            commit_cols = {
                "group_id": F.lit(self.group),
                "batch": F.lit(token),
                "committed_at": timestamp_literal(now),
            }
            self.batches.append(counts_df.withColumns(commit_cols), token)

    def totals(self) -> DataFrame:
        """Return the counts and offset range per partition across all runs."""
        by_partition = self._own_batches().groupBy("topic_partition")
        return by_partition.agg(
            *[F.sum(name).alias(name) for name in CONSUMER_COUNTS],
            F.min("first_offset").alias("first_offset"),
            (F.max("committed_offset") - 1).alias("last_offset"),
        )

    def outcomes(self) -> DataFrame:
        """Return each consumed message's partition, offset, ``outcome`` (landed or rejected) and ``batch``."""
        column_mapping = dict(
            zip(["source_partition", "source_offset"], POSITION_COLUMNS)
        )
        landed_df = self.raw.read(hidden=True).withColumnsRenamed(column_mapping)
        return union_with_labels(
            "outcome", {"landed": landed_df, "rejected": self.rejects.read(hidden=True)}
        )

    def status(self) -> dict[str, object]:
        totals_df = self._own_batches().agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in CONSUMER_COUNTS]
        )
        return {**super().status(), **totals_df.first().asDict()}

    def _own_batches(self) -> DataFrame:
        return self.batches.read().filter(F.col("group_id") == self.group)

    def _first_start(self) -> StartingOffsets:
        """Return the group's initial offsets, saved because "latest" would resolve differently after each restart."""
        path = f"{self.checkpoint}/start.json"
        fs = FileSystem(self.warehouse.spark, path)
        if not fs.exists(path):
            fs.write_text(path, json.dumps(self.topic.resolve(self._start)))
        start = json.loads(fs.read_text(path))
        return (
            start
            if isinstance(start, str)
            else {int(partition): offset for partition, offset in start.items()}
        )
