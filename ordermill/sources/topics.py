"""Message topics backed by Kafka or Parquet files. Both return rows with the ``schemas.MESSAGES`` schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.parquet import Source
from ordermill.sources.partitions import by_range
from ordermill.sources.table import Table

# Where a new consumer starts: the earliest offsets, the latest offsets, or an explicit offset per partition.
StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]
# Each task that publishes to a file topic assigns offsets from its own block of 2 ** 33.
_TASK_BITS = 33
# Each offset-range directory therefore holds messages from at most 128 tasks.
_RANGE_BITS = _TASK_BITS + 7
OFFSET_RANGES = by_range("topic_offset", _RANGE_BITS)


class Topic(Protocol):
    """A partitioned log of keyed messages."""

    def arrange(self, df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
        """Partition and sort messages so that each key's messages are published in ``order_by`` order."""

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Publish ``msg_key``, ``msg_value`` and ``published_at``. Equal keys go to the same partition."""

    def resolve(self, start: StartingOffsets) -> StartingOffsets:
        """Resolve ``start`` against the current topic. Partitions without an explicit offset start at the latest."""

    def read_stream(
        self, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Stream the topic from a resolved ``start`` for the job with this checkpoint."""

    def read_between(
        self, first: Mapping[int, int], last: Mapping[int, int]
    ) -> DataFrame:
        """Read messages from the ``first`` to the ``last`` offset, inclusive, in each given partition."""


@dataclass(frozen=True)
class FileTopic:
    """A table-backed topic for deployments without a broker.

    Publishing requires a ``Table``; other message sources are read-only.
    """

    log: Table | Source
    partitions: int = 3

    def read(self) -> DataFrame:
        return self.log.read()

    @staticmethod
    def arrange(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
        """Sort globally, ignoring the key, so neither the topic's partition count nor a hot key limits parallelism."""
        return df.orderBy(*order_by)

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Append messages exactly once per token. Offsets have gaps so that tasks can assign them independently."""
        df = messages_df.withColumn(
            "topic_offset", F.monotonically_increasing_id() + self._next_offset()
        )
        routing_key = F.coalesce("msg_key", F.col("topic_offset").cast("string"))
        self.log.append(
            df.withColumn(
                "topic_partition", F.pmod(F.hash(routing_key), self.partitions)
            ),
            token,
        )

    def resolve(self, start: StartingOffsets) -> StartingOffsets:
        if start == "earliest":
            return start
        end_offsets = dict(
            self.read()
            .groupBy("topic_partition")
            .agg(F.max("topic_offset") + 1)
            .collect()
        )
        return end_offsets if start == "latest" else {**end_offsets, **start}

    def read_stream(
        self, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        messages_df = self.log.read_stream(checkpoint)
        return (
            messages_df
            if start == "earliest" or not start
            else messages_df.filter(_at_or_after_offsets(start))
        )

    def read_between(
        self, first: Mapping[int, int], last: Mapping[int, int]
    ) -> DataFrame:
        min_offset = min(first.values())
        max_offset = max(last.values())
        if isinstance(self.log, Table):
            messages_df = self.log.read_within(
                "topic_offset", min_offset >> _RANGE_BITS, max_offset >> _RANGE_BITS
            )
        else:
            messages_df = self.log.read()
        partition = F.col("topic_partition")
        offset = F.col("topic_offset")
        in_range = offset.between(
            _partition_offset_map(first)[partition],
            _partition_offset_map(last)[partition],
        )
        return messages_df.filter(offset.between(min_offset, max_offset) & in_range)

    def _next_offset(self) -> int:
        """Return the start of the next task's offset block. Only the latest offset-range directory is read."""
        version = self.log.location()
        range_paths = (
            self.log.folder.files.glob(f"{version}/{OFFSET_RANGES.name}=*")
            if version
            else []
        )
        if not range_paths:
            return 0
        latest_path = max(range_paths, key=OFFSET_RANGES.number_in)
        max_offset = self.log.scan([latest_path]).agg(F.max("topic_offset")).first()[0]
        if max_offset is None:
            return (OFFSET_RANGES.number_in(latest_path) + 1) << _RANGE_BITS
        return ((max_offset >> _TASK_BITS) + 1) << _TASK_BITS


def _partition_offset_map(offsets: Mapping[int, int]) -> Column:
    return F.create_map(
        *[F.lit(value).cast("bigint") for pair in offsets.items() for value in pair]
    )


def _at_or_after_offsets(offsets: Mapping[int, int]) -> Column:
    """Match messages at or after their partition's starting offset, and all messages in partitions added later."""
    partition = F.col("topic_partition")
    offset = F.col("topic_offset")
    # The minimum-offset predicate is redundant, but unlike the map lookup it can be pushed down to skip row groups.
    in_range = (offset >= min(offsets.values())) & (
        offset >= _partition_offset_map(offsets)[partition]
    )
    return in_range | ~partition.isin(*offsets)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package."""

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 3
    max_per_batch: int | None = None
    client_options: Mapping[str, str] = field(default_factory=dict)

    # Kafka's sentinel for the latest offset of a partition.
    END = -1

    @staticmethod
    def arrange(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
        """Route each key to a single task and sort, because Kafka guarantees ordering only per producer."""
        routing_key = F.coalesce(
            F.col(key).cast("string"), F.xxhash64(*order_by).cast("string")
        )
        return df.repartition(routing_key).sortWithinPartitions(*order_by)

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Publish messages at least once; the merge task ignores duplicates caused by retries."""
        self.to_records(messages_df).write.format("kafka").options(
            **self.write_options()
        ).save()

    def resolve(self, start: StartingOffsets) -> StartingOffsets:
        return (
            start
            if isinstance(start, str)
            else {**dict.fromkeys(range(self.partitions), self.END), **start}
        )

    def read_stream(
        self, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(start)
        )
        return self.from_records(reader.load())

    def read_between(
        self, first: Mapping[int, int], last: Mapping[int, int]
    ) -> DataFrame:
        return self.from_records(
            self.spark.read.format("kafka")
            .options(**self.range_options(first, last))
            .load()
        )

    def range_options(
        self, first: Mapping[int, int], last: Mapping[int, int]
    ) -> dict[str, str]:
        end_offsets = {partition: offset + 1 for partition, offset in last.items()}
        bounds = {
            "assign": list(first),
            "startingOffsets": dict(first),
            "endingOffsets": end_offsets,
        }
        return {
            **{name: json.dumps({self.name: value}) for name, value in bounds.items()},
            **self._connection(),
        }

    def write_options(self) -> dict[str, str]:
        producer_options = {
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.compression.type": "gzip",
        }
        return {"topic": self.name, **producer_options, **self._connection()}

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        offsets = (
            start if isinstance(start, str) else json.dumps({self.name: dict(start)})
        )
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_per_batch)}
            if self.max_per_batch
            else {}
        )
        # Split a large offset range in one partition across several tasks.
        split_options = {"maxRecordsPerPartition": "500000"}
        return {
            "subscribe": self.name,
            "startingOffsets": offsets,
            **rate_limit,
            **split_options,
            **self._connection(),
        }

    @staticmethod
    def to_records(messages_df: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        return messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema."""
        since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL '0.000001' SECOND")
        return records_df.select(
            F.col("partition").cast("bigint").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").alias("msg_value"),
            (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("published_at"),
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.client_options}
