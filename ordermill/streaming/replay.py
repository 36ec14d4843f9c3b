"""Replay order CSV files to the order topic."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.csv_records import LINE_ORDER, parse_lines
from ordermill.operators.events import encode_orders
from ordermill.operators.frames import persisted
from ordermill.operators.joins import skew_aware_join
from ordermill.schemas import LONG, ORDER_RECORD, TEXT, field, make_schema
from ordermill.sources.csv_files import ensure_line_numbers
from ordermill.sources.parquet import Source
from ordermill.sources.topics import Topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.job import BoundedJob

_BATCHES = make_schema(field("batch", TEXT), field("sent", LONG), field("failed", LONG))


class Replay(BoundedJob):
    """Publishes one keyed event per valid line, in line order, and quarantines malformed lines.

    ``max_files`` is the rate limit: at most that many files are published per interval, in file name order.
    """

    interval = "5 seconds"

    def __init__(
        self,
        warehouse: Warehouse,
        lines: Source,
        topic: Topic,
        max_files: int | None = None,
    ) -> None:
        super().__init__(warehouse, "replay", ["file_name"], max_files)
        self.lines = lines
        self.topic = topic
        self._pause = 0.0
        self.batches = warehouse.table("ops/replay_batches", _BATCHES)

    def stream(self) -> DataFrame:
        return self.lines.read_stream(self.checkpoint)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        return skew_aware_join(
            self.lines.read_near(keys, "file_name"), keys, "file_name", "left_semi"
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        trigger = self.warehouse.spark._jvm.org.apache.spark.sql.streaming.Trigger
        self._pause = (
            trigger.ProcessingTime(interval or self.interval).intervalMs() / 1000
        )
        return super().start(interval)

    def process(self, batch: DataFrame, token: str) -> None:
        is_valid = F.isnull("reason")
        with persisted(
            parse_lines(ensure_line_numbers(batch), ORDER_RECORD)
        ) as records:
            # Encode first, since arrange() may shuffle all messages with the same key to a single task.
            messages = encode_orders(records.filter(is_valid), self.warehouse.clock())
            self.topic.publish(
                self.topic.arrange(messages, "msg_key", LINE_ORDER), token
            )
            self.warehouse.rejected_lines.append(
                records.filter(~is_valid).withColumn("entity", F.lit("orders")), token
            )
            counts = records.agg(
                F.count_if(is_valid).alias("sent"),
                F.count_if(~is_valid).alias("failed"),
            )
            self.batches.append(counts.withColumn("batch", F.lit(token)), token)

    def totals(self) -> DataFrame:
        """Return a single row with the ``sent`` and ``failed`` line counts across all runs."""
        return self.batches.read().agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in ("sent", "failed")]
        )

    def status(self) -> dict[str, object]:
        return {**super().status(), **self.totals().first().asDict()}

    def _parts(self, batch: DataFrame, token: str) -> Iterator[tuple[DataFrame, str]]:
        for index, chunk in enumerate(super()._parts(batch, token)):
            self._stopping.wait(self._pause if index else 0)
            yield chunk
