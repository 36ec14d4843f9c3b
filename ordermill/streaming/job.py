"""Base classes for streaming jobs."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from threading import Event, Lock
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.frames import persisted, scratch
from ordermill.operators.ordering import number_rows
from ordermill.session import PERSIST_SETTINGS
from ordermill.sources.files import FileSystem
from ordermill.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A checkpointed streaming query that writes each micro-batch to warehouse tables.

    Spark commits a batch's offsets only after ``process`` returns, and retries the batch after a failure. The retry
    uses the same idempotency token, so tables skip any writes that were already committed.
    """

    interval = "1 minute"
    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.name = name
        self.checkpoint = warehouse.checkpoint(name)
        self._query: StreamingQuery | None = None
        self._open_batch = Lock()
        self._stopping = Event()

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch: DataFrame, token: str) -> None:
        """Write one micro-batch, passing the idempotency ``token`` to every write."""

    def drain(self) -> Self:
        """Process all available data, then stop."""
        self._launch(availableNow=True)
        self.wait()
        return self

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query in the background with a trigger interval such as ``"5 seconds"``."""
        return self._launch(processingTime=interval or self.interval)

    def wait(self, timeout_seconds: int | None = None) -> bool:
        """Wait for the job to terminate and return whether it did. Raise the query's exception if it failed."""
        try:
            return self._query.awaitTermination(timeout_seconds) is not False
        except StreamingQueryException:
            if not self._stopping.is_set():
                raise
            return True

    def stop(self) -> None:
        """Stop after the in-flight batch finishes. A batch that starts during shutdown is retried on the next run."""
        self._stopping.set()
        with self._open_batch:
            query = self._query
        if query:
            query.stop()

    def status(self) -> dict[str, object]:
        """Return whether the job is running, its current activity, and the error that terminated it, if any."""
        query = self._query
        error = query and not self._stopping.is_set() and query.exception()
        return {
            "job": self.name,
            "running": bool(query and query.isActive),
            "activity": query.status["message"] if query else "Not started",
            "error": str(error) if error else None,
        }

    def _parts(self, batch: DataFrame, token: str) -> Iterator[tuple[DataFrame, str]]:
        """Yield each chunk of a micro-batch with its idempotency token. By default, the batch is a single chunk."""
        yield batch, token

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        self._stopping.clear()
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        self._query = (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        return self._query

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The batch uses the query's cloned session, so this does not affect the caller's configuration.
        for name, value in PERSIST_SETTINGS.items():
            batch.sparkSession.conf.set(name, value)
        # The query id is stored in the checkpoint. A new checkpoint restarts batch ids at 0, but under a new query id.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        for chunk, token in self._parts(
            batch, f"{query_id.replace('-', '')}_{batch_id}"
        ):
            start_time = time.monotonic()
            with self._open_batch:
                if self._stopping.is_set():
                    # Returning instead would commit the whole micro-batch.
                    raise InterruptedError(f"{self.name} was asked to stop")
                if self.output_mode == "append":
                    self.process(chunk, token)
                else:
                    # A streaming aggregation commits state when its output is evaluated, so materialize it exactly
                    # once, even if the writes are skipped or there are several of them.
                    with persisted(chunk):
                        chunk.count()
                        self.process(chunk, token)
            _log.info(
                "%s wrote batch %s in %.1f s",
                self.name,
                token.partition("_")[2],
                time.monotonic() - start_time,
            )


class BoundedJob(StreamJob):
    """A job that processes at most ``limit`` units, such as messages or files, per batch, in key order.

    Spark's file source can only limit a micro-batch by whole files, in modification time order, so this class splits
    each micro-batch into chunks. The bounds of the in-flight chunk are saved in the checkpoint, and a restart resumes
    from there, even if the limit has changed.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, unit_key: list[str], limit: int | None
    ) -> None:
        if limit is not None and limit < 1:
            raise ValueError(f"a batch cannot be limited to {limit}")
        super().__init__(warehouse, name)
        self._unit_key = unit_key
        self._limit = limit

    @abstractmethod
    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Read the source rows for the given unit keys, without scanning other units."""

    def _parts(self, batch: DataFrame, token: str) -> Iterator[tuple[DataFrame, str]]:
        fs = FileSystem(self.warehouse.spark, self.checkpoint)
        marker_path = f"{self.checkpoint}/open-part"
        saved_token, *bounds = (fs.read_mark(marker_path) or "").split("-")
        # end == 0 means the micro-batch is not split.
        if saved_token == token:
            start, end = map(int, bounds)
        else:
            start = 0
            end = self._limit if self._limit and batch.count() > self._limit else 0
        if not end:
            fs.set_mark(marker_path, f"{token}-0-0")
            yield batch, token
            return
        with scratch(batch.sparkSession, "backlog") as store:
            keys = store(
                number_rows(
                    store(batch.select(*self._unit_key).distinct()),
                    self._unit_key,
                    store,
                )
            )
            key_count = keys.count()
            while start < key_count:
                fs.set_mark(marker_path, f"{token}-{start}-{end}")
                yield self.rows_of(
                    keys.filter(F.col("position").between(start + 1, end))
                ), f"{token}_{start}"
                start, end = end, end + (self._limit or key_count)
