"""The ``Source`` protocol for job inputs and its implementation for plain Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.times import timestamp_literal
from ordermill.operators.merge import prune_by_key_ranges
from ordermill.sources.files import FileSystem, delivery_stream


class Source(Protocol):
    """A data source that supports both batch and streaming reads."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def read_near(self, keys_df: DataFrame, column: str) -> DataFrame:
        """Read the rows that match ``keys_df`` on ``column``. The result may also include non-matching rows."""

    def read_stream(self, checkpoint: str, max_bytes: int | None = None) -> DataFrame:
        """Stream each row once for the job that uses ``checkpoint``, in micro-batches of up to about ``max_bytes``."""


@dataclass(frozen=True)
class ParquetSource:
    """A source backed by a Parquet file or directory, with an optional filter condition."""

    spark: SparkSession
    path: str
    schema: StructType
    condition: Column | None = None

    def location(self) -> str | None:
        return (
            self.path if FileSystem(self.spark, self.path).exists(self.path) else None
        )

    def read(self) -> DataFrame:
        return self._narrowed(self.spark.read.schema(self.schema).parquet(self.path))

    def read_since(self, column: str, start_time: datetime) -> DataFrame:
        return self.read().filter(F.col(column) >= timestamp_literal(start_time))

    def read_near(self, keys_df: DataFrame, column: str) -> DataFrame:
        return prune_by_key_ranges(self.read(), keys_df, column)

    def read_stream(self, checkpoint: str, max_bytes: int | None = None) -> DataFrame:
        path = self.path
        if FileSystem(self.spark, path).is_file(path):
            # A file stream requires a directory or glob pattern, so build a glob that matches only this file.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        return self._narrowed(
            delivery_stream(self.spark, max_bytes).schema(self.schema).parquet(path)
        )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        return df if self.condition is None else df.filter(self.condition)
