"""Partitioned Parquet tables with idempotent writes.

An idempotency token identifies a unit of work, such as a micro-batch. A write is skipped if its token is already
committed. This requires a file system with atomic directory renames and at most one job rewriting a table at a time;
only appends may run concurrently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordermill.functions.times import timestamp_literal
from ordermill.operators.merge import prune_by_key_ranges, upsert_unique
from ordermill.schemas import make_schema
from ordermill.session import setting
from ordermill.sources.commits import (
    APPENDED,
    REWRITTEN,
    WRITE,
    TableFolder,
    is_rewritten,
    table_relative_path,
)
from ordermill.sources.files import file_stream
from ordermill.sources.followers import IncrementalReader
from ordermill.sources.partitions import PartitionLevel, by_range, choose_id_bits

# Opening a file costs more than writing a few thousand rows, so spread many small partitions across several tasks.
_MIN_PARTITION_SIZE_SETTING = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "32k",
)


class Table:
    """A versioned Parquet table. A table that has never been written reads as empty.

    Files are partitioned by ``levels`` and sorted by the first level's column. ``hidden`` columns are stored when
    present in the input and read only on request. ``gather`` rebalances appended rows into few files per partition;
    enable it when appends span many partitions or many tasks each write only a few rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *levels: PartitionLevel,
        hidden: Sequence[StructField] = (),
        gather: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.levels = levels
        self.folder = TableFolder(spark, path, len(levels))
        self._hidden = hidden
        self._gather = gather
        self._is_fitted = any(level.is_fitted for level in levels)
        self._expected_parts: list[str] | None = None

    def location(self) -> str | None:
        """Return the directory of the current version, or None if the table does not exist."""
        return next(reversed(self.folder.versions()), None)

    def create(self) -> str:
        """Create the table if it does not exist, and return its location."""
        return self.folder.create()

    def parts(self) -> list[str]:
        """List the current data directories and loose files. Each comes from one write to one partition."""
        version = self.location()
        return (
            self.folder.parts(version) + self.folder.loose_files(version)
            if version
            else []
        )

    def scan(self, paths: Sequence[str], hidden: bool = False) -> DataFrame:
        """Read the rows under the given table paths."""
        schema = make_schema(*self.schema, *(self._hidden if hidden else ()))
        if paths:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        # limit(0) marks the relation as empty, which lets the optimizer eliminate joins against it.
        return self.spark.range(0).select().to(schema.toNullable()).limit(0)

    def read(self, hidden: bool = False) -> DataFrame:
        """Read a snapshot of the table; later writes are not visible in the returned DataFrame."""
        return self.scan(self.folder.versions()[-1:], hidden)

    def read_existing(self) -> DataFrame:
        """Like ``read``, but raise ``FileNotFoundError`` if the table does not exist."""
        if self.location() is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.read()

    def read_appended(self) -> DataFrame:
        """Read the appended rows that have not been rewritten."""
        return self.scan([part for part in self.parts() if not is_rewritten(part)])

    def read_since(self, column: str, start_time: datetime) -> DataFrame:
        """Read rows where ``column`` is at or after ``start_time``. Files in earlier partitions are not listed."""
        level = next((level for level in self.levels if level.column == column), None)
        df = (
            self.read_within(column, level.number_at(start_time))
            if level
            else self.read()
        )
        return df.filter(F.col(column) >= timestamp_literal(start_time))

    def read_within(
        self, column: str, lower: int, upper: float = math.inf
    ) -> DataFrame:
        """Read the partitions of ``column`` with partition values in an inclusive range, plus any loose files."""
        version = self.location()
        if not version:
            return self.read()
        levels = self.levels[
            : [level.column for level in self.levels].index(column) + 1
        ]
        partition_paths = self.folder.files.glob(
            "/".join([version, *(f"{level.name}=*" for level in levels)])
        )
        values = {path: levels[-1].number_in(path) for path in partition_paths}
        matching_paths = [
            path
            for path, value in values.items()
            if value is not None and lower <= value <= upper
        ]
        return self.scan(matching_paths + self.folder.loose_files(version))

    def read_near(
        self, keys_df: DataFrame, column: str, hidden: bool = False
    ) -> DataFrame:
        """Read only the partitions and row groups that may contain the ``column`` values in ``keys_df``."""
        version = self.location()
        if not version or not self.levels or self.levels[0].column != column:
            return prune_by_key_ranges(self.read(hidden), keys_df, column)
        candidates = [
            f"{version}/{name}"
            for name in _collect_partition_paths(
                keys_df, self._levels(self._id_bits())[:1]
            )
        ]
        paths = [
            *filter(self.folder.files.exists, candidates),
            *self.folder.loose_files(version),
        ]
        return prune_by_key_ranges(self.scan(paths, hidden), keys_df, column)

    def read_stream(self, checkpoint: str, max_bytes: int | None = None) -> DataFrame:
        """Stream the table's snapshot as of the job's first run, then each appended row exactly once."""
        reader = file_stream(self.spark, max_bytes).schema(self.schema)
        df = reader.parquet(f"{self.path}/v[0-9]*", recursiveFileLookup=True)
        return df.filter(
            IncrementalReader(self.folder, checkpoint)
            .begin()
            .takes(F.col("_metadata.file_path"))
        )

    def read_waiting(self, checkpoint: str) -> DataFrame:
        """Read the ``read_stream`` rows that the job has not yet consumed, without advancing its checkpoint."""
        return self.scan(
            [
                f"{self.path}/{name}"
                for name in IncrementalReader(self.folder, checkpoint).waiting_files()
            ]
        )

    def holds(self, token: str | None) -> bool:
        """Return whether a write with this token has been committed."""
        return token is not None and self.folder.holds(token)

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append rows without modifying existing files. The cost is independent of the existing file count."""
        if self._is_due(token):
            with self._staged(df, APPENDED) as staging_dir:
                self.folder.commit_parts(staging_dir, [], token)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with a new version. ``df`` may be derived from the current version."""
        if self._is_due(token):
            with self._staged(df, REWRITTEN, as_version=True) as staging_dir:
                if (
                    self._expected_parts is not None
                    and self.parts() != self._expected_parts
                ):
                    raise RuntimeError(
                        f"{self.path} was written to during its rewrite; pause its writers and retry"
                    )
                self.folder.commit_version(staging_dir, token)

    def replace_parts(
        self, parts: list[str], df: DataFrame, token: str | None = None
    ) -> None:
        """Replace the given ``parts`` with ``df``, leaving all other files unchanged."""
        if self._is_due(token):
            with self._staged(df, REWRITTEN) as staging_dir:
                self.folder.commit_parts(staging_dir, parts, token)

    def restate(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        token: str | None = None,
    ) -> None:
        """Rewrite the partitions that ``affected_df`` maps to by applying ``transform`` to their existing rows."""
        if not self._is_due(token):
            return
        version = self.location()
        if not version or not self.levels:
            self.replace(transform(self.read(hidden=True)), token)
        elif partitions := _collect_partition_paths(
            affected_df, self._levels(self._id_bits())
        ):
            parts = [
                part
                for partition in partitions
                for part in self.folder.parts(version, partition)
            ]
            parts += self.folder.loose_files(version)
            self.replace_parts(parts, transform(self.scan(parts, hidden=True)), token)

    def upsert(self, df: DataFrame, key: list[str], token: str | None = None) -> None:
        """Update or insert rows by a unique key, which must determine their partition."""
        self.restate(
            df,
            lambda target_df: upsert_unique(
                target_df, df.select(target_df.columns), key
            ),
            token,
        )

    @contextmanager
    def rewriting(self) -> Iterator[DataFrame]:
        """Yield a snapshot to rewrite. If another job writes concurrently, ``replace`` fails to prevent data loss."""
        self._expected_parts = self.parts()
        try:
            yield self.read(hidden=True)
        finally:
            self._expected_parts = None

    def register(self, catalog_name: str) -> None:
        """Register a catalog table to be refreshed after every write by any job."""
        self.folder.files.make_folder(f"{self.path}/_catalog/{catalog_name}")
        self._update_catalog()

    def _id_bits(self) -> int | None:
        """Return the bit width of the current version's ID ranges, or None until one of them contains rows."""
        version = self._is_fitted and self.location()
        bits = version and self.folder.files.read_mark(f"{version}/_id_bits")
        return int(bits) if bits else None

    def _levels(self, bits: int | None) -> Sequence[PartitionLevel]:
        return [
            by_range(level.column, bits) if bits and level.is_fitted else level
            for level in self.levels
        ]

    def _is_due(self, token: str | None) -> bool:
        """Return whether the write is pending. If not, sync the catalog in case the first attempt failed to do so."""
        if self.holds(token):
            self._update_catalog()
            return False
        return True

    def _update_catalog(self) -> None:
        """Sync the registered catalog tables. Each has a marker recording the version it points to."""
        fs = self.folder.files
        for marker in fs.glob(f"{self.path}/_catalog/*"):
            name = marker.rpartition("/")[2]
            version = self.location()
            if self.spark.catalog.tableExists(name):
                if fs.read_mark(marker) != table_relative_path(version):
                    sql_args = {"name": name, "folder": version}
                    self.spark.sql(
                        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_args
                    )
                    fs.set_mark(marker, table_relative_path(version))
                self.spark.catalog.refreshTable(name)

    @contextmanager
    def _staged(
        self, df: DataFrame, kind: str, as_version: bool = False
    ) -> Iterator[str]:
        """Write rows to a hidden staging directory for the caller to commit, then sync the catalog."""
        fields = [
            *self.schema,
            *(column for column in self._hidden if column.name in df.columns),
        ]
        typed_df = df.selectExpr(
            *[
                f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in fields
            ]
        )
        bits = None if as_version else self._id_bits()
        if needs_bits := bits is None and self._is_fitted:
            bits = choose_id_bits(typed_df, self.levels[0].column)
        partition_cols = [level.name for level in self.levels]
        output_df = typed_df.selectExpr(
            "*", *[f"{level.number} AS {level.name}" for level in self._levels(bits)]
        )
        if self._gather or (partition_cols and kind == REWRITTEN):
            output_df = output_df.hint("rebalance", *partition_cols)
        with self.folder.staging(kind) as (staging_dir, write_id):
            output_df = output_df.withColumn(WRITE, F.lit(write_id))
            if partition_cols:
                output_df = output_df.sortWithinPartitions(
                    *partition_cols, WRITE, self.levels[0].column
                )
            with (
                setting(df.sparkSession, *_MIN_PARTITION_SIZE_SETTING)
                if len(partition_cols) > 1
                else nullcontext()
            ):
                output_df.write.partitionBy(*partition_cols, WRITE).parquet(staging_dir)
            if needs_bits and self.folder.files.glob(
                f"{staging_dir}/{partition_cols[0]}=*"
            ):
                if not as_version and self._id_bits() not in (None, bits):
                    raise RuntimeError(
                        f"another job gave {self.path} its first rows meanwhile; retry"
                    )
                self.folder.files.set_mark(
                    f"{staging_dir if as_version else self.create()}/_id_bits",
                    str(bits),
                )
            yield staging_dir
        self._update_catalog()


def _collect_partition_paths(
    df: DataFrame, levels: Sequence[PartitionLevel]
) -> list[str]:
    """Return the distinct partition paths for ``df``. Only the paths are collected to the driver."""
    return [
        row[0]
        for row in df.select(F.concat_ws("/", *[level.folder() for level in levels]))
        .distinct()
        .collect()
    ]
