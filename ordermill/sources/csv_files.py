"""Read and write CSV files that have a header and no multiline records."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.times import format_iso_timestamp
from ordermill.operators.csv_records import CSV_OPTIONS
from ordermill.operators.frames import materialize, materialize_unless_small
from ordermill.schemas import LINES, TEXT, TIME, field, make_schema
from ordermill.sources.files import FileSystem, delivery_stream

# The marker file that stores an export's id, and the ids of the exports written by this run.
_MARK = "_EXPORT"
_own_exports: set[str] = set()


def write_csv(rows: DataFrame, folder: str) -> None:
    """Export rows to CSV in parallel, with a header in each file and timestamps as ISO strings.

    The export is staged and replaces any previous one only when complete, so the directory holds a single copy. A
    previous export from this run is deleted; one from another run is retained in a sibling ``_superseded`` directory.
    Raises ``FileExistsError`` if the directory contains any other files.
    """
    fs = FileSystem(rows.sparkSession, folder)
    parent, _, name = fs.absolute(folder).rpartition("/")
    previous_export_id = fs.read_text(f"{folder}/{_MARK}", default="")
    exported_files = (
        fs.glob(f"{folder}/{{part-*.csv,_SUCCESS,{_MARK}}}")
        if previous_export_id
        else []
    )
    if unexpected_files := sorted(set(fs.glob(f"{folder}/*")) - set(exported_files)):
        raise FileExistsError(
            f"{folder} holds files that are not part of an export, such as {unexpected_files[0]}"
        )

    export_id = f"{name}-{uuid4().hex}"
    staging_dir = f"{parent}/_staging/{export_id}"
    superseded_dir = f"{parent}/_superseded/before-{export_id}"
    formatted_timestamps = {
        column.name: format_iso_timestamp(F.col(column.name))
        for column in rows.schema
        if column.dataType == TIME
    }
    rows.withColumns(formatted_timestamps).write.csv(
        staging_dir,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )
    fs.write_text(f"{staging_dir}/{_MARK}", export_id)
    if fs.exists(folder):
        fs.rename(folder, superseded_dir)
    fs.rename(staging_dir, folder)
    _own_exports.add(export_id)
    if previous_export_id in _own_exports:
        fs.remove(superseded_dir)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export with its declared schema. Timestamps remain strings, and a header mismatch is an error."""
    csv_schema = make_schema(
        *[
            field(column.name, TEXT if column.dataType == TIME else column.dataType)
            for column in schema
        ]
    )
    return spark.read.csv(
        folder, schema=csv_schema, header=True, enforceSchema=False, **CSV_OPTIONS
    )


def read_header(spark: SparkSession, folder: str) -> str:
    """Return the header line of a CSV export."""
    return spark.read.text(folder).first()[0]


@dataclass(frozen=True)
class CsvFolder:
    """Reads incoming CSV files as raw lines, so that a bad record can be reported with its file and line number."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self._read([self.path])

    def read_near(self, keys_df: DataFrame, column: str) -> DataFrame:
        """Read the lines of the files listed in the given column of ``keys_df``."""
        return self._read(
            [unquote(row[0]) for row in keys_df.select(column).distinct().collect()],
            literal=True,
        )

    def read_stream(self, checkpoint: str, max_bytes: int | None = None) -> DataFrame:
        """Stream lines from the directory. Callers must pass each micro-batch through ``ensure_line_numbers``."""
        return _with_file_metadata(
            delivery_stream(self.spark, max_bytes).text(self.path)
        )

    def _read(self, paths: list[str], literal: bool = False) -> DataFrame:
        patterns = (
            [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
            if literal
            else paths
        )
        # Materialize, because Spark may split the files differently in a later action if the executor count changes.
        return _with_line_no(
            materialize(
                _with_read_no(_with_file_metadata(self.spark.read.text(patterns))),
                "lines",
            )
        )


def ensure_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to a ``CsvFolder`` micro-batch unless the column already exists."""
    return lines if "line_no" in lines.columns else _with_line_no(_with_read_no(lines))


def _with_read_no(lines: DataFrame) -> DataFrame:
    return lines.withColumn("read_no", F.monotonically_increasing_id())


def _with_line_no(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers. Each task numbers the lines of its own blocks; only block sizes are shuffled."""
    block_stats = lines.groupBy("file_name", "block_start").agg(
        F.max("read_no").alias("last"), F.count("*").alias("size")
    )
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    line_offsets = block_stats.select(
        "file_name",
        "block_start",
        (cumulative_line_count - F.col("last")).alias("shift"),
    )
    lines_with_offsets = lines.join(
        materialize_unless_small(line_offsets, "line-numbers"),
        ["file_name", "block_start"],
    )
    return lines_with_offsets.withColumn(
        "line_no", F.col("read_no") + F.col("shift")
    ).select(*LINES.names)


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
