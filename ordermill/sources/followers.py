"""Track which of a table's files a streaming job should read and which it has already consumed."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.commits import (
    REWRITTEN,
    TABLE_RELATIVE_PATH_PATTERN,
    WRITE,
    TableFolder,
    is_rewritten,
    version_number,
)


@dataclass(frozen=True)
class IncrementalReader:
    """Tracks incremental reads of the table in ``folder`` for the streaming job that uses ``checkpoint``.

    The job reads the table's initial snapshot and all files appended since. Later rewrites contain no new rows and
    are skipped.
    """

    folder: TableFolder
    checkpoint: str

    def begin(self) -> Self:
        """Record the table's initial snapshot in the checkpoint, unless one is already recorded."""
        if not self.has_begun():
            self.folder.files.write_text(self._note, json.dumps(self._start()))
        return self

    def has_begun(self) -> bool:
        return self.folder.files.exists(self._note)

    def takes(self, file_path: Column) -> Column:
        initial_snapshot = self._start()
        rewrite_id = F.regexp_extract(file_path, rf"/{WRITE}=({REWRITTEN}-\w+)/", 1)
        version = F.regexp_extract(file_path, TABLE_RELATIVE_PATH_PATTERN, 2).cast(
            "long"
        )
        return (version >= initial_snapshot["version"]) & rewrite_id.isin(
            "", *initial_snapshot["rewrites"]
        )

    def waiting_files(self) -> list[str]:
        """Return the table-relative paths of pending files, which no committed batch of the job has read."""
        versions = self.folder.versions()
        if not versions:
            return []
        all_files = self.folder.spark.read.load(
            versions, format="binaryFile", recursiveFileLookup=True
        ).select("path")
        relative_path = F.regexp_extract("path", TABLE_RELATIVE_PATH_PATTERN, 1).alias(
            "name"
        )
        eligible_files = all_files.filter(self.takes(F.col("path"))).select(
            relative_path
        )
        return sorted(
            row.name
            for row in eligible_files.join(
                self._consumed().select(relative_path), "name", "left_anti"
            ).collect()
        )

    @property
    def _note(self) -> str:
        return f"{self.checkpoint}/follows-{'-'.join(self.folder.path.split('/')[-2:])}.json"

    def _start(self) -> dict:
        if self.has_begun():
            return json.loads(self.folder.files.read_text(self._note))
        current_version = self.folder.versions()[-1:]
        rewritten_parts = [
            part
            for version in current_version
            for part in self.folder.parts(version)
            if is_rewritten(part)
        ]
        rewrite_ids = sorted({part.rpartition("=")[2] for part in rewritten_parts})
        return {
            "version": max(map(version_number, current_version), default=0),
            "rewrites": rewrite_ids,
        }

    def _consumed(self) -> DataFrame:
        """Return the ``path`` of each file in the checkpoint's file source logs, up to the last committed batch."""
        spark, fs = self.folder.spark, self.folder.files
        consumed_files = spark.range(0).select(F.lit("").alias("path"))
        committed_batch_ids = [
            int(path.rpartition("/")[2])
            for path in fs.glob(f"{self.checkpoint}/commits/[0-9]*")
        ]
        # The offset log has a format version line and a metadata line, followed by one line per source.
        offsets = (
            fs.read_text(
                f"{self.checkpoint}/offsets/{max(committed_batch_ids)}"
            ).splitlines()[2:]
            if committed_batch_ids
            else []
        )
        for source_index, offset in enumerate(offsets):
            if "logOffset" in offset:
                source_log = spark.read.schema("path string, batchId long").json(
                    f"{self.checkpoint}/sources/{source_index}"
                )
                committed_entries = source_log.filter(
                    F.col("batchId") <= json.loads(offset)["logOffset"]
                )
                consumed_files = consumed_files.union(committed_entries.select("path"))
        return consumed_files
