"""Commit protocol that moves staged files into a table, making each write all-or-nothing.

::

    orders/
        v000002/                               current version: plain partitioned Parquet that any reader can use
            <partition>/write=load-<id>/       appended rows
            <partition>/write=base-<id>/       rewritten rows
        v000001/                               previous version, from before the last full overwrite
        _staging/  _ready/  _done/             in-progress writes, writes pending publication, and completion markers
        _superseded/                           files that are no longer part of the table

The commit point is a single rename: either to a new version, or into ``_ready``, from which the write's directories are
moved into the table one by one. If the writer fails partway, the next process to open the table completes the moves.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from uuid import uuid4

from pyspark.sql import SparkSession

from ordermill.sources.files import FileSystem

WRITE = "write"
APPENDED, REWRITTEN = "load", "base"
# Captures the path suffix starting at the version directory, which is the same however the table root is specified.
TABLE_RELATIVE_PATH_PATTERN = r".*/(v(\d{6,})(/.*|$))"


class TableFolder:
    """Manages the directory layout and commits of a table with ``depth`` partition levels."""

    def __init__(self, spark: SparkSession, path: str, depth: int) -> None:
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = path
        self._depth = depth
        self._own_names: set[str] = set()

    def versions(self) -> list[str]:
        """Complete any pending commits and list the version directories, with the current version last."""
        self._finish_ready()
        return sorted(self.files.glob(f"{self.path}/v[0-9]*"), key=version_number)

    def create(self) -> str:
        """Create the first version if none exists, and return the current version's path."""
        versions = self.versions()
        if not versions:
            self.files.make_folder(self._version(1))
        return (versions or self.versions())[-1]

    def parts(self, version: str, partition: str | None = None) -> list[str]:
        """List the write directories (parts) in the given partition, or in all partitions by default."""
        return self.files.glob(
            "/".join(
                [
                    version,
                    *([partition] if partition else "*" * self._depth),
                    f"{WRITE}=*",
                ]
            )
        )

    def loose_files(self, version: str) -> list[str]:
        """List the files outside any partition directory, such as those written by SQL ``INSERT INTO``."""
        return self.files.glob(f"{version}/*.parquet")

    def holds(self, token: str) -> bool:
        if not re.fullmatch(r"\w+", token):
            raise ValueError(
                f"a token consists of letters, digits and underscores: {token!r}"
            )
        markers = [f"{version}/_token_{token}" for version in self.versions()[-1:]]
        return any(map(self.files.exists, [*markers, self._done(token)]))

    @contextmanager
    def staging(self, write_type: str) -> Iterator[tuple[str, str]]:
        """Yield a new hidden staging path and the write id. The directory is deleted on exit unless committed."""
        write_id = f"{write_type}-{uuid4().hex}"
        if write_type == REWRITTEN:
            self._own_names.add(write_id)
        try:
            yield f"{self.path}/_staging/{write_id}", write_id
        finally:
            self.files.remove(f"{self.path}/_staging/{write_id}")

    def commit_version(self, staging_dir: str, token: str | None) -> None:
        """Commit staged files as a full overwrite. The previous version is retained for in-flight readers."""
        versions = self.versions()
        for marker in self.files.glob(f"{versions[-1]}/_token_*") if versions else []:
            self.files.move(marker, self._done(marker.rpartition("/_token_")[2]))
        if token:
            self.files.make_folder(f"{staging_dir}/_token_{token}")
        version = self._version(version_number(versions[-1]) + 1 if versions else 1)
        with self._new_generation():
            self.files.rename(staging_dir, version)
        self._own_names.add(table_relative_path(version))
        for stale_version in versions[:-1]:
            # Also retain versions with appended rows, since a stream may not have read them yet.
            if all(
                is_rewritten(part)
                for part in self.parts(stale_version) + self.loose_files(stale_version)
            ):
                self.retire(stale_version)

    def commit_parts(
        self, staging_dir: str, replaced_paths: list[str], token: str | None
    ) -> None:
        """Commit staged files to the current version, replacing the directories and files in ``replaced_paths``."""
        version = self.create()
        if replaced_paths:
            self.files.write_text(
                f"{staging_dir}/_replaces",
                "\n".join(path[len(version) + 1 :] for path in replaced_paths),
            )
        with self._new_generation() if is_rewritten(staging_dir) else nullcontext():
            self.files.rename(
                staging_dir,
                f"{self.path}/_ready/{token or uuid4().hex}.{table_relative_path(version)}",
            )
            self._finish_ready()

    def retire(self, path: str) -> None:
        """Remove a version or part from the table, retaining it in ``_superseded`` unless this instance rewrote it."""
        is_version = "/" not in table_relative_path(path)
        parts = self.parts(path) + self.loose_files(path) if is_version else [path]
        retired_names = {part.rpartition(f"/{WRITE}=")[2] for part in parts} | (
            {table_relative_path(path)} if is_version else set()
        )
        superseded_path = (
            f"{self.path}/_superseded/{uuid4().hex}/{table_relative_path(path)}"
        )
        self.files.move(path, superseded_path)
        if retired_names <= self._own_names:
            self.files.remove(superseded_path.removesuffix(table_relative_path(path)))
        if is_version:
            self._own_names -= retired_names

    def generation(self) -> str:
        """Return the generation id, which changes on every rewrite but not on appends."""
        return self.files.read_mark(f"{self.path}/_generation") or "first"

    @contextmanager
    def _new_generation(self) -> Iterator[None]:
        """Rotate the generation id before a rewrite, in case it fails partway, and after it, for concurrent readers."""
        self.files.set_mark(f"{self.path}/_generation", uuid4().hex)
        yield
        self.files.set_mark(f"{self.path}/_generation", uuid4().hex)

    def _finish_ready(self) -> None:
        """Complete the pending commits in ``_ready``. Every step is idempotent and safe across concurrent processes."""
        for ready_dir in self.files.glob(f"{self.path}/_ready/*"):
            token, _, version = ready_dir.rpartition("/")[2].partition(".")
            for replaced_path in self.files.read_text(
                f"{ready_dir}/_replaces", default=""
            ).splitlines():
                self.retire(f"{self.path}/{version}/{replaced_path}")
            for part in self.parts(ready_dir):
                self.files.move(
                    part, f"{self.path}/{version}{part.removeprefix(ready_dir)}"
                )
            self.files.move(ready_dir, self._done(token))

    def _version(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def _done(self, token: str) -> str:
        return f"{self.path}/_done/{zlib.crc32(token.encode()) % 256:02x}/{token}"


def is_rewritten(part: str) -> bool:
    return bool(re.search(rf"[/=]{REWRITTEN}-\w+$", part))


def version_number(version: str) -> int:
    return int(version.rpartition("/v")[2])


def table_relative_path(path: str) -> str:
    return re.match(TABLE_RELATIVE_PATH_PATTERN, path)[1]
