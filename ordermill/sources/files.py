"""File and directory operations on any file system that Spark can access."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream(spark: SparkSession, max_bytes: int | None = None) -> DataStreamReader:
    """Return a reader that streams each new file once, oldest first, up to about ``max_bytes`` per micro-batch."""
    return (
        spark.readStream.option("maxBytesPerTrigger", max_bytes)
        if max_bytes
        else spark.readStream
    )


def delivery_stream(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a ``file_stream`` for externally produced files, with effectively no file age limit.

    By default, Spark silently skips files that are more than a week older than the newest one.
    """
    return file_stream(spark, max_bytes).option("maxFileAge", "36500d")


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _hadoop(self):
        return self._path(self._root).getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return sorted(
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or []
        )

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def move(self, source: str, target: str) -> None:
        """Rename idempotently, tolerating a source that an earlier attempt or another process has already moved."""
        try:
            self.rename(source, target)
        except (OSError, Py4JJavaError):
            if self.exists(source):
                raise

    def read_mark(self, marker_path: str) -> str | None:
        """Return the value last stored by ``set_mark``, or None if the marker is not set."""
        return next(
            (path.rpartition("=")[2] for path in self.glob(f"{marker_path}/value=*")),
            None,
        )

    def set_mark(self, marker_path: str, value: str) -> None:
        """Store a short value in the name of an empty marker directory, so that a single rename updates it."""
        previous_value = self.read_mark(marker_path)
        if previous_value is None:
            self.make_folder(f"{marker_path}/value={value}")
        elif previous_value != value:
            self.rename(
                f"{marker_path}/value={previous_value}", f"{marker_path}/value={value}"
            )

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller wrote earlier in this run."""
        self._hadoop.delete(self._path(path), True)

    def read_text(self, path: str, default: str | None = None) -> str:
        """Read a small UTF-8 file. If the file is missing and ``default`` is given, return that instead."""
        try:
            stream = self._hadoop.open(self._path(path))
        except Py4JJavaError:
            if default is None or self.exists(path):
                raise
            return default
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file, never overwriting an existing one."""
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/.{name}.{uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
