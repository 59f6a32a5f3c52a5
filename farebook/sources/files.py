"""Directory and file utilities for any file system that Spark is configured to use."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class _Hadoop(NamedTuple):
    """JVM handles, cached because each lookup requires a Py4J call."""

    settings: Any
    path: Any
    paths_of: Any
    sequence_of: Any


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext) -> _Hadoop:
    jvm = context._jvm
    return _Hadoop(
        context._jsc.hadoopConfiguration(),
        jvm.org.apache.hadoop.fs.Path,
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths,
        jvm.scala.Predef.genericWrapArray,
    )


class Folder:
    """A directory on a Hadoop-compatible file system, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = _hadoop(spark.sparkContext)
        self._as_path = self._hadoop.path
        self._path = self._as_path(path)
        self._file_system = self._path.getFileSystem(self._hadoop.settings)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, including its scheme and absolute path."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._file_system.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path, and delete it on exit."""
        temp_path = self._as_path(self._path, f"temporary-{uuid4().hex}")
        self._file_system.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._file_system.delete(temp_path, True)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        statuses = self._file_system.globStatus(self._as_path(self._path, pattern))
        # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
        joined_paths = "" if statuses is None else self._listed(statuses)
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def move_to(self, path: str) -> None:
        """Move this directory or file to ``path``, which must not already exist."""
        target = self._as_path(path)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._path, target
        ):
            raise OSError(f"could not move {self._path.toString()} to {path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._as_path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small binary file."""
        temp_path = self._as_path(self._path, f".draft-{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._as_path(self._path, name)):
            raise OSError(f"could not write {name} in {self._path.toString()}")

    def _listed(self, statuses) -> str:
        return self._hadoop.sequence_of(self._hadoop.paths_of(statuses)).mkString("\0")


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd. Spark's default barely compresses random ids."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer for ``df`` with its own staging directory.

    By default, all writes to a path share a staging directory. The next commit then picks up any
    files left there by a killed application, producing duplicate rows.
    """
    attempt_id = 1 + uuid4().int % (2**31 - 1)
    writer = df.write.option("mapreduce.job.application.attempt.id", attempt_id)
    return writer.mode("append")
