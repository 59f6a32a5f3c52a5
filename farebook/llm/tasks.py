"""Utilities for the operators' Python tasks: code shipping, batching and shared storage I/O."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.sources.files import Folder
from farebook.sources.scratch import application_folder

# Minimum stored text size, in bytes, that justifies a separate Python task.
TASK_BYTES = 1 << 21

# Default Parquet row group size. A row group is the smallest file split that a task can read.
_ROW_GROUP_BYTES = 1 << 27
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was deployed as an archive."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    folder = Folder(spark, application_folder(spark))
    name = f"library-{uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{name}")
    _contexts_with_package.add(context)


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``, ready for processing in a Python task."""
    ship_package(docs.sparkSession)
    return repartition_for_parallelism(docs, "doc_id", "text").select(
        "doc_id", sanitize_text().alias("text")
    )


def repartition_for_parallelism(docs: DataFrame, *order: str) -> DataFrame:
    """Repartition documents across the cores if their input files would leave at least half idle.

    Processing a text in Python costs far more than shuffling it. A corpus with enough files or row
    groups for the cluster is never shuffled. Repartitioned rows are sorted by ``order``, so every
    task attempt receives them in the same order.
    """
    stored_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_tasks = min(
        docs.sparkSession.sparkContext.defaultParallelism, stored_bytes // TASK_BYTES
    )
    if (
        stored_bytes // _ROW_GROUP_BYTES < num_tasks // 2
        and 0 < len(docs.inputFiles()) <= num_tasks // 2
    ):
        return docs.repartition(num_tasks).sortWithinPartitions(*order)
    return docs


def id_type(df: DataFrame, name: str = "doc_id") -> str:
    """Return the SQL type of an id column, for use in a task's output schema."""
    return df.schema[name].dataType.simpleString()


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``. A larger item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split texts into ``bounded_slices`` by their size in bytes."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def one_file_per_task(files: DataFrame) -> DataFrame:
    """Repartition a file listing by row count, since its small size understates the read cost."""
    ship_package(files.sparkSession)
    return files.repartition(max(1, files.count()))


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file on shared storage from within a task."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random access from within a task."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def read_rows(uri: str, predicate: pc.Expression) -> pa.Table:
    """Read rows matching ``predicate`` from a small Parquet folder on shared storage, in a task."""
    file_system, path = _resolve_uri(uri)
    return pq.read_table(
        path,
        filesystem=file_system,
        filters=predicate,
        partitioning=None,
        use_threads=False,
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped URI, as printed by Hadoop, to an Arrow file system and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, address = uri.split("://", 1)
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{quote(address, safe='/:@')}")
