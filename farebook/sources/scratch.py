"""Store intermediate results on shared storage so that they survive executor failures."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farebook.sources.files import Folder, parquet_codec

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Stored in the session config so that it is visible to all of a job's threads and streams.
_SCOPE_SETTING = "spark.farebook.scratchScope"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of the shared checkpoint folder.

    Results are read lazily, so these paths are not cleaned up outside a ``scratch_scope``.
    They are all under ``farebook-<application id>``, which can be deleted once the application ends.
    """
    folder = spark.conf.get(_SCOPE_SETTING, "") or application_folder(spark)
    return f"{folder}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a temporary scratch folder for the session and delete it on exit.

    DataFrames returned by jobs inside the block must be written or collected before it exits.
    """
    previous_scope = spark.conf.get(_SCOPE_SETTING, "")
    with Folder(spark, application_folder(spark)).temporary_subfolder() as folder:
        spark.conf.set(_SCOPE_SETTING, folder)
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_SETTING, previous_scope)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``, but still allows column pruning downstream and
    gives the planner the actual size instead of an estimate whose error compounds with every join.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, compression=parquet_codec(spark))
    return spark.read.schema(rows.schema).parquet(path)


def application_folder(spark: SparkSession) -> str:
    """Return the shared storage folder for files needed for the lifetime of this application."""
    return f"{_shared_folder(spark).rstrip('/')}/farebook-{spark.sparkContext.applicationId}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return _single_machine_folder()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


@cache
def _single_machine_folder() -> str:
    return tempfile.mkdtemp(prefix="farebook-")
