"""Split a corpus by a key list of any size without shuffling the document text.

A regular join against a large key list would shuffle every document. Instead, the join uses only
each row's key and its position in its Parquet file. The matched positions are written out, and each
task then looks up the positions for the file blocks it scans.
"""

from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.llm.tasks import read_rows, ship_package
from farebook.operators.joins import fits_broadcast, splittable_join
from farebook.sources.files import Folder
from farebook.sources.scratch import materialize, scratch_path

# A block is this many consecutive rows of a file. A bucket stores the positions for several blocks.
BLOCK_ROWS = 1 << 16
BUCKET_ROWS = 1 << 21

_POSITION_COLUMNS = ("bucket", "block", "offset")


def set_apart(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows by looking up ``key`` in single-column ``keys``.

    Keys are numbers or strings, and null keys never match. Rows are returned unchanged, including
    duplicates. The keys are broadcast if their measured size allows it. Otherwise, ``df`` is first
    materialized to Parquet unless it is already a direct Parquet scan.
    """
    if fits_broadcast(keys):
        keys_df = F.broadcast(keys.toDF(f"key_{uuid4().hex}"))
        return tuple(
            df.join(keys_df, key == keys_df[0], how)
            for how in ("left_anti", "left_semi")
        )
    indexed_df = _with_row_positions(
        df if _is_parquet_scan(df) else materialize(df), key
    )
    folder = _write_matched_positions(indexed_df.drop("row"), keys)
    return tuple(
        _filter_by_position(indexed_df.drop("key"), folder, matched)
        for matched in (False, True)
    )


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a direct Parquet scan, so each row has a unique file position."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _with_row_positions(parquet_df: DataFrame, key: Column) -> DataFrame:
    """Return each ``row`` with its ``key``, ``bucket``, ``block`` and ``offset`` in the block."""
    metadata = parquet_df.metadataColumn("_metadata")
    block = F.xxhash64(
        metadata["file_path"], F.floor(metadata["row_index"] / BLOCK_ROWS)
    )
    return parquet_df.select(
        F.struct("*").alias("row"),
        key.alias("key"),
        F.pmod(block, F.lit(parquet_df.count() // BUCKET_ROWS + 1)).alias("bucket"),
        block.alias("block"),
        (metadata["row_index"] % BLOCK_ROWS).cast("int").alias("offset"),
    )


def _write_matched_positions(positions_df: DataFrame, keys: DataFrame) -> str:
    """Write every block's matched ``offsets``, even if empty, to a new folder and return its URI."""
    spark = positions_df.sparkSession
    folder = Folder(spark, scratch_path(spark, "places")).uri
    keys_df = keys.toDF("key").distinct().withColumn("is_listed", F.lit(True))
    (
        splittable_join(positions_df, keys_df, ["key"])
        .groupBy("bucket", "block")
        .agg(
            F.collect_list(F.when(F.col("is_listed"), F.col("offset"))).alias("offsets")
        )
        .repartition("bucket")
        .write.parquet(folder, partitionBy="bucket")
    )
    return folder


def _filter_by_position(df: DataFrame, folder: str, keep_matched: bool) -> DataFrame:
    """Return the rows whose positions are in ``folder`` if ``keep_matched``, otherwise the rest."""
    ship_package(df.sparkSession)

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=2)
        def read_offsets(bucket: int, block: int) -> np.ndarray:
            [entry] = read_rows(
                f"{folder}/bucket={bucket}", pc.field("block") == block
            )["offsets"]
            return entry.values.to_numpy()

        for batch in batches:
            buckets, blocks, offsets = (
                batch[name].to_numpy() for name in _POSITION_COLUMNS
            )
            is_matched = np.zeros(len(batch), bool)
            for block, i in zip(*np.unique(blocks, return_index=True)):
                mask = blocks == block
                is_matched[mask] = np.isin(
                    offsets[mask], read_offsets(int(buckets[i]), int(block))
                )
            yield batch.select(["row"]).filter(is_matched == keep_matched)

    return df.mapInArrow(filter_partition, df.select("row").schema).select("row.*")
