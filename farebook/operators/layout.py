"""Table file layout: compaction, Z-ordering and data-skipping estimates."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.dates import is_in_dates
from farebook.functions.rows import checksum
from farebook.operators.joins import splittable_join
from farebook.operators.ordering import number_rows
from farebook.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Merge a large partition's files only if that reduces their count by at least this factor.
_MIN_COMPACTION_RATIO = 4
_Z_ORDER_BITS = 16


class CompactionMismatch(RuntimeError):
    """Raised when the compacted data does not match the original table."""


class PartitionStats(NamedTuple):
    """File count, size in bytes, row count and checksum of one partition."""

    files: int
    size: int
    rows: int
    checksum: int

    def is_fragmented(self, target_bytes: int) -> bool:
        """Return whether the partition has enough small files to be worth compacting."""
        if self.size <= target_bytes:
            return self.files > 1
        return self.files * target_bytes >= _MIN_COMPACTION_RATIO * self.size


TableStats = dict[date | None, PartitionStats]


class FileCounts(NamedTuple):
    """Number of data files in one partition before and after compaction."""

    day: date | None
    before: int
    after: int


def collect_partition_stats(df: DataFrame, partition_col: str) -> TableStats:
    """Collect each partition's file count, size, row count and checksum in a single scan."""
    file_stats_df = df.groupBy(
        partition_col, "_metadata.file_path", "_metadata.file_size"
    ).agg(F.count("*").alias("rows"), checksum(df.columns).alias("checksum"))
    partition_stats_df = file_stats_df.groupBy(partition_col).agg(
        F.count("*"), F.sum("file_size"), F.sum("rows"), F.sum("checksum")
    )
    return {
        row[0]: PartitionStats(*map(int, row[1:]))
        for row in partition_stats_df.collect()
    }


def compact(
    table: Table, cluster_by: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> list[FileCounts]:
    """Compact every date partition of a table, sorting rows by ``cluster_by``.

    End ``cluster_by`` with a unique column so that a skewed value can span several files.
    The compacted data is published only if its row counts and checksums match the original.
    """
    partition_col = table.partition_by
    df = table.read()
    before = collect_partition_stats(df, partition_col)
    after = {}
    table.replace(
        _repartition_for_compaction(
            df, partition_col, before, cluster_by, target_bytes
        ),
        arranged=True,
        check=lambda copy_df: after.update(
            _verify_copy(copy_df, partition_col, before)
        ),
        same_rows=True,
    )
    return _compare_file_counts(before, after)


def compact_fragmented_days(
    table: Table, cluster_by: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> list[FileCounts]:
    """Like ``compact``, but rewrite only the partitions that have too many small files.

    Partitions are selected from file sizes alone, so the cost of routine compaction scales with
    the data appended since the last run rather than with the table's full history.
    """
    partition_col = table.partition_by
    df = table.read()
    before = collect_partition_stats(df.select(partition_col), partition_col)
    after = dict(before)
    if days := [
        day for day, stats in before.items() if stats.is_fragmented(target_bytes)
    ]:
        subset_df = df.filter(is_in_dates(partition_col, days))
        expected = collect_partition_stats(subset_df, partition_col)
        table.replace_partitions(
            _repartition_for_compaction(
                subset_df, partition_col, expected, cluster_by, target_bytes
            ),
            days,
            arranged=True,
            check=lambda copy_df: after.update(
                _verify_copy(copy_df, partition_col, expected)
            ),
            same_rows=True,
        )
    return _compare_file_counts(before, after)


def value_ranks(rows: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values with their zero-based ``rank`` in sort order."""
    return number_rows(
        rows.select(column).dropna().distinct(), "rank", [column], start=0
    )


def with_z_order(
    rows: DataFrame, ranks: Mapping[str, DataFrame], output_col: str
) -> DataFrame:
    """Add a Z-order sort key that clusters rows by several columns.

    ``ranks`` maps each column to its ``value_ranks``. The key interleaves their leading bits.
    """
    bits_per_column = min(_Z_ORDER_BITS, 63 // len(ranks))
    bucketed_df, bit_exprs = rows, []
    for axis, (column, ranks_df) in enumerate(ranks.items()):
        bucket = F.floor(
            F.col("rank") / max(1, ranks_df.count()) * (1 << bits_per_column)
        ).alias(f"_cell_{axis}")
        bucketed_df = splittable_join(
            bucketed_df, ranks_df.select(column, bucket), [column]
        )
        for bit in range(bits_per_column):
            bit_value = f"bigint(bit_get(coalesce(_cell_{axis}, 0), {bit}))"
            bit_exprs.append(f"shiftleft({bit_value}, {bit * len(ranks) + axis})")
    return bucketed_df.select(
        *rows.columns, F.expr(" | ".join(bit_exprs)).alias(output_col)
    )


def compute_file_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each data file's ``file_size`` and a ``[min, max]`` array per column."""
    return df.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        *_min_max_aggregates(columns)
    )


def estimate_file_ranges(
    rows: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    files: int,
    row_bytes: float,
    partition_by: str | None = None,
) -> DataFrame:
    """Estimate ``compute_file_ranges`` for rows sorted by ``order``, without sorting or writing."""
    path_parts = [
        F.spark_partition_id(),
        *([F.col(partition_by)] if partition_by else []),
    ]
    file_size = F.ceil(F.count("*") * row_bytes).alias("file_size")
    return (
        rows.select(*{*columns, *order})
        .repartitionByRange(files, *order)
        .withColumn("file_path", F.concat_ws("/", *path_parts))
        .groupBy("file_path")
        .agg(file_size, *_min_max_aggregates(columns))
    )


def bytes_per_row(df: DataFrame) -> float:
    """Return a table's average on-disk row size without reading any data columns."""
    file_stats_df = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    total_bytes, row_count = file_stats_df.agg(
        F.sum("file_size"), F.sum("count")
    ).first()
    return total_bytes / row_count if row_count else 0.0


def estimate_lookup_cost(
    ranges: DataFrame, column: str, ranks: DataFrame, by: str
) -> DataFrame:
    """Estimate the files and bytes read by a point lookup, averaged over all distinct values.

    A file is read if the value is within its min/max range from ``compute_file_ranges``. The
    number of such values comes from the ``value_ranks`` of the two bounds, avoiding a range join.
    """
    bounds_df = ranges.select(
        by, "file_path", "file_size", F.explode(column).alias(column)
    )
    values_in_range = F.coalesce(F.max("rank") - F.min("rank") + 1, F.lit(0))
    read_probability_df = (
        splittable_join(bounds_df, ranks, [column])
        .groupBy(by, "file_path", "file_size")
        .agg((values_in_range / max(1, ranks.count())).alias("chance"))
    )
    return read_probability_df.groupBy(by).agg(
        F.count("*").alias("table_files"),
        F.sum("file_size").alias("table_bytes"),
        F.sum("chance").alias("mean_files_read"),
        F.sum(F.col("chance") * F.col("file_size")).alias("mean_bytes_read"),
    )


def _min_max_aggregates(columns: Sequence[str]) -> list[Column]:
    return [F.array(F.min(name), F.max(name)).alias(name) for name in columns]


def _verify_copy(
    copy_df: DataFrame, partition_col: str, expected: TableStats
) -> TableStats:
    """Return the copy's partition stats, raising if row counts or checksums do not match."""
    actual = collect_partition_stats(copy_df, partition_col)
    if _row_counts_and_checksums(actual) != _row_counts_and_checksums(expected):
        raise CompactionMismatch(
            "the compacted files differ from the table and were not published"
        )
    return actual


def _compare_file_counts(before: TableStats, after: TableStats) -> list[FileCounts]:
    return [
        FileCounts(day, stats.files, after[day].files) for day, stats in before.items()
    ]


def _row_counts_and_checksums(table_stats: TableStats) -> dict:
    return {day: (stats.rows, stats.checksum) for day, stats in table_stats.items()}


def _repartition_for_compaction(
    df: DataFrame,
    partition_col: str,
    table_stats: TableStats,
    cluster_by: Sequence[str],
    target_bytes: int,
) -> DataFrame:
    """Repartition rows without increasing the file count of any table partition.

    Small partitions become one file each. Large, fragmented ones are range-partitioned to roughly
    the target size. Partitions whose files are already large keep them, sorted individually.
    """
    small_days = {
        day for day, stats in table_stats.items() if stats.size <= target_bytes
    }
    fragmented_days = {
        day
        for day in table_stats.keys() - small_days
        if table_stats[day].is_fragmented(target_bytes)
    }
    large_file_days = table_stats.keys() - small_days - fragmented_days

    def filter_days(days: set) -> DataFrame:
        return df.filter(is_in_dates(partition_col, days))

    dfs = [filter_days(small_days).repartition(partition_col)]
    if fragmented_days:
        num_files = ceil(
            sum(table_stats[day].size for day in fragmented_days) / target_bytes
        )
        dfs.append(
            filter_days(fragmented_days).repartitionByRange(
                num_files, partition_col, *cluster_by
            )
        )
    if large_file_days:
        by_file_df = filter_days(large_file_days).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        dfs.append(by_file_df.repartition("_file").drop("_file"))
    return reduce(DataFrame.unionByName, dfs).sortWithinPartitions(
        partition_col, *cluster_by
    )
