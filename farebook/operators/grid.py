"""Grid partitioning: one shuffle for a point-in-time join and the date-partitioned write after it."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.operators.days import count_rows_per_day
from farebook.operators.temporal import Lookup

# Approximate number of fact rows that a task can sort in memory.
ROWS_PER_TASK = 500_000

# Average number of date partitions a task writes. Lower values replicate each version more often.
DAYS_PER_TASK = 32

# Minimum support accepted by Spark's freqItems.
_MIN_SUPPORT = 1e-4


def partition_for_range_join(
    facts: DataFrame, at: str, lookup: Lookup, id_col: str
) -> tuple[DataFrame, Lookup]:
    """Co-partition both sides of a join by date period and join key hash bucket.

    Each version is replicated to every period it overlaps. For a hot key, facts are salted by
    ``id_col`` across all buckets of their period, and versions are replicated to every bucket.
    Adds the join key ``_cell`` to both sides.
    """
    boundaries, max_period_rows = _compute_period_boundaries(
        count_rows_per_day(facts, at)
    )
    num_buckets = max(1, ceil(max_period_rows / ROWS_PER_TASK))
    key_hash = F.xxhash64(*lookup.keys)
    is_hot_key = key_hash.isin(_find_hot_values(facts, key_hash, num_buckets))

    def period_id(day: Column) -> Column:
        return sum(
            (F.when(day >= boundary, 1).otherwise(0) for boundary in boundaries),
            F.lit(0),
        )

    def bucket_id(hash_value: Column) -> Column:
        return F.pmod(hash_value, F.lit(num_buckets)).cast("int")

    def repartition_by_cell(df: DataFrame, period: Column, bucket: Column) -> DataFrame:
        bucketed_df = df.withColumn("_period", period).withColumn("_share", bucket)
        cells_df = bucketed_df.select(
            *df.columns, F.expr(f"_period * {num_buckets} + _share AS _cell")
        )
        return cells_df.repartitionById((len(boundaries) + 1) * num_buckets, "_cell")

    end_date = F.coalesce("valid_to", F.lit(date.max))
    version_periods = F.sequence(period_id(F.col("valid_from")), period_id(end_date))
    version_buckets = F.when(
        is_hot_key, F.sequence(F.lit(0), F.lit(num_buckets - 1))
    ).otherwise(F.array(bucket_id(key_hash)))
    versions = repartition_by_cell(
        lookup.versions, F.explode(version_periods), F.explode(version_buckets)
    )
    salted_hash = F.when(is_hot_key, F.xxhash64(id_col)).otherwise(key_hash)
    return (
        repartition_by_cell(facts, period_id(F.col(at)), bucket_id(salted_hash)),
        replace(lookup, versions=versions, keys=["_cell", *lookup.keys]),
    )


def _compute_period_boundaries(
    daily_counts: Mapping[date | None, int],
) -> tuple[list[date], int]:
    """Split the date range into periods with roughly equal row counts.

    Returns the boundary dates and the row count of the largest period. Rows with a null date count
    towards the first period.
    """
    target_size = sum(daily_counts.values()) / max(
        1, ceil(len(daily_counts) / DAYS_PER_TASK)
    )
    boundaries = []
    period_sizes = [daily_counts.get(None, 0)]
    for day in sorted(filter(None, daily_counts)):
        if period_sizes[-1] >= target_size:
            boundaries.append(day)
            period_sizes.append(0)
        period_sizes[-1] += daily_counts[day]
    return boundaries, max(period_sizes)


def _find_hot_values(df: DataFrame, column: Column, num_buckets: int) -> list[int]:
    """Find values that would fill over a quarter of a bucket. May include false positives."""
    if num_buckets == 1:
        return []
    values_df = df.select(column.alias("value"))
    return values_df.freqItems(
        ["value"], max(_MIN_SUPPORT, 1 / (4 * num_buckets))
    ).first()[0]
