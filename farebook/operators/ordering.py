"""Distributed row numbering and lag/lead that avoid moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.sources.scratch import materialize

BLOCK_ROWS = 100_000

# Low bits of ``monotonically_increasing_id`` that hold the row index, below the partition ID.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, id_col: str, order: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order`` if given.

    Rows are numbered within each partition and materialized to keep the numbers stable.
    Only per-partition row counts are collected to the driver, to compute the offsets.
    """
    numbered_df = _number_within_partitions(df, id_col, order)
    offset = _partition_offset(numbered_df, id_col, F.lit(1), start)
    return numbered_df.withColumn(id_col, offset + F.col(id_col) % (1 << _ROW_BITS))


def allocate_ranges(
    df: DataFrame, id_col: str, order: Sequence[str], size: Column, start: int = 1
) -> DataFrame:
    """Like ``number_rows``, but reserve ``size`` numbers per row and assign the first of them."""
    numbered_df = _number_within_partitions(df, id_col, order)
    local_offset = (
        F.sum(size).over(Window.partitionBy(_task(id_col)).orderBy(id_col)) - size
    )
    return numbered_df.withColumn(
        id_col, _partition_offset(numbered_df, id_col, size, start) + local_offset
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the per-key ``lag`` and ``lead`` of ``columns`` as structs ``previous`` and ``next``.

    Supports keys with too many rows for one task. Rows are sorted by ``keys`` and ``order`` and
    split into blocks, and each block's boundary rows are replicated to the adjacent block.
    """

    def block_id_sql(position: str) -> str:
        return f"({position}) div {block_rows}"

    block_ids = ", ".join(
        block_id_sql(f"_position + {offset}") for offset in (-1, 0, 1)
    )
    window = Window.partitionBy(*keys, "_block").orderBy("_position")
    values = F.struct(*columns)
    return (
        number_rows(df, "_position", [*keys, *order])
        .withColumn("_block", F.explode(F.expr(f"array_distinct(array({block_ids}))")))
        .withColumns(
            {
                "previous": F.lag(values).over(window),
                "next": F.lead(values).over(window),
            }
        )
        .filter(f"_block = {block_id_sql('_position')}")
        .drop("_block", "_position")
    )


def _number_within_partitions(
    df: DataFrame, id_col: str, order: Sequence[str]
) -> DataFrame:
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def _task(id_col: str) -> Column:
    return F.shiftright(id_col, _ROW_BITS).cast("int")


def _partition_offset(
    numbered_df: DataFrame, id_col: str, size: Column, start: int
) -> Column:
    """Return ``start`` plus the total ``size`` of all partitions before the row's own."""
    sizes = dict(numbered_df.groupBy(_task(id_col)).agg(F.sum(size)).collect())
    preceding_partitions = range(max(sizes, default=0))
    offsets = accumulate(
        (sizes.get(index, 0) for index in preceding_partitions), initial=start
    )
    return F.from_json(F.lit(str(list(offsets))), "array<bigint>")[_task(id_col)]
