"""Column profiling and frequent-value detection."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.text import is_blank

# Items tracked by the frequent-items sketch per top-k result. This keeps the count error below
# one seventh of the ``min_share`` threshold.
_TRACKED_PER_PLACE = 20

# Partial sketches are first merged in this many groups so that no single task receives them all.
_MERGE_BRANCHES = 256


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact row, null and distinct counts per group and ``column_name``.

    String columns also get ``blank_count`` and ``max_length``. All columns share one scan and one
    shuffle, in which every task sends each of its distinct values once.
    """
    dtypes = dict(df.dtypes)
    distinct_types = dict.fromkeys(["string", *(dtypes[name] for name in columns)])
    field_by_type = {
        dtype: f"value_{index}" for index, dtype in enumerate(distinct_types)
    }
    nulls = {
        field: F.lit(None).cast(dtype).alias(field)
        for dtype, field in field_by_type.items()
    }

    def to_typed_struct(name: str) -> Column:
        """Put the value in the field for its type, to avoid casting numbers and times to strings."""
        field = field_by_type[dtypes[name]]
        values = (nulls | {field: F.col(name).alias(field)}).values()
        return F.struct(
            F.lit(name).alias("column_name"), F.isnull(name).alias("is_null"), *values
        )

    unpivoted_df = df.select(*by, F.inline(F.array(*map(to_typed_struct, columns))))
    string_col = field_by_type["string"]
    is_string = F.col("column_name").isin(
        [name for name in columns if dtypes[name] == "string"]
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy(*by, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(F.col("is_null")).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            F.when(is_string, count_where(is_blank(string_col))).alias("blank_count"),
            F.max(F.length(string_col)).alias("max_length"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values estimated to account for at least ``min_share`` of a column's non-null rows.

    Returns ``column_name``, ``key_value``, the exact ``total_rows`` and ``approx_rows``. Raw values
    are not shuffled: each task emits one fixed-size sketch per column.
    """
    k = ceil(1 / min_share)
    max_tracked = _TRACKED_PER_PLACE * k
    unpivoted_df = df.select(*(F.col(name).cast("string") for name in columns)).unpivot(
        [], list(columns), "column_name", "key_value"
    )
    sketch = F.expr(f"approx_top_k_accumulate(key_value, {max_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        unpivoted_df.dropna()
        .withColumn("branch", F.spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("column_name", "branch")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("top"))
        .select(
            "column_name",
            "total_rows",
            F.inline("top").alias("key_value", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
        .select("column_name", "key_value", "total_rows", "approx_rows")
    )
