"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.operators.joins import splittable_join
from farebook.sources.scratch import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so each task shuffles at
    most ``n`` rows per key, even for heavily skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first by ``order_by``.

    If distinct rows can tie, end ``order_by`` with ``row_hash`` as a deterministic tiebreaker.
    """
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order_by``."""
    return keep_first(df, keys, [F.desc(column) for column in order_by])


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Drop duplicate rows, assuming ``id_col`` is non-null and rows sharing an ID are identical.

    Duplicates are detected from the ID column alone. As long as there are few of them, the
    remaining rows are not shuffled.
    """
    id_counts = df.groupBy(id_col).count()
    duplicate_ids = materialize(id_counts.filter("count > 1").select(id_col))
    duplicates_df = splittable_join(df, duplicate_ids, [id_col], "left_semi")
    return splittable_join(df, duplicate_ids, [id_col], "left_anti").union(
        duplicates_df.distinct()
    )
