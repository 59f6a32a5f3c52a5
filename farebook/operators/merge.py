"""Idempotent merges of a batch into a target table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.dates import is_in_dates
from farebook.functions.rows import row_hash
from farebook.operators.days import get_distinct_days
from farebook.operators.joins import (
    BROADCAST_KEY_LIMIT,
    keyed_join,
    prefilter_by_keys,
    splittable_join,
)
from farebook.operators.sieve import KeySieve, is_large, key_hash
from farebook.sources.key_index import KeyIndex
from farebook.sources.scratch import materialize
from farebook.sources.table import Table

# A key index pays off once the table is this many times larger than the batch.
INDEX_FROM_BATCHES = 4

# Drops target keys that are known to be irrelevant to a batch.
Prefilter = Callable[[DataFrame], DataFrame]


class ClassifiedBatch(NamedTuple):
    """A batch split into new, uniquely keyed records (``clear``) and possible duplicates.

    The possible duplicates (``contested``) must be deduplicated against each other and against
    the target keys that remain after the ``narrow`` prefilter.
    """

    clear: DataFrame
    contested: DataFrame
    narrow: Prefilter | None = None


def find_new_rows_null_safe(
    batch: DataFrame, table: Table, keys: Sequence[str], among: Column | None = None
) -> DataFrame:
    """Return the ``batch`` rows whose key is not in the table, allowing duplicate and null keys.

    The comparison is null-safe; otherwise rows with null keys would look new on every load.
    Duplicates within the batch are kept, and the whole batch is returned if the table does not
    exist yet. Pass ``among`` as a predicate on the target rows that can match to avoid a full scan.
    """
    if not table.has_files():
        return batch
    target_keys_df = table.read().select(*keys)
    if among is not None:
        target_keys_df = target_keys_df.filter(among)
    return splittable_join(
        batch, target_keys_df.distinct(), keys, "left_anti", null_safe=True
    )


def find_new_rows(
    batch: DataFrame,
    table: Table,
    keys: Sequence[str],
    batch_size: int | None = None,
    raw: DataFrame | None = None,
    narrow: Prefilter | None = None,
) -> DataFrame:
    """Return the ``batch`` rows whose key is not in the table. Both need unique, non-null keys.

    Unique keys cannot be skewed, so the join reuses the shuffle that deduplicated the batch. Only
    the table's key columns are read. Passing ``batch_size``, a measured upper bound on the batch's
    row count, avoids shuffling a large table: the keys of a small batch are broadcast, and those
    of a large batch are looked up in a ``KeyIndex``.

    Pass the batch's ``raw`` source rows to take the keys from them and avoid deduplicating twice.
    ``batch_size`` must then bound the raw rows with non-null keys. A batch from ``classify_batch``
    needs neither argument; pass its ``narrow`` prefilter instead.
    """
    if not table.has_files():
        return batch
    source_df = batch if raw is None else raw.dropna(subset=keys)
    target_keys_df = _stored_keys(source_df, table, keys, batch_size)
    return keyed_join(
        batch, narrow(target_keys_df) if narrow else target_keys_df, keys, "left_anti"
    )


def classify_batch(
    records: DataFrame, table: Table, keys: Sequence[str], batch_size: int
) -> ClassifiedBatch:
    """Split up to ``batch_size`` records with non-null keys into new rows and possible duplicates.

    Full rows are never shuffled. Hashes are compared first, and keys only where a hash repeats.
    Records whose key is known to be in the table are dropped, so replaying a batch costs little
    more than processing its keys.
    """
    if not table.has_files():
        duplicate_filter = KeySieve.of_repeats(records, keys)
        return ClassifiedBatch(
            duplicate_filter.passed(records), duplicate_filter.caught(records)
        )
    source_keys_df = records.select(*keys, F.lit(False).alias("_stored"))
    target_keys_df = _stored_keys(records, table, keys, batch_size).withColumn(
        "_stored", F.lit(True)
    )
    keys_df = source_keys_df.unionByName(target_keys_df)
    conflict_filter = KeySieve(
        _count_incoming_copies(keys_df, key_hash(keys)).filter(
            "_stored OR _copies > 1"
        ),
        keys,
    )
    new_key_filter = KeySieve.of_keys(
        _count_incoming_copies(conflict_filter.caught(keys_df), *keys).filter(
            "NOT _stored"
        ),
        keys,
    )

    def prefilter(df: DataFrame) -> DataFrame:
        return conflict_filter.caught(new_key_filter.caught(df))

    return ClassifiedBatch(
        conflict_filter.passed(records), prefilter(records), prefilter
    )


def insert_new(
    batch: DataFrame,
    table: Table,
    keys: Sequence[str],
    batch_size: int | None = None,
    raw: DataFrame | None = None,
    narrow: Prefilter | None = None,
) -> None:
    """Run an insert-only merge: append the result of ``find_new_rows`` to the table."""
    table.append(find_new_rows(batch, table, keys, batch_size, raw, narrow))


def upsert(
    batch: DataFrame, table: Table, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Insert new keys into a partitioned table and update rows that differ in ``compare_cols``.

    Both sides must have unique, non-null keys. Target rows are compared by a 64-bit hash to avoid
    shuffling full rows, and only partitions that gain or lose a row are rewritten.
    Returns the changed keys with ``merge_action`` ('inserted' or 'updated') and ``previous_day``,
    the partition that an updated row was in before the merge.
    """
    partition_col = table.partition_by
    target_df = table.read()
    content_hash = row_hash(compare_cols)
    previous_df = target_df.select(
        *keys, content_hash.alias("_stored"), F.col(partition_col).alias("previous_day")
    )
    changes_df = materialize(
        batch.join(previous_df, list(keys), "left")
        .filter(~content_hash.eqNullSafe(F.col("_stored")))
        .withColumn(
            "merge_action", F.when(F.isnull("_stored"), "inserted").otherwise("updated")
        )
        .drop("_stored")
    )
    updates_df = changes_df.filter("merge_action = 'updated'")
    days = get_distinct_days(
        changes_df.select(partition_col).union(updates_df.select("previous_day")),
        partition_col,
    )
    affected_df = target_df.filter(is_in_dates(partition_col, days))
    passthrough_df = affected_df.limit(0)
    candidates_df = affected_df
    if is_large(affected_df.count()):
        key_filter = KeySieve.of_keys(updates_df, keys)
        passthrough_df = key_filter.passed(affected_df)
        candidates_df = key_filter.caught(affected_df)
    unchanged_df = candidates_df.join(updates_df.select(*keys), list(keys), "left_anti")
    merged_df = unchanged_df.unionByName(
        changes_df.select(*batch.columns), allowMissingColumns=True
    )
    output_df = table.gathered(merged_df).unionByName(
        passthrough_df, allowMissingColumns=True
    )
    table.replace_partitions(output_df, days, arranged=True)
    return changes_df.select(*keys, "merge_action", "previous_day")


def _count_incoming_copies(df: DataFrame, *by: Column | str) -> DataFrame:
    """Count the rows of each incoming group (``_copies``) and flag existing ones (``_stored``)."""
    return (
        df.groupBy(*by)
        .agg(
            F.count_if(~F.col("_stored")).alias("_copies"),
            F.max("_stored").alias("_stored"),
        )
        .filter("_copies > 0")
    )


def _stored_keys(
    source_df: DataFrame, table: Table, keys: Sequence[str], batch_size: int | None
) -> DataFrame:
    """Return the table's keys, pruning those that cannot match ``source_df`` when that is cheap."""
    target_keys_df = table.read().select(*keys)
    exceeds_broadcast_limit = (
        batch_size is not None and batch_size > BROADCAST_KEY_LIMIT
    )
    if (
        exceeds_broadcast_limit
        and (target_count := target_keys_df.count()) > INDEX_FROM_BATCHES * batch_size
    ):
        return KeyIndex(table, keys).matches(source_df, batch_size, target_count)
    return prefilter_by_keys(target_keys_df, source_df, keys, batch_size)
