"""Join helpers for skewed keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.operators.sieve import KeySieve, key_hash
from farebook.sources.scratch import materialize

# Maximum number of key hashes (8 bytes each) that ``prefilter_by_keys`` broadcasts.
BROADCAST_KEY_LIMIT = 4_000_000

# Maximum uncompressed size, in bytes, that ``fits_broadcast`` accepts.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# In-memory size of a field excluding string data: its slot, padding and share of the row header.
_FIELD_BYTES = 16

# Fraction of the broadcast limit that ``build_hot_key_filter`` uses. The rest is headroom for
# false positives.
_TARGET_COVERAGE = 0.98

# Rank buckets per doubling of a key's rows per byte, and tie-breaking sub-buckets within each.
_RANK_STEPS = 8


def keyed_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra ``condition``, preserving column order.

    Join keys appear once in the result. All other column names must be unique across both sides
    and may be used in the condition. With ``null_safe``, null keys match each other.
    """
    key_aliases = {name: f"_lookup_{name}" for name in keys}
    equal = (
        F.equal_null if null_safe else lambda left, right: F.col(left) == F.col(right)
    )
    join_conditions = [equal(name, alias) for name, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined_df = rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined_df.drop(*key_aliases.values())


def splittable_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run a ``keyed_join`` that lets Spark split the skewed partitions of ``rows``.

    Spark broadcasts ``lookup`` if it is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions into several tasks, but only if no other operator reuses the join's shuffles.
    A window or aggregation on the same key, before or after the join, would reuse one and silently
    disable skew handling. Adding a hash of the keys as a join key prevents that reuse. Unlike
    salting, this needs no extra pass over ``rows`` to detect hot keys.
    """
    for key in keys:
        if (
            rows.schema[key].dataType.simpleString()
            != lookup.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"key {key} has different types on the two sides of the join"
            )
    hashed_dfs = [df.withColumn("_route", F.xxhash64(*keys)) for df in (rows, lookup)]
    return keyed_join(*hashed_dfs, [*keys, "_route"], how, condition, null_safe).drop(
        "_route"
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a DataFrame with a flat schema is small enough to broadcast.

    Size is estimated from the rows because long, repetitive strings can compress into a small
    file. Always returns False if broadcast joins are disabled for the session.
    """
    if not _is_broadcast_enabled(lookup):
        return False
    (total_bytes,) = lookup.agg(F.sum(_estimate_row_bytes(lookup))).first()
    return (total_bytes or 0) <= BROADCAST_BYTE_LIMIT


def build_hot_key_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> KeySieve | None:
    """Build a filter for the broadcastable subset of ``lookup`` that matches the most ``rows``.

    A key gets the same result on both sides, so matching and non-matching rows can be joined
    separately. Returns None if no subset can be broadcast.
    """
    if not _is_broadcast_enabled(lookup):
        return None
    usage_df = rows.select(
        key_hash(keys), F.lit(1).alias("_uses"), F.lit(0).alias("_bytes")
    )
    sizes_df = lookup.select(key_hash(keys), F.lit(0), _estimate_row_bytes(lookup))
    score = F.floor(F.log2(F.col("_uses") / F.col("_bytes")) * _RANK_STEPS)
    # Each key costs two fields in the filter, even if it is missing from the lookup.
    key_bytes = F.sum("_bytes") + 2 * _FIELD_BYTES
    rank = score * _RANK_STEPS + F.pmod("_hash", F.lit(_RANK_STEPS))
    ranked_df = materialize(
        usage_df.union(sizes_df)
        .groupBy("_hash")
        .agg(F.sum("_uses").alias("_uses"), key_bytes.alias("_bytes"))
        .filter("_uses > 0")
        .select("_hash", "_bytes", rank.alias("_rank"))
    )
    bytes_by_rank = dict(ranked_df.groupBy("_rank").sum("_bytes").collect())
    ranks_desc = sorted(bytes_by_rank, reverse=True)
    running_bytes = zip(ranks_desc, accumulate(map(bytes_by_rank.get, ranks_desc)))
    top_ranks = [
        r
        for r, size in running_bytes
        if size <= _TARGET_COVERAGE * BROADCAST_BYTE_LIMIT
    ]
    if not top_ranks:
        return None
    hot_key_filter = KeySieve(ranked_df.filter(F.col("_rank") >= top_ranks[-1]), keys)
    return hot_key_filter if fits_broadcast(hot_key_filter.caught(lookup)) else None


def prefilter_by_keys(
    target_df: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int | None
) -> DataFrame:
    """Drop target rows that cannot match a small batch, to avoid shuffling them in a join.

    ``batch_size`` is a measured upper bound on the batch's row count. If it is unknown or exceeds
    ``BROADCAST_KEY_LIMIT``, nothing is broadcast and ``target_df`` is returned unfiltered.
    """
    if batch_size is None or batch_size > BROADCAST_KEY_LIMIT:
        return target_df
    hash_expr = F.xxhash64(*keys)
    batch_hashes_df = F.broadcast(batch.select(hash_expr.alias("_batch_hash")))
    return target_df.join(
        batch_hashes_df, hash_expr == F.col("_batch_hash"), "left_semi"
    )


def _is_broadcast_enabled(lookup: DataFrame) -> bool:
    return not lookup.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _estimate_row_bytes(lookup: DataFrame) -> Column:
    lengths = (
        F.zeroifnull(F.octet_length(c))
        for c, dtype in lookup.dtypes
        if dtype == "string"
    )
    return sum(lengths, F.lit(_FIELD_BYTES * len(lookup.columns)).cast("bigint"))
