"""A blocked Bloom filter stored as a table, so it does not need to fit in one machine's memory.

Each key sets eight bits in one block of four 64-bit words, and each block is a row. The filter is
built with an aggregation and probed with a join. At 16 keys per block, it uses 2.5 bytes per key
and has a false positive rate of about 1 in 700.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.operators.joins import splittable_join

KEYS_PER_BLOCK = 16

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_COUNT_TAG = "blocks"


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null ``key`` values that can be stored and probed later."""
    keys_df = df.select(key).dropna()
    (distinct_count,) = keys_df.agg(F.approx_count_distinct(key)).first()
    num_blocks = max(1, ceil(distinct_count / KEYS_PER_BLOCK))
    words = [
        F.expr(f"bit_or({_bits(index)})").alias(word)
        for index, word in enumerate(_WORDS)
    ]
    bloom_df = _hashed(keys_df, key, num_blocks).groupBy("block").agg(*words)
    return bloom_df.withMetadata("block", {_BLOCK_COUNT_TAG: num_blocks})


def probe_bloom_filter(df: DataFrame, bloom_df: DataFrame, key: str) -> DataFrame:
    """Add ``maybe_seen``, which is true for every key in the filter and for rare false positives."""
    num_blocks = bloom_df.schema["block"].metadata[_BLOCK_COUNT_TAG]
    all_set = " AND ".join(
        f"({_bits(index)} & ~{word}) = 0" for index, word in enumerate(_WORDS)
    )
    maybe_seen = F.coalesce(F.expr(all_set), F.lit(False)).alias("maybe_seen")
    joined_df = splittable_join(_hashed(df, key, num_blocks), bloom_df, ["block"])
    return joined_df.select(*df.columns, maybe_seen)


def _hashed(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    block_id = F.pmod(F.xxhash64(key), F.lit(num_blocks))
    return df.withColumns(
        {"block": block_id, "_bit_choice": F.xxhash64(F.lit("bits"), key)}
    )


def _bits(word_index: int) -> str:
    """Return SQL for a key's two-bit mask in one word. Six hash bits select each position."""
    positions = (
        f"int(shiftright(_bit_choice, {12 * word_index + offset}) & 63)"
        for offset in (0, 6)
    )
    return (
        "(" + " | ".join(f"shiftleft(1L, {position})" for position in positions) + ")"
    )
