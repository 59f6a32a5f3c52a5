"""Bloom filter prefiltering, so that only candidate rows are shuffled for exact matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.sources.scratch import materialize

# Below this row count, a full shuffle is faster than the extra passes needed to avoid it.
LARGE_FROM_ROWS = 200_000

# Maximum number of 64-bit words that a filter broadcasts.
SIEVE_WORDS = 2**20

# Bits that each key sets in its word. With one, four million keys would give 6% false positives.
_BITS_PER_KEY = 3


def is_large(row_count: int) -> bool:
    """Return whether the row count is high enough to justify avoiding a shuffle."""
    return row_count >= LARGE_FROM_ROWS


def key_hash(keys: Sequence[str]) -> Column:
    """Return the key hash column used to build a ``KeySieve``."""
    return F.xxhash64(*keys).alias("_hash")


class KeySieve:
    """A bounded-size Bloom filter over the ``key_hash`` values in ``hashes``.

    It has no false negatives but may have false positives, so an exact check must follow. The
    false positive rate grows with the number of keys; in the worst case, every row matches.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str]):
        self._keys = keys
        bitmap_df = hashes.groupBy(_word().alias("_word")).agg(
            F.bit_or(_mask()).alias("_bits")
        )
        self._words = materialize(bitmap_df)
        self._is_empty = self._words.isEmpty()

    @classmethod
    def of_keys(cls, df: DataFrame, keys: Sequence[str]) -> "KeySieve":
        """Build a filter from all keys in ``df``."""
        return cls(df.select(key_hash(keys)), keys)

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> "KeySieve":
        """Build a filter from the duplicate keys in ``df``. Only hashes are shuffled."""
        return cls(df.groupBy(key_hash(keys)).count().filter("count > 1"), keys)

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.limit(0) if self._is_empty else self._sifted(df, True)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df if self._is_empty else self._sifted(df, False)

    def _sifted(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        is_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(_mask()) == _mask()
        return (
            df.select("*", key_hash(self._keys))
            .join(F.broadcast(self._words), _word() == F.col("_word"), "left")
            .filter(is_match == keep_matches)
            .drop("_hash", "_word", "_bits")
        )


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Return rows with duplicate keys plus false positives, or all rows for a small ``row_count``."""
    return KeySieve.of_repeats(df, keys).caught(df) if is_large(row_count) else df


def _word() -> Column:
    return F.pmod(F.shiftright("_hash", 6 * _BITS_PER_KEY), F.lit(SIEVE_WORDS))


def _mask() -> Column:
    positions = (
        f"int(shiftright(_hash, {6 * index}) & 63)" for index in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
