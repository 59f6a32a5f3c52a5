"""Generate and hash word shingles from arbitrarily long text in bounded chunks."""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

CHUNK_CHARS = 1 << 18

# Matches Spark's ``xxhash64`` seed, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42

_WHITESPACE = re.compile(r"[\x20\x09-\x0D]")


def stretches(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split text into chunks at the first whitespace after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _WHITESPACE.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def generate_shingles(
    word_batches: Iterable[list[bytes]], width: int
) -> Iterator[Iterable[bytes]]:
    """Yield non-empty batches of space-joined shingles across consecutive batches of words.

    Duplicates are kept. Input shorter than ``width`` words yields one shingle, and empty input
    yields none.
    """
    overlap, has_full_shingle = [], False
    for batch in word_batches:
        words = overlap + batch
        if len(words) >= width:
            has_full_shingle = True
            yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        overlap = words[max(0, len(words) - width + 1) :]
    if overlap and not has_full_shingle:
        yield [b" ".join(overlap)]


def hashes_of(run: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each shingle."""
    return np.fromiter(map(xxh64_intdigest, run, repeat(HASH_SEED)), np.uint64)
