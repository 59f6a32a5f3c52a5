"""Tests that shingles are independent of how a long text is chunked."""

from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebook.llm.tasks import bounded_slices
from farebook.llm.words import hashes_of, generate_shingles, stretches


@settings(max_examples=300)
@given(st.text("ab \n", max_size=40), st.integers(1, 9), st.integers(1, 5))
def test_chunked_shingles_match_full_text_shingles(text, chunk_size, width):
    words = text.encode().split()
    starts = range(max(1, len(words) - width + 1)) if words else []
    word_chunks = (chunk.encode().split() for chunk in stretches(text, chunk_size))
    shingles = list(chain.from_iterable(generate_shingles(word_chunks, width)))
    assert shingles == [b" ".join(words[start : start + width]) for start in starts]


def test_shingle_hash_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(F.xxhash64(F.lit("un été chaud"))).first()
    assert hashes_of(["un été chaud".encode()]).view(np.int64).tolist() == [expected]


def test_oversized_item_gets_its_own_slice():
    slices = bounded_slices(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
