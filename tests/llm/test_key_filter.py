"""Tests that the Bloom filter has no false negatives, even when saturated."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebook.llm.key_filter import BloomFilter


@pytest.mark.parametrize(("bits", "most_passing"), [(1 << 14, 520), (64, 5_000)])
def test_has_no_false_negatives(spark, bits, most_passing):
    df = spark.range(5_000).withColumn("key", F.xxhash64("id"))
    keys = np.array([row.key for row in df.collect()])
    matched_indices = BloomFilter(df.filter("id % 10 = 0"), bits).passing(keys)
    assert (
        set(range(0, 5_000, 10)) <= set(matched_indices)
        and len(matched_indices) <= most_passing
    )
