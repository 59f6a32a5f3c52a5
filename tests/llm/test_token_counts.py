"""Tests that the compiled tokenizer's counts exactly match the ``tokenizers`` library."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farebook.llm.queries import document_token_counts
from farebook.llm.token_counts import StateMaps, TokenCounter, count_tokens
from tests.llm.corpus import (
    TRICKY_FRAGMENTS,
    make_edge_case_rows,
    run_duckdb_query,
    tricky_texts,
)
from tests.support import assert_same_rows, executed_plan


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_str(byte_tokenizer)


@pytest.fixture(scope="module")
def counter(byte_tokenizer):
    return TokenCounter(byte_tokenizer)


@pytest.fixture(scope="module")
def cramped_counter(byte_tokenizer):
    """Return a counter that splits most tokens and characters and often evicts cached states."""
    return TokenCounter(
        byte_tokenizer, chunk_bytes=3, window_chunks=16, remembered_states=20
    )


def reference_token_counts(tokenizer, texts):
    return [
        len(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def assert_same_counts(counter, tokenizer, texts):
    assert counter.count(
        [text.encode() for text in texts]
    ).tolist() == reference_token_counts(tokenizer, texts)


@settings(max_examples=150)
@given(st.lists(tricky_texts, max_size=3))
def test_counts_are_independent_of_chunk_and_window_size(
    cramped_counter, library, texts
):
    assert_same_counts(cramped_counter, library, texts)


def test_counts_match_reference_for_all_split_pattern_rules(counter, library):
    pairs = map("".join, product(TRICKY_FRAGMENTS, repeat=2))
    assert_same_counts(
        counter, library, [*pairs, *map("".join, product("' \nsl1.", repeat=5))]
    )


def test_merges_of_concatenated_tokens_match_reference(counter, library):
    rng = random.Random(1)
    phrases = (library.decode(rng.choices(range(50_256), k=4)) for _ in range(3_000))
    texts = [phrase.replace(" ", "") for phrase in phrases]
    assert_same_counts(counter, library, texts)


def test_counts_multi_chunk_words_at_different_offsets(counter, library):
    texts = [
        prefix + unit * 1_000
        for unit in ("a", "-", "ab", "0", "中")
        for prefix in ("", " ", " x")
    ]
    assert_same_counts(counter, library, texts)


def test_scan_propagates_initial_state_through_non_converging_maps():
    # Each of the three chunks swaps two states; the last two rows are past the end of the input.
    state_maps = StateMaps(
        states=np.array([0, 1, 0, 1, 0, 1, 0, 1]),
        onward=np.array([3, 2, 5, 4, 7, 6, 6, 7]),
        emitted=np.array([1, 10, 2, 20, 3, 30, 0, 0]),
    )
    states, prefix_counts = state_maps.scan(3)
    assert (states.tolist(), prefix_counts.tolist()) == ([0, 1, 0, 1], [0, 1, 21, 24])


def test_counts_edge_case_rows_without_shuffle(odd_docs, byte_tokenizer, library):
    ids, texts = zip(*((doc_id, text or "") for doc_id, text in make_edge_case_rows()))
    expected = zip(
        ids,
        (len(text.encode()) for text in texts),
        reference_token_counts(library, list(texts)),
    )
    counts_df = count_tokens(odd_docs, byte_tokenizer)
    assert_same_rows(counts_df, expected)
    assert executed_plan(counts_df).count("Exchange") == executed_plan(odd_docs).count(
        "Exchange"
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, byte_tokenizer, library
):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert_same_rows(
        count_tokens(docs_df, byte_tokenizer),
        [(1, 5, *reference_token_counts(library, ["a�b"]))],
    )


def test_empty_input_returns_no_counts(no_docs, byte_tokenizer):
    assert count_tokens(no_docs, byte_tokenizer).isEmpty()


def test_rejects_non_byte_level_tokenizer(no_docs, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, word_tokenizer)


def test_job_flags_documents_over_token_limit(spark, data_dirs, library):
    docs = run_duckdb_query(
        data_dirs["small"], "documents", "SELECT doc_id, text FROM documents"
    )
    ids, texts = zip(*docs)
    docs_with_counts = zip(ids, texts, reference_token_counts(library, list(texts)))
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in docs_with_counts
    ]
    assert_same_rows(document_token_counts(spark, data_dirs["small"]), expected)
