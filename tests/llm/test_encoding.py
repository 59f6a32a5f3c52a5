"""Tests that the word-caching encoder matches full-text encoding by the tokenizers library."""

import json
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farebook.llm.encoding import WordwiseEncoder
from tests.llm.corpus import TRICKY_FRAGMENTS, make_text, tricky_texts


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def encoders(request):
    tokenizer_json = request.getfixturevalue(request.param)
    return WordwiseEncoder(tokenizer_json, remembered_words=50), Tokenizer.from_str(
        tokenizer_json
    )


def assert_same_ids(encoder, tokenizer, texts):
    ids, counts = encoder.encode(pa.array(["sliced away", *texts])[1:])
    actual = [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=200)
@given(st.lists(tricky_texts, max_size=4))
def test_matches_reference_for_arbitrary_text(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_matches_reference_at_split_boundaries(encoders):
    cases = product(TRICKY_FRAGMENTS, [" ", "\n", ".", " \n", "\n "], TRICKY_FRAGMENTS)
    assert_same_ids(
        *encoders, [f"x{left}{separator}{right}y" for left, separator, right in cases]
    )


def test_matches_reference_for_european_letters(encoders):
    chars = map(chr, range(0x20, 0x530))
    assert_same_ids(
        *encoders, [f"{char}abc abc{char}def {char * 4} end" for char in chars]
    )


def test_recognises_alphabetic_added_token_inside_words(byte_tokenizer):
    tokenizer = Tokenizer.from_str(byte_tokenizer)
    tokenizer.add_special_tokens(["STOP"])
    assert_same_ids(
        WordwiseEncoder(tokenizer.to_str()), tokenizer, ["a nonSTOPtrain came"]
    )


def test_fully_encodes_text_exceeding_slice_size(encoders, monkeypatch):
    monkeypatch.setattr("farebook.llm.encoding.SLICE_BYTES", 500)
    assert_same_ids(*encoders, ["", make_text(1, 2_000), "z" * 900, ""])


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding(byte_tokenizer):
    config = json.loads(byte_tokenizer)
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    assert_same_ids(
        WordwiseEncoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["One.\nTwo, 3"],
    )
