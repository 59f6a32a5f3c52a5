"""Tests that harmonic packing places each token exactly once and nearly fills its sequences."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farebook.llm.packing import (
    Piece,
    harmonic_bins,
    explode_pieces,
    pack_sequences,
    pad_sequences,
)
from farebook.llm.queries import packed_documents
from tests.llm.corpus import make_edge_case_rows, run_duckdb_query
from tests.support import assert_same_rows, executed_plan


def make_unsplit_pieces(lengths):
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


@settings(max_examples=300)
@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 100),
    st.integers(1, 12),
    st.sampled_from([0, 0.02, 0.3, 1]),
)
def test_bins_match_size_class_and_contain_each_token_once(
    lengths, capacity, num_classes, slack
):
    bins = list(
        harmonic_bins(make_unsplit_pieces(lengths), capacity, num_classes, slack)
    )
    packed_tokens = []
    for size_class, pieces in bins:
        sizes = [len(piece.ids) for piece in pieces]
        if size_class < num_classes:
            slot_size = capacity // size_class
            assert len(pieces) == size_class
            assert all(
                max(1, (1 - slack) * slot_size) <= size <= slot_size for size in sizes
            )
        else:
            assert sum(sizes) == capacity or (
                pieces is bins[-1][1] and sum(sizes) < capacity
            )
        assert all(piece.ids[0] == piece.start for piece in pieces)
        packed_tokens += [
            (piece.doc_id, token_id) for piece in pieces for token_id in piece.ids
        ]
    assert sorted(packed_tokens) == [
        (doc_id, i) for doc_id, size in enumerate(lengths) for i in range(size)
    ]


def test_unlimited_slack_does_not_split_documents():
    bins = harmonic_bins(
        make_unsplit_pieces([60, 34, 26, 50, 33, 30]),
        capacity=100,
        classes=4,
        max_slack=1,
    )
    sizes = [
        (size_class, [len(piece.ids) for piece in pieces])
        for size_class, pieces in bins
    ]
    assert sizes == [(1, [60]), (2, [34, 50]), (3, [26, 33, 30])]


def test_packs_all_edge_case_tokens_without_shuffle(odd_docs, byte_tokenizer):
    tokenizer = Tokenizer.from_str(byte_tokenizer)
    pieces = explode_pieces(
        pack_sequences(odd_docs, byte_tokenizer, end_id=1, capacity=256)
    )
    packed_tokens = [
        (row.doc_id, row.start + i, token_id)
        for row in pieces.collect()
        for i, token_id in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ]
    expected = [
        (doc_id, i, token_id)
        for doc_id, text in make_edge_case_rows()
        for i, token_id in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
    ]
    assert_same_rows(packed_tokens, expected)
    assert executed_plan(pieces).count("Exchange") == executed_plan(odd_docs).count(
        "Exchange"
    )


def test_pads_sequences_unless_length_is_power_of_two(frame):
    rows = [(count, np.full(count, 7, "<u4").tobytes()) for count in (2, 3, 8)]
    padded_df = pad_sequences(
        frame("n_tokens long, ids binary", *rows), pad_id=300, capacity=8
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in padded_df.collect()]
    assert ids == [[7] * 2, [7] * 3 + [300] * 5, [7] * 8]


def test_empty_input_returns_no_sequences(no_docs, byte_tokenizer):
    assert pack_sequences(no_docs, byte_tokenizer, end_id=1).isEmpty()


def test_job_packs_all_documents_with_low_padding_overhead(
    spark, data_dirs, byte_tokenizer
):
    tokenizer = Tokenizer.from_str(byte_tokenizer)
    docs = run_duckdb_query(
        data_dirs["small"], "documents", "SELECT doc_id, text FROM documents"
    )
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in docs
    }
    pieces = packed_documents(spark, data_dirs["small"]).collect()

    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(seq_lengths.values()) <= 2048 and sum(
        seq_lengths.values()
    ) > 0.98 * 2048 * len(seq_lengths)
