"""Tests that token IDs round-trip losslessly through bit-packed token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farebook.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack,
    unpack,
)
from farebook.llm.queries import stored_token_ids
from farebook.llm.token_store import read_ranges, read_tokens, write_tokens
from tests.llm.corpus import make_edge_case_rows, run_duckdb_query
from tests.support import assert_same_rows


def reference_encode(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_packs_ids_lsb_first_at_every_bit_width(bits):
    for count in (0, 1, 7, 8, 29):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, count).astype("<u4")
        packed_int = sum(int(value) << (i * bits) for i, value in enumerate(ids))
        assert pack(ids, bits) == packed_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [
        required_bit_width(size) for size in (1, 2, 3, 32_768, 32_769, 100_277)
    ] == [1, 1, 2, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_shard_supports_random_access_reads():
    ids = np.arange(100, 123, dtype="<u4")
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, bits=7, block_ids=5)
    writer.add(pa.array([1, None]), ids[:9], np.array([2, 7]))
    writer.add(pa.array([3]), ids[9:], np.array([14]))
    writer.finish()
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert reader.documents().to_pydict() == {
        "doc_id": [1, None, 3],
        "n_tokens": [2, 7, 14],
    }
    for offset in range(25):
        for length in range(25):
            assert (
                reader.read(offset, length).tolist()
                == ids[offset : offset + length].tolist()
            )
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, frame, odd_docs, word_tokenizer, tmp_path
):
    store_dir = f"{tmp_path}/our 100% tokens"
    tokenizer = Tokenizer.from_str(word_tokenizer)
    write_tokens(odd_docs, store_dir, word_tokenizer, end_id=2, block_ids=100)
    # Simulate a partial file left by a task attempt whose executor was lost.
    (tmp_path / "our 100% tokens" / "0000000000-000000-lost.tokens").write_bytes(
        b"half a shard"
    )
    stored = read_tokens(spark, store_dir).orderBy("start").collect()

    expected = [
        (doc_id, reference_encode(tokenizer, text).tobytes())
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
        9,
        10,
        11,
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    longest = max(stored, key=lambda row: row.n_tokens)
    ranges = [
        (longest.shard, longest.offset + 250, 130),
        (longest.shard, 10**9, 5),
        (None, 0, 1),
    ]
    result_df = read_ranges(
        frame("shard string, offset long, length long", *ranges), store_dir
    )
    ids_by_length = {row.length: bytes(row.ids) for row in result_df.collect()}
    assert ids_by_length == {130: bytes(longest.ids[4 * 250 : 4 * 380]), 5: b""}


def test_empty_input_writes_empty_store(spark, no_docs, word_tokenizer, tmp_path):
    write_tokens(no_docs, str(tmp_path), word_tokenizer, end_id=2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_job_offsets_are_contiguous_across_shards(
    spark, data_dirs, word_tokenizer, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tokenizer = Tokenizer.from_str(word_tokenizer)
    expected = []
    start = 0
    sql = "SELECT doc_id, text FROM documents ORDER BY doc_id"
    for doc_id, text in run_duckdb_query(data_dirs["small"], "documents", sql):
        ids = reference_encode(tokenizer, text)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(
        stored_token_ids(spark, data_dirs["small"], str(tmp_path)), expected
    )
    shard_sizes = [path.stat().st_size for path in tmp_path.glob("*.tokens")]
    assert len(shard_sizes) > 1 and sum(shard_sizes) < 2.1 * start
