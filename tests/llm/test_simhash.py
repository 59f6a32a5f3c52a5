"""Tests that SimHash groups match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings

from farebook.llm.queries import near_duplicates
from farebook.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    run_duckdb_query,
    tricky_texts,
)
from tests.support import assert_same_rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - 2)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = parent[left] = parent[right] = low
    return {node: find_root(node) for node in nodes}


def find_pairs_within_distance(fingerprints, max_distance=3):
    """Return all key pairs whose fingerprints are within Hamming distance ``max_distance``."""
    keys = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return [(keys[left], keys[right]) for left, right in pairs]


@settings(max_examples=200)
@given(tricky_texts)
def test_simhash_matches_reference(text):
    assert simhash(text) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(("distance", "cell_rows"), [(3, 60), (6, 2_000)])
def test_connected_components_match_brute_force(frame, configure, distance, cell_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rng = random.Random(distance)
    centre, current = rng.getrandbits(64), rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(400)
    ]
    chain = [
        current := current
        ^ sum(1 << bit for bit in rng.sample(range(64), distance + step % 9 // 8))
        for step in range(60)
    ]
    noise = [rng.getrandbits(64) for _ in range(200)]
    signed = {
        value - (value >> 63 << 64)
        for value in [*cluster, *chain, *noise, 0, 2**64 - 1]
    }

    fingerprints_df = frame("fingerprint long", *((value,) for value in signed))
    edges = link_fingerprints(fingerprints_df, distance, cell_rows).collect()
    expected = find_pairs_within_distance({value: value for value in signed}, distance)
    assert reference_components(signed, edges) == reference_components(signed, expected)


def test_preserves_edge_case_rows_and_groups_blank_texts(odd_docs):
    group_ids = [1, 2, 2, 2, 5, 6, 6, 7, 7, None, None, -8, 9, 10, 1]
    expected = [
        (row[0], reference_simhash(row[1]), group_id)
        for row, group_id in zip(make_edge_case_rows(), group_ids)
    ]
    groups = near_duplicate_groups(odd_docs).collect()
    assert_same_rows(
        [(doc_id, signed % 2**64, group_id) for doc_id, signed, group_id, *_ in groups],
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    near_duplicate = make_text(5, 50_000).upper() + " and a footer"
    docs_df = documents(
        spark, [*make_edge_case_rows(), (0, near_duplicate), (None, make_text(1, 80))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [0, 1, 2, 6, 7, 7, None, None, -8, 9, 10]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_job_matches_brute_force(spark, data_dirs, tmp_path):
    docs = run_duckdb_query(
        data_dirs["small"], "documents", "SELECT doc_id, text FROM documents"
    )
    docs += [
        (-variant, make_text(variant % 5, 600 + variant)) for variant in range(1, 100)
    ]
    documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    group_ids = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    assert len(set(group_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(near_duplicates(spark, str(tmp_path)), expected)
