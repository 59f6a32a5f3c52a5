"""Tests that no-random-access (NRA) top-k search matches brute-force scoring."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from farebook.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from farebook.llm.top_k import SortedLists, top_inner_products
from tests.llm.corpus import run_duckdb_query
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def matrices(max_rows):
    shapes = st.tuples(st.integers(1, max_rows), st.just(3))
    return arrays(np.int64, shapes, elements=st.integers(-3, 3))


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scores = (
            (
                min(
                    max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


@settings(max_examples=200)
@given(matrices(40), matrices(4), st.integers(1, 6))
def test_selects_top_k_and_breaks_ties_by_lowest_index(vectors, queries, k):
    k = min(k, len(vectors))
    top_indices, _ = SortedLists(vectors.astype(float)).winners(
        queries.astype(float), k
    )
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k]
    assert top_indices.tolist() == np.sort(expected).tolist()


def test_search_terminates_early_when_list_rankings_agree():
    vectors = np.arange(1_000.0)[:, None] * [1, -2, 3]
    top_indices, depths = SortedLists(vectors).winners(np.array([[1.0, -1, 1]]), 3)
    assert top_indices.tolist() == [[997, 998, 999]] and depths[0] < 20


@pytest.mark.parametrize("largest", [2, 2**31])
def test_merged_shard_and_block_results_match_brute_force(frame, largest):
    rng = random.Random(largest)
    rows = [
        (9 - i, [rng.randint(-largest, largest) for _ in range(i % 9)])
        for i in range(120)
    ]
    rows += [(i, [largest] * 8) for i in range(200, 260)]
    queries_df = frame(VECTOR_SCHEMA, *rows[::7])
    candidates_df = frame(VECTOR_SCHEMA, *rows)
    result_df = top_inner_products(
        queries_df, candidates_df, 5, shard_rows=40, block_queries=10
    )
    assert_same_rows(
        result_df.drop("share_read"), brute_force_top_k(rows[::7], rows, 5)
    )


def test_handles_nulls_duplicates_and_empty_inputs(frame):
    rows = [
        (1, [1, 1], 0),
        (1, [1, 1], 0),
        (2, [0, 5], 0),
        (2, [1, 0], 0),
        (None, [9, 9], 0),
    ]
    vectors_df = frame(
        f"{VECTOR_SCHEMA}, shard int", *rows, (3, None, 0), (4, [None, 9], 0)
    )
    result_df = top_inner_products(vectors_df, vectors_df, 10).drop("share_read")
    assert_same_rows(result_df, [(1, 1, 2, 1), (2, 1, 1, 1)])
    assert top_inner_products(vectors_df, frame(VECTOR_SCHEMA), 10).isEmpty()
    assert top_inner_products(frame(VECTOR_SCHEMA), vectors_df, 10).isEmpty()


def test_job_excludes_non_finite_vectors(spark, frame, tmp_path):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (2, [float("inf"), 0.0]),
        (3, [None, 1.0]),
    ]
    embeddings_df = frame(
        "vec_id long, embedding array<float>", *rows, (100, [float("nan"), 1.0])
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        nearest_vectors(spark, str(tmp_path)), [(0, 1, 1, 512 * 1024 - 1024)]
    )


def test_job_matches_reference_sql(spark, data_dirs):
    expected = run_duckdb_query(data_dirs["sample"], "embeddings", NEAREST_VECTORS_SQL)
    assert_same_rows(nearest_vectors(spark, data_dirs["sample"]), expected)
