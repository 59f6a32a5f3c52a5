"""Tests that rows are split exactly by key and never shuffled, with or without broadcast keys."""

import pytest
from pyspark.sql import functions as F

from farebook.llm import selection
from farebook.llm.selection import set_apart
from tests.llm.corpus import make_edge_case_rows
from tests.support import assert_same_rows, executed_plan

pytestmark = pytest.mark.usefixtures("with_and_without_broadcasts")


def test_matches_rows_across_file_splits_without_shuffle(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(selection, "BLOCK_ROWS", 700)
    monkeypatch.setattr(selection, "BUCKET_ROWS", 2_000)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
        }
    )
    df = spark.range(0, 6_000, 1, 2).selectExpr(
        "id", "md5(string(id)) text", "1 AS _metadata"
    )
    df.write.option("parquet.block.size", 8_000).parquet(f"{tmp_path}/our 100% corpus")
    parquet_df = spark.read.parquet(f"{tmp_path}/our 100% corpus")
    keys = spark.range(0, 2_000, 10).union(spark.range(0, 100, 10))

    unmatched_df, matched_df = set_apart(
        parquet_df, F.expr("if(id BETWEEN 2000 AND 3999, 0, id)"), keys
    )
    is_matched = F.expr("id BETWEEN 2000 AND 3999 OR (id < 2000 AND id % 10 = 0)")
    assert_same_rows(matched_df, df.filter(is_matched))
    assert_same_rows(unmatched_df, df.filter(~is_matched))
    for result_df in (unmatched_df, matched_df):
        assert result_df.dtypes == parquet_df.dtypes
        assert sorted(result_df.inputFiles()) == sorted(parquet_df.inputFiles())
        assert (
            "Exchange" not in executed_plan(result_df).split("BroadcastQueryStage")[0]
        )


def test_matches_exploded_rows_independently(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/pairs")
    df = spark.read.parquet(f"{tmp_path}/pairs").selectExpr(
        "explode(array(id, id + 2)) AS id"
    )
    unmatched_df, matched_df = set_apart(df, F.col("id"), spark.range(1))
    assert_same_rows(matched_df, [(0,)])
    assert_same_rows(unmatched_df, [(1,), (2,), (3,)])


def test_duplicates_stay_together_and_null_keys_never_match(frame, odd_docs):
    unmatched_df, matched_df = set_apart(
        odd_docs, F.col("doc_id"), frame("doc_id long", (6,), (None,))
    )
    assert unmatched_df.columns == matched_df.columns == odd_docs.columns
    assert_same_rows(
        matched_df.select("doc_id", "text"),
        [row for row in make_edge_case_rows() if row[0] == 6],
    )
    assert_same_rows(
        unmatched_df.select("doc_id", "text"),
        [row for row in make_edge_case_rows() if row[0] != 6],
    )


def test_empty_input_or_key_set_returns_no_matches(spark, odd_docs, no_docs):
    result_dfs = set_apart(odd_docs, F.col("doc_id"), spark.range(0))
    assert [df.count() for df in result_dfs] == [len(make_edge_case_rows()), 0]
    assert all(
        df.isEmpty() for df in set_apart(no_docs, F.col("doc_id"), spark.range(9))
    )
