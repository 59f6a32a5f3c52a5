"""Tests that a corpus is repartitioned only when its file layout would leave cores idle."""

import pytest

from farebook.llm import tasks
from tests.llm.corpus import documents, make_text
from tests.support import assert_same_rows, executed_plan

ROWS = [(doc_id % 150, make_text(doc_id, 30)) for doc_id in range(200)]


@pytest.fixture
def stored(spark, tmp_path):
    def write_and_read(num_files):
        documents(spark, ROWS).repartition(num_files).write.parquet(
            f"{tmp_path}/documents"
        )
        return spark.read.parquet(f"{tmp_path}/documents")

    return write_and_read


def test_single_file_is_repartitioned_across_cores_and_sorted(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(tasks, "TASK_BYTES", 1)
    texts_df = tasks.select_texts(stored(1))
    rows = texts_df.selectExpr("spark_partition_id() AS task", "*").collect()
    assert len({row.task for row in rows}) == spark.sparkContext.defaultParallelism
    assert rows == sorted(rows)
    assert_same_rows(texts_df, ROWS)


def test_one_file_per_core_is_not_shuffled(spark, stored, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_BYTES", 1)
    docs_df = stored(spark.sparkContext.defaultParallelism)
    assert "Exchange" not in executed_plan(tasks.select_texts(docs_df))


def test_file_with_many_row_groups_is_not_shuffled(stored, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_BYTES", 1)
    monkeypatch.setattr(tasks, "_ROW_GROUP_BYTES", 1)
    assert "Exchange" not in executed_plan(tasks.select_texts(stored(1)))


def test_small_file_is_not_shuffled(stored):
    assert "Exchange" not in executed_plan(tasks.select_texts(stored(1)))
