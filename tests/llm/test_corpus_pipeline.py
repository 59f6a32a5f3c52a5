"""Tests for the output of each pipeline stage. The corpus and its credential are synthetic."""

import pytest

from corpus_pipeline import STAGES, run
from farebook.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows, make_text
from tests.support import assert_same_rows

BENCHMARK_TEXT = make_text(99, 30)
EXTRA_COLUMNS = ", lang string, source string, n_chars long"


def write_folder(spark, frame, data_dir, rows):
    documents(spark, rows, EXTRA_COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    frame("item_id long, text string", (1, BENCHMARK_TEXT)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_each_stage_removes_only_expected_documents(spark, frame, tmp_path):
    injected_rows = [
        (20, make_text(5, 50_000) + " with a footer"),
        (21, f"{make_text(21, 500)} {BENCHMARK_TEXT} {make_text(22, 500)}"),
        (22, f"{make_text(23, 50)} password = madeup123"),
    ]
    rows = [
        (*row, "en", None, None) for row in [*make_edge_case_rows(), *injected_rows]
    ]
    rows.append((23, "Ελληνικά γράμματα", None, None, None))
    data_dir = write_folder(spark, frame, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = [row[0] for row in rows]
    expected_dtypes = docs.dtypes

    for (_, stage), removed_ids in zip(
        STAGES, [[2, 3, 4, 10, 23], [6, 11, 20], [21], []]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert_same_rows(docs.select("doc_id"), [(doc_id,) for doc_id in expected_ids])
    assert docs.filter("doc_id = 22").first().text.endswith("password = [REDACTED]")
    first_pieces = STAGES[-1][1](spark, docs, data_dir).filter("start = 0")
    assert_same_rows(first_pieces.select("doc_id"), docs.select("doc_id"))


def test_empty_corpus_returns_empty_output(spark, frame, tmp_path):
    assert run(spark, write_folder(spark, frame, tmp_path, [])).isEmpty()
