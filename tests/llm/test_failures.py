"""Tests that operators return the same results after task failures and shuffle output loss."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from farebook.llm import warc
from farebook.llm.queries import near_duplicates, stored_token_ids
from tests.support import assert_same_rows, run_with_shuffle_loss


def test_excludes_partial_archive_from_failed_task(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})

    @F.udf("int")
    def corrupt_on_first_attempt(chunk_no, capture_id):
        return (
            -1
            if capture_id == "99" and TaskContext.get().attemptNumber() == 0
            else chunk_no
        )

    captures = spark.range(0, 100, 1, 1).selectExpr(
        "id capture_id", "'' url", "string(id) body"
    )
    chunks = warc.chunk_records(warc.build_capture_records(captures))
    chunks = chunks.withColumn(
        "chunk_no", corrupt_on_first_attempt("chunk_no", "header.capture_id")
    )
    archives = warc.write_archives(chunks, str(tmp_path))
    assert archives.count() < len(list(tmp_path.glob("*.warc.gz")))
    stored_ids = warc.read_chunks(archives).select("header.capture_id")
    assert_same_rows(stored_ids, captures.select("body"))


def test_jobs_recover_from_shuffle_loss(spark, data_dirs):
    for job in (stored_token_ids, near_duplicates):
        expected = job(spark, data_dirs["small"]).collect()

        def assert_rerun_matches(job=job, expected=expected):
            assert_same_rows(job(spark, data_dirs["small"]), expected)

        assert run_with_shuffle_loss(spark, assert_rerun_matches) > 0
