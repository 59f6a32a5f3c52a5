"""Tests that jobs match hand-computed results for the small company dataset, without reference SQL.

Each blank-line-separated block of ``answer_key.txt`` holds a job name with an optional filter,
then a column header, then the expected rows.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farebook import jobs
from tests.small_company import TABLES, parse_text_table
from tests.support import assert_same_rows, write_inputs


def read_answers():
    for block in Path(__file__).with_name("answer_key.txt").read_text().split("\n\n"):
        heading, table = block.split("\n", 1)
        name, _, condition = heading.partition(" ")
        yield name, (condition or "true", *parse_text_table(table))


ANSWERS = dict(read_answers())


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Start the selected jobs in a thread pool and yield futures of their stringified rows."""
    data_dir = write_inputs(tmp_path_factory.mktemp("company"), TABLES)

    def run_job(name):
        condition, columns, *_ = ANSWERS[name]
        rows = (
            getattr(jobs, name)(spark, data_dir)
            .filter(condition)
            .selectExpr(columns)
            .collect()
        )
        return [
            [None if value is None else str(value) for value in row] for row in rows
        ]

    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    job_names = [item.callspec.params["name"] for item in items]
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ANSWERS)
def test_job_matches_hand_computed_results(results, name):
    assert_same_rows(results[name].result(), ANSWERS[name][2:])
