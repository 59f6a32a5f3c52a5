"""Test that job results are unaffected by losing shuffle output mid-run, as on executor loss."""

import pytest

from farebook import jobs
from tests.support import assert_matches_sql, run_with_shuffle_loss


@pytest.mark.parametrize(
    "name", ["landing_to_fact_run", "stream_daily_unit_spend", "unit_snapshot_timeline"]
)
def test_job_recovers_from_shuffle_loss(spark, data_dirs, name):
    data_dir = data_dirs["awkward"]

    def run_and_verify():
        assert_matches_sql(name, getattr(jobs, name)(spark, data_dir), data_dir)

    assert run_with_shuffle_loss(spark, run_and_verify) > 0
