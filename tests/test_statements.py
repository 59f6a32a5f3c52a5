"""Verify that every job with a reference SQL statement returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farebook import jobs
from farebook.jobs.statements import job_statements
from tests.support import assert_matches_sql, query

JOBS_WITH_STATEMENTS = sorted(job_statements())


def pytest_generate_tests(metafunc):
    if metafunc.function is test_job_matches_its_statement:
        extra_datasets = metafunc.config.getoption("also_compare_on")
        metafunc.parametrize("data", ["odd", "awkward", "empty", *extra_datasets])


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases' jobs in a thread pool and yield futures keyed by (name, data)."""

    def run_job(name, data):
        result_df = getattr(jobs, name)(spark, data_dirs[data])
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)

    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items if hasattr(item, "callspec")]
    selected_cases = dict.fromkeys((case["name"], case["data"]) for case in cases)
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_its_statement(results, data_dirs, name, data):
    assert_matches_sql(name, results[name, data].result(), data_dirs[data])


@pytest.mark.parametrize("name", ["spend_by_cost_center"])
@pytest.mark.parametrize("data", ["odd"])
def test_comparison_detects_wrong_values_and_duplicates(results, data_dirs, name, data):
    df = results[name, data].result()
    for invalid_df in (df.withColumn("trips", df.trips + 1), df.union(df.limit(1))):
        with pytest.raises(AssertionError):
            assert_matches_sql(name, invalid_df, data_dirs[data])


@pytest.mark.parametrize("name", ["gold_unit_history_build"])
@pytest.mark.parametrize("data", ["odd", "awkward"])
def test_unit_history_surrogate_keys_are_unique_and_non_null(results, name, data):
    keys = [row.sk_unit for row in results[name, data].result().collect()]
    assert None not in keys and len(set(keys)) == len(keys)


@pytest.mark.parametrize(
    "name", ["gold_unit_history_catch_up", "unit_history_apply_snapshot"]
)
@pytest.mark.parametrize("data", ["odd", "awkward"])
def test_preserves_existing_keys_and_assigns_new_keys_above_max(
    results, data_dirs, name, data
):
    rows = results[name, data].result().collect()
    [(max_sk,)] = query(data_dirs[data], "SELECT max(sk_unit) FROM unit_versions")
    assert len({row.sk_unit for row in rows}) == len(rows)
    for row in rows:
        assert (
            row.sk_unit > max_sk
            if row.stored_sk is None
            else row.sk_unit == row.stored_sk
        )


@pytest.mark.parametrize("name", ["gold_fact_trips_build"])
@pytest.mark.parametrize("data", ["odd", "awkward"])
def test_fact_surrogate_keys_map_one_to_one_to_unit_versions(
    results, data_dirs, name, data
):
    sk_by_trip = {
        row.trip_uuid: row.sk_unit for row in results[name, data].result().collect()
    }
    trip_versions = query(
        data_dirs[data],
        """
        SELECT trip_uuid, v.unit_code, valid_from
        FROM first_trips AS t
        ASOF JOIN unit_history AS v ON v.unit_code = t.unit_code AND event_date >= valid_from
        """,
    )
    pairs = {
        (sk_by_trip.pop(trip), (unit, valid_from))
        for trip, unit, valid_from in trip_versions
    }
    assert len(pairs) == len(dict(pairs)) == len({version for _, version in pairs})
    assert None not in dict(pairs) and set(sk_by_trip.values()) == {None}


@pytest.mark.parametrize("name", ["landing_to_fact_run"])
@pytest.mark.parametrize("data", ["odd", "awkward"])
def test_landing_to_fact_maps_each_surrogate_key_to_one_unit_state(results, name, data):
    facts = results[name, data].result().collect()
    assert all((row.sk_unit is None) == (row.unit_name is None) for row in facts)
    unit_states = {
        (row.sk_unit, (row.unit_code, *row[-3:])) for row in facts if row.sk_unit
    }
    assert unit_states and len(unit_states) == len(dict(unit_states))


@pytest.mark.parametrize("name", ["trip_table_compaction"])
@pytest.mark.parametrize("data", ["odd", "awkward"])
def test_compaction_merges_load_files_into_one_per_partition(
    results, data_dirs, name, data
):
    expected_counts = query(
        data_dirs[data],
        "SELECT event_date, count(DISTINCT ingested_at), 1 FROM first_trips GROUP BY event_date",
    )
    counts_df = (
        results[name, data].result().select("event_date", "files_before", "files_after")
    )
    assert set(map(tuple, counts_df.collect())) == set(expected_counts)
