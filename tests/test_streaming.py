"""Tests that sinks produce the same tables regardless of batch boundaries, failures or replays."""

from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebook.functions.dates import period_conditions
from farebook.model import RECORD_ORDER, UNITS
from farebook.operators import merge
from farebook.operators.history import clean_snapshots
from farebook.operators.history_audits import audit_history
from farebook.operators.ordering import number_rows
from farebook.operators.trips import first_copies
from farebook.plans.live import LiveTables
from farebook.plans.pipeline import merge_trips
from farebook.plans.warehouse import Warehouse
from farebook.sources.inputs import read_input
from farebook.sources.table import Table
from farebook.streaming import trip_sinks
from farebook.streaming.backfill import replay_loads
from farebook.streaming.runner import drain
from farebook.streaming.trip_sinks import SilverTripSink
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    day,
    fail_after,
)


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark)


@pytest.fixture
def awkward(spark, data_dirs):
    return partial(read_input, spark, data_dirs["awkward"])


def read_metrics(sink):
    return sink.metrics.read().drop("load_date")


def read_versions(sink):
    return sink.versions.read().drop("key_bucket")


def corrupt_files(files):
    """Overwrite the files with invalid Parquet so that any attempt to read them fails."""
    assert files
    for file in files:
        file.write_text("not a Parquet file")


def run_batches_with_retries(
    bronze, sink, after_batch=lambda: None, stop_after="append"
):
    """Run three batches that split loads; the second fails midway and is replayed twice."""
    numbered = number_rows(bronze, "n", RECORD_ORDER, start=0)
    batch_id_col = F.floor(F.col("n") * 3 / numbered.count())
    batches = [
        numbered.filter(batch_id_col == batch_id).drop("n") for batch_id in range(3)
    ]
    sink(batches[0], 0)
    with fail_after(Table, stop_after), pytest.raises(OSError):
        sink(batches[1], 1)
    for batch_id in (1, 1, 2):
        sink(batches[batch_id], batch_id)
        after_batch()


def test_silver_sink_deduplicates_trips_and_quarantines_null_keys(
    warehouse, awkward, data_dirs
):
    sink = SilverTripSink(warehouse.silver_trips, warehouse.keyless_trips)
    bronze = awkward("daily_trips")
    run_batches_with_retries(bronze, sink)
    assert_matches_sql("silver_trips_merge", sink.silver.read(), data_dirs["awkward"])
    rejected = sink.rejects.read().drop("missing_columns")
    assert_same_rows(rejected, bronze.filter("trip_uuid IS NULL"))


def test_fact_sink_writes_each_trip_exactly_once(warehouse, awkward, data_dirs):
    sink = LiveTables(warehouse).fact
    sink.snapshots.append(awkward("unit_snapshots"))
    run_batches_with_retries(awkward("daily_trips"), sink)
    assert_matches_sql("stream_fact_append", sink.fact.read(), data_dirs["awkward"])


def test_daily_spend_does_not_double_count(warehouse, awkward, data_dirs):
    sink = LiveTables(warehouse).daily_spend
    run_batches_with_retries(awkward("daily_trips"), sink)
    assert_matches_sql(
        "stream_daily_unit_spend", sink.totals.read(), data_dirs["awkward"]
    )


def test_load_monitor_does_not_double_count_on_retry_or_full_replay(
    warehouse, awkward, data_dirs
):
    sink = LiveTables(warehouse).load_monitor
    run_batches_with_retries(awkward("daily_trips"), sink)
    assert_matches_sql("stream_load_monitor", read_metrics(sink), data_dirs["awkward"])
    sink(awkward("daily_trips"), 0)
    assert_matches_sql("stream_load_monitor", read_metrics(sink), data_dirs["awkward"])


def test_unit_history_is_valid_after_every_batch(warehouse, awkward, data_dirs):
    sink = LiveTables(warehouse).unit_history

    def assert_valid_history():
        versions = sink.versions.read().selectExpr(
            "*", "0 AS sk_unit", "'' AS content_hash"
        )
        assert (
            audit_history(versions, sink.dimension)
            .filter("problem != 'stale_hash'")
            .isEmpty()
        )

    run_batches_with_retries(awkward("unit_snapshots"), sink, assert_valid_history)
    assert_matches_sql("stream_unit_history", read_versions(sink), data_dirs["awkward"])


def test_unit_history_is_independent_of_arrival_order(warehouse, awkward, data_dirs):
    sink = LiveTables(warehouse).unit_history
    is_recent = F.col("ingested_at") >= "2024-01-10"
    sink(awkward("unit_snapshots").filter(is_recent), 0)
    sink(awkward("unit_snapshots").filter(~is_recent), 1)
    assert_matches_sql("stream_unit_history", read_versions(sink), data_dirs["awkward"])


def test_in_order_snapshots_do_not_require_earlier_snapshots(
    warehouse, awkward, data_dirs
):
    sink = LiveTables(warehouse).unit_history
    is_recent = F.col("snapshot_date") >= "2024-01-10"
    sink(awkward("unit_snapshots").filter(~is_recent), 0)
    sink.accepted.replace(sink.accepted.read().limit(0))
    sink(awkward("unit_snapshots").filter(is_recent), 1)
    assert_matches_sql("stream_unit_history", read_versions(sink), data_dirs["awkward"])


def test_stream_reads_only_rows_appended_since_last_run(new_table, frame, tmp_path):
    table, batches = new_table(), []

    def run_stream():
        drain(
            table.read_stream(),
            f"{tmp_path}/progress",
            lambda b, _: batches.append(b.collect()),
        )

    table.append(frame("id int", (1,)))
    run_stream()
    run_stream()
    table.append(frame("id int", (2,)))
    run_stream()
    assert batches == [[(1,)], [(2,)]]


def test_silver_sink_deduplicates_using_key_index(warehouse, awkward, monkeypatch):
    monkeypatch.setattr(merge, "BROADCAST_KEY_LIMIT", 0)
    monkeypatch.setattr(merge, "INDEX_FROM_BATCHES", 0)
    sink = SilverTripSink(warehouse.silver_trips, warehouse.keyless_trips)
    replay_loads(awkward("daily_trips"), sink, runs=3)
    assert_same_rows(sink.silver.read(), first_copies(awkward("daily_trips")))
    assert list_data_files(sink.silver.derived_path("index-trip_uuid"))


def test_silver_sink_resumes_after_failed_batch(warehouse, awkward, data_dirs):
    warehouse.bronze_trips.append(awkward("daily_trips"))
    with fail_after(SilverTripSink, "_merge"), pytest.raises(StreamingQueryException):
        merge_trips(warehouse)
    merge_trips(warehouse)
    silver = warehouse.silver_trips.read()
    assert_matches_sql("silver_trips_merge", silver, data_dirs["awkward"])


def test_catch_up_reads_backlog_once_and_resumes_at_load_boundary(
    warehouse, awkward, tmp_path
):
    bronze = warehouse.bronze_trips
    records = awkward("daily_trips")
    # Write the later loads first, so that file modification times would give the wrong order.
    for period in reversed(
        period_conditions("ingested_at", [day("2024-01-02"), day("2024-02-01")])
    ):
        bronze.append(records.filter(period).repartition(2))
    sink = SilverTripSink(warehouse.silver_trips, warehouse.keyless_trips)

    def spy_on(target, name):
        return mock.patch.object(
            target, name, autospec=True, side_effect=getattr(target, name)
        )

    fail_second_slice = mock.patch.object(
        trip_sinks.logger, "info", side_effect=[None, OSError]
    )
    with fail_second_slice, pytest.raises(StreamingQueryException):
        sink.catch_up(bronze, str(tmp_path), slice_bytes=1)
    assert 0 < sink.silver.read().count() < first_copies(records).count()
    with spy_on(SilverTripSink, "_merge") as merge_spy:
        with spy_on(StreamingQuery, "awaitTermination") as await_spy:
            sink.catch_up(bronze, str(tmp_path), slice_bytes=1)
    assert merge_spy.call_count == 2
    assert await_spy.call_args.args[0].recentProgress[0].numInputRows == records.count()
    assert_same_rows(sink.silver.read(), first_copies(records))


def test_unit_history_skips_unaffected_buckets(warehouse, awkward):
    sink = LiveTables(warehouse).unit_history
    snapshots = awkward("unit_snapshots")
    sink(snapshots, 0)
    unit, bucket = sink.versions.read().select("unit_code", "key_bucket").first()
    all_files = list_data_files(sink.versions.path) | list_data_files(
        sink.accepted.path
    )
    unaffected_files = {
        file for file in all_files if file.parent.name != f"key_bucket={bucket}"
    }
    corrupt_files(unaffected_files)
    sink(snapshots.filter(F.col("unit_code") == unit), 1)
    assert all(file.exists() for file in unaffected_files)


def test_load_monitor_skips_unaffected_load_dates(warehouse, awkward):
    sink = LiveTables(warehouse).load_monitor
    trips = awkward("daily_trips")
    is_earlier, is_later = period_conditions("ingested_at", [day("2024-02-01")])
    sink(trips.filter(is_earlier), 0)
    unaffected_files = list_data_files(sink.file_counts.path) | list_data_files(
        sink.metrics.path
    )
    corrupt_files(unaffected_files)
    sink(trips.filter(is_later), 1)
    assert all(file.exists() for file in unaffected_files)


def test_merged_snapshots_match_full_refresh_and_replay_writes_nothing(
    warehouse, awkward
):
    sink = LiveTables(warehouse).clean_units
    snapshots = awkward("unit_snapshots")
    run_batches_with_retries(snapshots, sink, stop_after="replace_partitions")
    silver = sink.silver.read()
    files_before = list_data_files(sink.silver.path)
    assert_same_rows(silver, clean_snapshots(snapshots, UNITS).select(*silver.columns))
    totals = sink.log.read().agg(F.sum("read_rows"), F.sum("inserted_rows")).first()
    assert totals == (snapshots.count(), silver.count())
    sink(snapshots, 3)
    assert list_data_files(sink.silver.path) == files_before
