"""Tests for the physical plan properties that the library relies on to scale."""

import re
from unittest import mock

import pytest

from farebook import jobs
from farebook.functions.dates import before, is_in_dates
from farebook.model import UNITS
from farebook.operators import joins, merge
from farebook.operators.dedup import deduplicate_by_id, keep_first
from farebook.operators.history import build_history, clean_snapshots
from farebook.operators.joins import BROADCAST_KEY_LIMIT, fits_broadcast
from farebook.operators.merge import insert_new, find_new_rows
from farebook.operators.ordering import number_rows
from farebook.operators.trips import (
    FACT_TRIP_COLUMNS,
    first_copies,
    build_trip_facts,
    with_unit_version,
)
from farebook.plans.fact import build_fact, refresh_fact
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize
from farebook.sources.table import Table
from tests.support import assert_same_rows, list_data_files, day, executed_plan

# Makes a few megabytes behave like data that is too large to broadcast or process in one task.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
}
REPORTS = [
    "attribution_timeline",
    "closed_month_restatement",
    "cost_center_mismatch",
    "employee_unit_timeline",
    "fact_fanout_audit",
    "ledger_coverage_audit",
    "monthly_spend_rollup",
    "spend_by_cost_center",
    "top_riders_by_cost_center",
    "trips_with_stored_versions",
    "unit_attribute_changes",
    "unit_history_audit",
    "unit_snapshot_timeline",
]


@pytest.fixture
def skewed_trips(spark):
    """Skewed trips: a third share one unit code and a third share one event date."""
    return spark.range(0, 90_000, numPartitions=12).selectExpr(
        "sha2(string(id), 256) AS trip_uuid",
        "string(if(id % 3 = 0, 0, id % 1000)) AS unit_code",
        "DATE '2024-01-01' + int(if(id % 3 = 1, 0, id % 20)) AS event_date",
    )


def test_skew_join_applies_when_grouping_by_join_key(spark, configure, skewed_trips):
    configure(LARGE_TABLE_CONF)
    snapshots = spark.range(1000).selectExpr(
        *(f"string(id) AS {name}" for name in (*UNITS.keys, *UNITS.attributes)),
        "DATE '2024-01-01' AS snapshot_date",
    )
    versions = build_history(snapshots, UNITS)

    def get_plan(joined):
        per_unit = joined.groupBy("unit_code").agg(
            {"trip_uuid": "max", "region": "max"}
        )
        return executed_plan(per_unit)

    assert "skew=true" not in get_plan(skewed_trips.join(versions, "unit_code", "left"))
    assert "skew=true" in get_plan(
        with_unit_version(skewed_trips, versions, ["region"])
    )


def test_skewed_partition_is_written_by_multiple_tasks(
    configure, new_table, skewed_trips
):
    configure(
        {**LARGE_TABLE_CONF, "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    )
    table = new_table(partition_by="event_date")
    table.replace(skewed_trips)
    partition_dirs = [file.parent.name for file in list_data_files(table.path)]
    assert partition_dirs.count("event_date=2024-01-01") > 1
    assert len(partition_dirs) < 30


def test_duplicates_are_dropped_before_shuffle(skewed_trips):
    plan = executed_plan(keep_first(skewed_trips, ["unit_code"], ["trip_uuid"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_deduplication_shuffles_full_rows_only_for_duplicate_ids(spark):
    df = materialize(
        spark.range(110).selectExpr("id % 100 AS id", "md5(string(id % 100)) wide")
    )
    deduplicated = deduplicate_by_id(df, "id")
    assert_same_rows(deduplicated, df.distinct())
    unique_plan, duplicate_plan = executed_plan(deduplicated).split("HashAggregate", 1)
    assert "Exchange hashpartitioning" not in unique_plan
    assert "LeftAnti" in unique_plan and "LeftSemi" in duplicate_plan


def test_unit_with_many_versions_is_joined_by_day(spark, new_table):
    day_sql = "DATE '2023-01-01' + int(id)"
    attrs = (f"string(id) AS {name}" for name in UNITS.attributes)
    versions = spark.range(300).selectExpr(
        "id AS sk_unit",
        "'1' AS unit_code",
        *attrs,
        f"{day_sql} valid_from",
        f"{day_sql} valid_to",
    )
    overrides = {"unit_code": "'1'", "event_date": day_sql}
    columns = (f"{overrides.get(name, 'id')} AS {name}" for name in FACT_TRIP_COLUMNS)
    trips = spark.range(0, 300, 100).selectExpr(*columns, "now() AS ingested_at")
    fact = new_table("fact", "event_date")
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        build_fact(trips, versions, fact)
    assert "_day" in executed_plan(write_spy.call_args.args[1])
    assert_same_rows(
        fact.read().select("trip_uuid", "sk_unit"), [(0, 0), (100, 100), (200, 200)]
    )


def test_merge_shuffles_batch_once_after_partial_deduplication(
    configure, new_table, skewed_trips
):
    configure(LARGE_TABLE_CONF)
    table = new_table()
    batch = keep_first(skewed_trips, ["unit_code"], ["trip_uuid"])
    table.replace(batch.filter("unit_code < '5'"))
    plan = executed_plan(find_new_rows(batch, table, ["unit_code"]))
    assert plan.count("Exchange hashpartitioning") == 2
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_merge_deduplicates_once_when_given_raw_rows(
    configure, new_table, skewed_trips
):
    configure(LARGE_TABLE_CONF)
    table = new_table()
    batch = keep_first(skewed_trips, ["unit_code"], ["trip_uuid"])
    table.replace(batch.filter("unit_code < '5'"))
    new_rows = find_new_rows(
        batch, table, ["unit_code"], skewed_trips.count(), raw=skewed_trips
    )
    assert len(re.findall("WindowGroupLimit.*Partial", executed_plan(new_rows))) == 1
    assert_same_rows(new_rows, batch.filter("unit_code >= '5'"))


def test_batch_keys_are_broadcast_only_within_limit(configure, new_table, skewed_trips):
    configure(LARGE_TABLE_CONF)
    table = new_table()
    table.replace(skewed_trips)
    batch = skewed_trips.filter("unit_code = '1'")

    def get_plan(batch_rows):
        return executed_plan(find_new_rows(batch, table, ["trip_uuid"], batch_rows))

    assert "BroadcastExchange" in get_plan(BROADCAST_KEY_LIMIT)
    assert "BroadcastExchange" not in get_plan(BROADCAST_KEY_LIMIT + 1)
    assert "ReadSchema: struct<trip_uuid:string>" in get_plan(None)


def test_existing_keys_are_not_shuffled_for_large_batch(
    spark, configure, new_table, monkeypatch
):
    configure(LARGE_TABLE_CONF)
    monkeypatch.setattr(merge, "BROADCAST_KEY_LIMIT", 10)
    table = new_table(partition_by="day")

    def make_rows(start, end):
        return spark.range(start, end).selectExpr("id", "DATE '2024' AS day")

    table.append(make_rows(0, 1000))
    insert_new(make_rows(950, 1050), table, ["id"], 100)
    table.append(make_rows(1050, 1060))
    new_rows = find_new_rows(make_rows(980, 1080), table, ["id"], 100)

    assert_same_rows(table.read().union(new_rows), make_rows(0, 1080))
    lookup_plan = executed_plan(new_rows).split("ShuffledHashJoin")[1]
    plan_above_scan, index_scan = lookup_plan.split("FileScan")
    assert "Bucketed: true" in index_scan and not re.search(
        "Exchange|Sort", plan_above_scan
    )


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_BYTE_LIMIT])
def test_facts_are_shuffled_only_if_dimension_is_too_large_to_broadcast(
    spark, data_dirs, new_table, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", limit)
    silver = new_table("silver", "event_date")
    fact = new_table("fact", "event_date")
    silver.replace(first_copies(read_input(spark, data_dirs["awkward"], "daily_trips")))
    versions = read_input(spark, data_dirs["awkward"], "unit_versions")
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        build_fact(silver.read(), versions, fact)
    written_df = write_spy.call_args.args[1]
    assert ("Exchange hashpartitioning" in executed_plan(written_df)) == (limit == 0)
    assert_same_rows(fact.read(), build_trip_facts(silver.read(), versions))
    assert len(list_data_files(fact.path)) == len(list_data_files(silver.path))


def test_fact_refresh_loads_late_trips_without_reading_older_files(
    spark, data_dirs, new_table
):
    silver = new_table("silver", "event_date")
    fact = new_table("fact", "event_date")
    trips = first_copies(read_input(spark, data_dirs["awkward"], "daily_trips"))
    versions = read_input(spark, data_dirs["empty"], "unit_versions")
    before_cutoff = before("ingested_at", day("2024-01-10"))
    silver.append(trips.filter(before_cutoff))
    build_fact(silver.read(), versions, fact)
    older_files = list_data_files(silver.path)
    silver.append(trips.filter(~before_cutoff))
    with mock.patch.object(Table, "_write", autospec=True) as write_mock:
        refresh_fact(silver.read(), versions, fact)

    # Corrupt the older files so that any attempt to read them fails.
    for file in older_files:
        file.write_text("not a Parquet file")
    written_df = write_mock.call_args.args[1]
    assert older_files
    assert_same_rows(
        written_df, build_trip_facts(trips.filter(~before_cutoff), versions)
    )


def test_broadcast_depends_on_uncompressed_size_and_can_be_disabled(spark, configure):
    compressible_df = materialize(
        spark.range(70_000).selectExpr("repeat('x', 1000) AS name")
    )
    assert not fits_broadcast(compressible_df)
    assert fits_broadcast(compressible_df.limit(10))
    configure(LARGE_TABLE_CONF)
    assert not fits_broadcast(compressible_df.limit(10))


def test_snapshot_date_filter_is_pushed_down(spark, configure, data_dirs):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    snapshots = clean_snapshots(
        read_input(spark, data_dirs["small"], "unit_snapshots"), UNITS
    )
    plan = executed_plan(
        snapshots.filter(is_in_dates("snapshot_date", [day("2024-01-05")]))
    )
    assert re.search(r"PushedFilters: .*EqualTo\(snapshot_date,2024-01-05\)", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_avoid_unscalable_operators(spark, configure, data_dirs, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(getattr(jobs, name)(spark, data_dirs["small"]))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_row_number_offsets_are_not_parsed_per_row(spark):
    assert "from_json" not in executed_plan(number_rows(spark.range(100), "number"))


def test_date_filter_prunes_table_partitions(configure, new_table, skewed_trips):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    table = new_table(partition_by="event_date")
    table.replace(skewed_trips.limit(100))
    plan = executed_plan(table.read().filter("event_date = DATE '2024-01-03'"))
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2024-01-03", plan)


def test_report_prunes_unused_columns(spark, configure, data_dirs):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = executed_plan(jobs.spend_by_cost_center(spark, data_dirs["small"]))
    assert "PushedFilters: [IsNotNull(trip_uuid)]" in plan
    assert "pickup_city" not in plan and "source_file" not in plan
