"""Tests for job side effects: the tables they write and the messages they log."""

import pytest

from farebook import jobs
from farebook.plans.warehouse import Warehouse
from farebook.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    moment,
    query,
    write_inputs,
)


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark)


@pytest.fixture
def awkward(data_dirs):
    return data_dirs["awkward"]


def test_each_trip_record_is_either_passed_or_quarantined(spark, awkward, warehouse):
    jobs.trip_rule_quarantine(spark, awkward, warehouse.root)
    passed = warehouse.table("silver.passed_trips").read()
    quarantined = (
        warehouse.table("silver.quarantined_trips").read().drop("broken_rules")
    )
    records = read_input(spark, awkward, "daily_trips").distinct()
    assert_same_rows(passed.union(quarantined), records)


def test_valid_and_quarantined_unit_rows_reconcile_with_input(
    spark, awkward, warehouse, caplog
):
    jobs.unit_snapshot_rejects(spark, awkward, warehouse.root)
    bronze = read_input(spark, awkward, "unit_snapshots")
    rejected = (
        warehouse.table("silver.quarantined_units")
        .read()
        .select(*bronze.columns)
        .collect()
    )
    valid = query(awkward, "SELECT * EXCLUDE (state) FROM valid_units")
    assert_same_rows(rejected + valid, bronze)
    assert (
        f"silver.dim_unit: {len(valid)} rows are valid, {len(rejected)} lack"
        in caplog.text
    )


def test_history_repair_quarantines_all_dropped_versions(spark, awkward, warehouse):
    retained = jobs.unit_history_repair(spark, awkward, warehouse.root).select(
        "sk_unit"
    )
    dropped = read_input(spark, awkward, "unit_versions").join(
        retained, "sk_unit", "left_anti"
    )
    assert_same_rows(warehouse.table("gold.dim_unit_set_aside").read(), dropped)


def test_rerunning_unit_history_build_writes_nothing(spark, awkward, warehouse):
    versions = jobs.gold_unit_history_build(spark, awkward, warehouse.root).collect()
    dates = query(
        awkward, "SELECT DISTINCT snapshot_date, 'silver.dim_unit' FROM clean_units"
    )
    assert_same_rows(warehouse.ledger.entries().drop("processed_at"), dates)
    files_before = list_data_files(warehouse.root)
    assert_same_rows(
        jobs.gold_unit_history_build(spark, awkward, warehouse.root), versions
    )
    assert list_data_files(warehouse.root) == files_before


def test_silver_units_are_overwritten_not_appended(spark, data_dirs, warehouse):
    assert not jobs.silver_units_clean(
        spark, data_dirs["awkward"], warehouse.root
    ).isEmpty()
    assert jobs.silver_units_clean(spark, data_dirs["empty"], warehouse.root).isEmpty()


def test_anomaly_check_passes_only_if_detected_matches_reported(
    spark, tmp_path, caplog
):
    record = {
        "record_id": 1,
        "ingested_at": moment("2024-01-02"),
        "source_file": "2024_01_01.csv",
    }
    report = {"anomaly_date": day("2024-01-02"), "kind": "Missing_File"}
    data_dir = write_inputs(
        tmp_path, {"daily_trips": [record], "reported_anomalies": [report]}
    )
    caplog.set_level("INFO", "farebook")
    for end_date, expected_status in {
        "2024-01-01": "failed",
        "2024-01-02": "passed",
    }.items():
        jobs.anomaly_expectation_check(
            spark, data_dir, day("2024-01-01"), day(end_date)
        )
        assert expected_status in caplog.messages[-1]
