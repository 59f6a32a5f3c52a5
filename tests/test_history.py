"""Test SCD Type 2 dimensions, both in memory and persisted."""

from dataclasses import replace
from datetime import date, timedelta
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farebook.model import UNITS, Dimension
from farebook.operators.history import (
    build_history,
    expire_versions,
    build_new_versions,
    repair_history,
)
from farebook.operators.history_audits import (
    audit_history,
    check_planned_changes,
    find_unmatched_snapshots,
)
from farebook.plans.dimension import StoredDimension
from farebook.plans.ledger import Ledger
from farebook.sources.inputs import read_input
from farebook.sources.table import Table
from tests.support import assert_same_rows, list_data_files, fail_after

SITES = Dimension("silver.sites", ("code",), ("owner",), "sk", nullable_attributes=True)
SNAPSHOT_SCHEMA = "code string, owner string, snapshot_date date"
VERSION_SCHEMA = (
    "sk bigint, code string, owner string, content_hash string, valid_from date, valid_to date, "
    "is_current boolean"
)
COMPARED_COLUMNS = ["code", "owner", "valid_from", "valid_to", "is_current"]


def jan(day):
    return date(2024, 1, day)


@pytest.fixture
def snapshots(frame):
    """Return a factory that builds snapshots of site A from a {day in January: owner} mapping."""
    return lambda owners: frame(
        SNAPSHOT_SCHEMA, *(("A", owner, jan(n)) for n, owner in owners.items())
    )


@pytest.fixture
def stored(new_table):
    return StoredDimension(SITES, new_table("sites"), Ledger(new_table("ledger")))


def surrogate_keys_by_start_day(stored):
    return {row.valid_from.day: row.sk for row in stored.table.read().collect()}


def reference_scd2_merge(versions, snapshots):
    """Apply snapshots row by row, expiring the current version and inserting one on each change."""
    versions = [
        dict(zip(["sk", "code", "owner", "hash", *COMPARED_COLUMNS[2:]], row))
        for row in versions
    ]
    for code, owner, snapshot_date in sorted(snapshots, key=lambda row: row[2]):
        current_versions = [
            row for row in versions if row["code"] == code and row["is_current"]
        ]
        current = max(current_versions, key=lambda row: row["sk"], default=None)
        if current:
            if (
                snapshot_date <= (current["valid_from"] or date.min)
                or owner == current["owner"]
            ):
                continue
            current.update(valid_to=snapshot_date - timedelta(1), is_current=False)
        versions.append(
            dict(
                zip(
                    ["sk", *COMPARED_COLUMNS],
                    [len(versions), code, owner, snapshot_date, None, True],
                )
            )
        )
    return [[row[column] for column in COMPARED_COLUMNS] for row in versions]


@given(st.integers())
def test_single_pass_merge_matches_row_by_row_reference(frame, seed):
    choice = Random(seed).choice
    codes = [f"site {n}" for n in range(40)]
    owners = ["x", "y", None]
    days = [jan(n) for n in range(1, 9)]
    versions = [
        (
            sk,
            choice(codes),
            choice(owners),
            None,
            choice([*days, None]),
            None,
            choice([True, False, None]),
        )
        for sk in range(100)
    ]
    rows = [
        (code, choice(owners), day)
        for code in codes
        for day in days
        if choice([True, False])
    ]

    existing_df = frame(VERSION_SCHEMA, *versions)
    new_df = build_new_versions(existing_df, frame(SNAPSHOT_SCHEMA, *rows), SITES)
    merged_df = (
        expire_versions(existing_df, new_df, SITES)
        .select(*COMPARED_COLUMNS)
        .union(new_df.select(*COMPARED_COLUMNS))
    )
    assert_same_rows(merged_df, reference_scd2_merge(versions, rows))


def test_reverting_to_earlier_value_creates_new_version(snapshots):
    assert_same_rows(
        build_history(snapshots({1: "x", 5: "x", 10: "y", 20: "x"}), SITES).select(
            *COMPARED_COLUMNS[1:]
        ),
        [
            ("x", jan(1), jan(9), False),
            ("y", jan(10), jan(19), False),
            ("x", jan(20), None, True),
        ],
    )


def test_change_is_detected_despite_content_hash_collision(frame):
    snapshots_df = frame(
        "unit_code string, unit_name string, region string, cost_center string, snapshot_date date",
        ("01", "a||b", "c", "C1", jan(1)),
        ("01", "a", "b||c", "C1", jan(2)),
    )
    first, second = build_history(snapshots_df, UNITS).collect()
    assert first.content_hash == second.content_hash


def test_dimension_supports_composite_key(frame, stored):
    sites = replace(stored, dimension=replace(SITES, keys=("country", "code")))
    rows = [
        ("NO", "A", "x", jan(1)),
        ("SE", "A", "y", jan(1)),
        ("SE", "A", "x", jan(2)),
    ]
    sites.catch_up(frame(f"country string, {SNAPSHOT_SCHEMA}", *rows))
    assert_same_rows(
        sites.table.read().select("country", "owner", "valid_to"),
        [("NO", "x", None), ("SE", "y", jan(1)), ("SE", "x", None)],
    )


def test_no_files_are_written_without_pending_snapshots(stored, snapshots, tmp_path):
    assert stored.catch_up(snapshots({1: "x", 2: "y"})) == [jan(1), jan(2)]
    files = list_data_files(str(tmp_path))
    assert stored.catch_up(snapshots({1: "x", 2: "y"})) == []
    assert stored.restate(snapshots({1: "x", 2: "y"})).isEmpty()
    assert list_data_files(str(tmp_path)) == files


def test_unchanged_snapshot_is_recorded_without_new_version(stored, snapshots):
    stored.catch_up(snapshots({1: "x"}))
    files = list_data_files(stored.table.path)
    stored.catch_up(snapshots({1: "x", 2: "x"}))
    assert list_data_files(stored.table.path) == files
    assert stored.ledger.entries().count() == 2


def test_failure_before_ledger_write_creates_no_duplicates_on_retry(stored, snapshots):
    snapshots_df = snapshots({1: "x", 2: "y", 3: "x"})
    with fail_after(StoredDimension, "extend"), pytest.raises(OSError):
        stored.catch_up(snapshots_df)
    versions = stored.table.read().collect()
    assert len(versions) == 3 and stored.ledger.entries().isEmpty()
    assert len(stored.catch_up(snapshots_df)) == 3
    assert_same_rows(stored.table.read(), versions)


def test_late_snapshot_is_ignored_by_catch_up_and_applied_by_restate(stored, snapshots):
    stored.catch_up(snapshots({1: "x", 20: "z"}))
    original_keys = surrogate_keys_by_start_day(stored)
    snapshots_df = snapshots({1: "x", 10: "y", 20: "z"})

    stored.catch_up(snapshots_df)
    assert surrogate_keys_by_start_day(stored) == original_keys
    unmatched_df = find_unmatched_snapshots(snapshots_df, stored.table.read(), SITES)
    assert_same_rows(unmatched_df, [("A", jan(10), 1, "different_attributes")])

    stored.restate(snapshots_df)
    assert surrogate_keys_by_start_day(stored).items() > original_keys.items()
    assert find_unmatched_snapshots(snapshots_df, stored.table.read(), SITES).isEmpty()
    assert audit_history(stored.table.read(), SITES).isEmpty()


def test_incremental_restate_matches_full_rebuild(stored, frame):
    choice = Random(4).choice
    owners = {}
    for day in (10, 20, 15, 25, 20, 5):
        owners |= {
            (f"site {n}", jan(day)): choice("xxy")
            for n in range(30)
            if choice([True, False])
        }
        snapshots_df = frame(
            SNAPSHOT_SCHEMA,
            *((code, owner, as_of) for (code, as_of), owner in owners.items()),
        )
        stored.restate(snapshots_df)
        assert_same_rows(
            stored.table.read().drop("sk"), build_history(snapshots_df, SITES)
        )

    remaining_df = snapshots_df.filter(snapshots_df.snapshot_date != jan(15))
    stored.restate(remaining_df)
    assert_same_rows(stored.table.read().drop("sk"), build_history(remaining_df, SITES))


def test_restate_preserves_history_older_than_snapshots(stored, snapshots):
    stored.catch_up(snapshots({1: "x", 5: "y"}))
    assert stored.restate(snapshots({})).isEmpty()
    stored.restate(snapshots({10: "y", 20: "z"}))
    assert_same_rows(
        stored.table.read().select("owner", "valid_from", "valid_to"),
        [("x", jan(1), jan(4)), ("y", jan(5), jan(19)), ("z", jan(20), None)],
    )


def test_surrogate_key_removed_by_restate_is_not_reused(stored, snapshots):
    stored.catch_up(snapshots({1: "x"}))
    stored.catch_up(snapshots({1: "x", 2: "typo"}))
    retired_key = surrogate_keys_by_start_day(stored)[2]
    stored.restate(snapshots({1: "x", 2: "x"}))
    stored.catch_up(snapshots({1: "x", 2: "x", 3: "y"}))
    assert surrogate_keys_by_start_day(stored)[3] > retired_key


def test_truncated_dimension_stays_empty_until_rebuilt(stored, snapshots):
    snapshots_df = snapshots({1: "x"})
    stored.catch_up(snapshots_df)
    stored.ledger.record("silver.others", [jan(1)])
    stored.table.replace(stored.table.read().limit(0))

    assert stored.catch_up(snapshots_df) == []
    unmatched_df = find_unmatched_snapshots(snapshots_df, stored.table.read(), SITES)
    assert_same_rows(unmatched_df, [("A", jan(1), 0, "no_version")])

    stored.rebuild(snapshots_df)
    assert stored.table.read().count() == 1
    sources_df = stored.ledger.entries().select("source_table")
    assert_same_rows(sources_df, [("silver.sites",), ("silver.others",)])


def test_repaired_history_passes_audit_and_loses_no_rows(spark, data_dirs):
    corrupt_df = read_input(spark, data_dirs["awkward"], "unit_versions")
    valid_df, quarantined_df = repair_history(corrupt_df, UNITS)
    repaired_df = valid_df.drop("repaired")
    assert audit_history(repaired_df, UNITS).isEmpty()
    assert_same_rows(
        repaired_df.union(quarantined_df).select("sk_unit"),
        corrupt_df.select("sk_unit"),
    )
    assert_same_rows(
        repair_history(repaired_df, UNITS).valid, repaired_df.selectExpr("*", "false")
    )


def test_in_place_repair_is_retryable_and_prevents_key_reuse(
    stored, snapshots, new_table, frame
):
    stored.catch_up(snapshots({1: "x", 10: "y"}))
    valid_versions = stored.table.read().collect()
    redundant_version = (99, "A", "y", None, jan(15), None, True)
    stored.table.append(frame(VERSION_SCHEMA, redundant_version))
    quarantine_table = new_table("set aside")
    with fail_after(Table, "append"), pytest.raises(OSError):
        stored.repair(quarantine_table)

    assert [stored.repair(quarantine_table), stored.repair(quarantine_table)] == [1, 0]
    assert_same_rows(stored.table.read(), valid_versions)
    assert_same_rows(quarantine_table.read(), [redundant_version])
    stored.catch_up(snapshots({20: "z"}))
    assert surrogate_keys_by_start_day(stored)[20] > 99


def test_planned_change_is_confirmed_by_first_snapshot_on_or_after_effective_date(
    snapshots, frame
):
    changes = [(2, "y"), (10, "y"), (11, "y"), (1, "x"), (25, None)]
    planned_df = frame(
        "code string, effective_date date, attribute_name string, new_value string",
        *(("A", jan(day), "owner", owner) for day, owner in changes),
        ("B", None, "owner", "y"),
    )
    snapshots_df = snapshots({1: "x", 10: "y", 20: "x", 30: None})
    outcomes_df = check_planned_changes(snapshots_df, planned_df, SITES)
    assert_same_rows(
        outcomes_df.drop("attribute_name"),
        [
            ("A", "x", jan(1), "not_found", 1),
            ("A", "y", jan(10), "confirmed", 2),
            ("A", "y", jan(11), "not_found", 1),
            ("A", "x", jan(20), "unexpected", 0),
            ("A", None, jan(30), "confirmed", 1),
            ("B", "y", None, "not_found", 1),
        ],
    )
