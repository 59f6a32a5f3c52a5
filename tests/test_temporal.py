"""Tests for point-in-time joins."""

import random
from datetime import date, datetime

import pytest

from farebook.jobs.common import read_trips
from farebook.model import Dimension
from farebook.operators.joins import splittable_join
from farebook.operators.temporal import (
    Lookup,
    as_known_join,
    count_covering_versions,
    point_in_time_join,
    stored_versions_join,
)
from farebook.sources.inputs import read_input
from tests.support import assert_same_rows

VERSION_SCHEMA = "code string, owner string, valid_from date, valid_to date"


def jan(day):
    return date(2024, 1, day)


def test_validity_bounds_are_inclusive_and_unmatched_facts_are_kept(frame):
    versions = frame(
        VERSION_SCHEMA, ("A", "x", jan(5), jan(9)), ("A", "y", jan(12), None)
    )
    expected = [
        ("A", jan(4), None),
        ("A", jan(5), "x"),
        ("A", jan(9), "x"),
        ("A", jan(10), None),
        ("A", date.max, "y"),
        ("A", None, None),
        (None, jan(5), None),
    ]
    facts = frame("code string, day date", *(row[:2] for row in expected))
    joined = point_in_time_join(facts, "day", Lookup(versions, ["code"], ["owner"]))
    assert_same_rows(joined, expected)


def test_lookup_can_join_on_column_from_previous_lookup(frame):
    sites = frame(VERSION_SCHEMA, ("A", "x", jan(1), None))
    owners = frame(
        VERSION_SCHEMA, ("old", "x", jan(1), jan(1)), ("new", "x", jan(2), None)
    )
    joined = point_in_time_join(
        frame("code string, day date", ("A", jan(2))),
        "day",
        Lookup(sites, ["code"], ["owner"]),
        Lookup(owners, ["owner"], ["code"], prefix="owner_"),
    )
    assert_same_rows(joined.select("code", "owner", "owner_code"), [("A", "x", "new")])


def test_covering_version_counts_match_join_fanout(frame):
    spans = [(1, 3), (3, 5), (3, 5), (6, 2), (8, None), (None, 9)]
    versions = frame(
        VERSION_SCHEMA, *(("A", "x", *(n and jan(n) for n in span)) for span in spans)
    )
    facts = frame("code string, day date", *(("A", jan(day)) for day in range(1, 10)))
    joined = point_in_time_join(facts, "day", Lookup(versions, ["code"], ["owner"]))
    assert_same_rows(
        count_covering_versions(facts, versions, ["code"], "day", "versions"),
        joined.groupBy("code", "day").agg({"owner": "count"}),
    )


def test_joining_keys_with_many_versions_by_day_matches_range_join(spark, data_dirs):
    trips = read_trips(spark, data_dirs["awkward"]).select(
        "trip_uuid", "unit_code", "event_date"
    )
    versions = read_input(spark, data_dirs["awkward"], "unit_versions")
    lookup = Lookup(versions, ["unit_code"], ["sk_unit"])
    assert_same_rows(
        stored_versions_join(trips, "event_date", lookup, crowded_from=4),
        point_in_time_join(trips, "event_date", lookup),
    )


def test_as_known_join_uses_only_snapshots_ingested_by_known_time(frame):
    def make_load_time(day):
        return datetime(2024, 2, day)

    snapshots = frame(
        "code string, owner string, snapshot_date date, ingested_at timestamp_ntz, record_id int",
        ("A", "first", jan(1), make_load_time(2), 1),
        ("A", "late", jan(10), make_load_time(4), 2),
        ("A", "corrected", jan(10), make_load_time(6), 3),
        ("A", None, jan(10), make_load_time(7), 4),
        ("A", "future", jan(30), make_load_time(1), 5),
    )
    facts = frame(
        "code string, day date, known timestamp_ntz",
        *(("A", jan(15), make_load_time(day)) for day in range(1, 8)),
    )
    sites = Dimension("silver.sites", ("code",), ("owner",), "sk")
    joined = (
        as_known_join(facts, snapshots, sites, "day", "known")
        .orderBy("known")
        .collect()
    )
    owners = [row.owner for row in joined]
    assert owners == [None, "first", "first", "late", "late", "corrected", "corrected"]


def test_as_known_join_matches_brute_force_for_out_of_order_snapshots(frame):
    rng = random.Random(1)

    def make_row():
        return (
            rng.choice("AB"),
            jan(rng.randint(1, 20)),
            datetime(2024, 1, rng.randint(1, 20)),
        )

    snapshots = [
        (*make_row(), record_id, f"owner {record_id}") for record_id in range(40)
    ]
    facts = [
        *(make_row() for _ in range(300)),
        ("A", None, None),
        (None, jan(9), datetime.max),
    ]

    def find_owner(code, day, known_at):
        key_rows = [row for row in snapshots if day and row[0] == code]
        candidates = (row for row in key_rows if row[1] <= day and row[2] <= known_at)
        return max(candidates, default=[None])[-1]

    base_schema = (
        "code string, snapshot_date date, ingested_at timestamp_ntz, record_id int"
    )
    joined = as_known_join(
        frame("code string, day date, known timestamp_ntz", *facts),
        frame(f"{base_schema}, owner string", *snapshots),
        Dimension("silver.sites", ("code",), ("owner",), "sk"),
        "day",
        "known",
    )
    assert_same_rows(
        joined.drop("snapshot_date"), [(*fact, find_owner(*fact)) for fact in facts]
    )


def test_redelivered_row_has_no_effect_unless_it_reverts_a_correction(frame):
    owners = ["first", "first", "corrected", "corrected", "first"]
    load_times = [datetime(2024, 2, day) for day in range(1, 6)]
    snapshots = frame(
        "code string, owner string, snapshot_date date, ingested_at timestamp_ntz, record_id int",
        *(("A", owner, jan(1), ts, ts.day) for owner, ts in zip(owners, load_times)),
    )
    facts = snapshots.selectExpr("code", "snapshot_date AS day", "ingested_at AS known")
    sites = Dimension("silver.sites", ("code",), ("owner",), "sk")
    joined = as_known_join(facts, snapshots, sites, "day", "known")
    assert_same_rows(joined.select("owner", "known"), zip(owners, load_times))


def test_join_key_type_mismatch_raises(frame):
    with pytest.raises(TypeError, match="code"):
        splittable_join(
            frame("code int", (1,)), frame("code string", ("01",)), ["code"]
        )
