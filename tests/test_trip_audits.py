"""Tests for the trip ID and date audits, using small synthetic sets of invalid trips."""

from farebook import jobs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    moment,
    write_inputs,
)

REQUEST_DATE = day("2024-01-10")


def build_bronze_folder(folder, *trips):
    """Write an input directory containing the trips, with record IDs in the given order."""
    defaults = {
        "request_date": REQUEST_DATE,
        "pickup_datetime": moment("2024-01-10 09:00"),
        "fare_value": 10.0,
        "ingested_at": moment("2024-01-20"),
        "source_file": "trips-2024_01_10.csv",
    }
    records = [
        defaults | {"record_id": record_id} | trip
        for record_id, trip in enumerate(trips)
    ]
    return write_inputs(folder, {"daily_trips": records})


def test_case_and_whitespace_variants_map_to_first_seen_id(spark, tmp_path):
    ids = ["ab", "ab", "AB", "AB", "other", "", " ", None, None]
    trips = [
        *({"trip_uuid": trip_id} for trip_id in ids),
        {"trip_uuid": " Ab", "fare_value": None},
    ]
    data_dir = build_bronze_folder(tmp_path, *trips)
    result = jobs.lookalike_trip_ids(spark, data_dir)
    expected = [
        ("AB", "ab", REQUEST_DATE, 10.0, True),
        (" Ab", "ab", REQUEST_DATE, None, False),
    ]
    assert_same_rows(result, expected)
    assert_matches_sql("lookalike_trip_ids", result, data_dir)


def test_date_is_proposed_only_when_request_and_file_dates_match(spark, tmp_path):
    data_dir = build_bronze_folder(
        tmp_path,
        {"trip_uuid": "sound"},
        {"trip_uuid": "overnight", "pickup_datetime": moment("2024-01-11 00:05")},
        {"trip_uuid": "unrequested", "request_date": None},
        {"trip_uuid": "slow clock", "pickup_datetime": moment("2023-01-10 09:00")},
        {"trip_uuid": "booked ahead", "request_date": day("2024-01-02")},
        {"trip_uuid": "no clock", "pickup_datetime": None},
        {
            "trip_uuid": "no evidence",
            "pickup_datetime": None,
            "source_file": "trips.csv",
        },
    )
    result = jobs.suspect_trip_dates(spark, data_dir)
    assert_same_rows(
        result.select("trip_uuid", "problem", "proposed_date"),
        [
            ("slow clock", "before_request", REQUEST_DATE),
            ("booked ahead", "long_after_request", None),
            ("no clock", "no_pickup", REQUEST_DATE),
            ("no evidence", "no_pickup", None),
        ],
    )
    assert_matches_sql("suspect_trip_dates", result, data_dir)
