"""Test approximate aggregations against exact results and evaluate models on held-out trips."""

import logging
import math
from bisect import bisect_left, bisect_right
from statistics import mean, median

import numpy as np
import pyarrow.parquet as pq
import pytest

from farebook import jobs
from farebook.model import OPEN_PERIOD_START
from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    moment,
    query,
    write_inputs,
)

ALL_DATA = pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
PRICED_TRIPS = """
    SELECT trip_uuid, event_date, fare_value
    FROM first_trips
    WHERE isfinite(fare_value) AND isfinite(distance_km) AND event_date IS NOT NULL
        AND fare_value > 0 AND distance_km > 0 AND duration_min > 0
"""


def write_modified_later_trips(data_dir, output_dir, **overrides):
    records = pq.read_table(f"{data_dir}/daily_trips.parquet").to_pylist()
    for record in records:
        if (
            record["pickup_datetime"]
            and record["pickup_datetime"].date() >= OPEN_PERIOD_START
        ):
            record.update(overrides)
    return write_inputs(output_dir, {"daily_trips": records})


def write_bronze_trips(output_dir, trips):
    lineage = {
        "ingested_at": moment("2024-03-01"),
        "source_file": "trips-2024_01_01.csv",
    }
    records = [
        {"record_id": i, "trip_uuid": f"t{i}", **lineage, **trip}
        for i, trip in enumerate(trips)
    ]
    return write_inputs(output_dir, {"daily_trips": records})


@ALL_DATA
def test_distinct_counts_are_within_five_percent(spark, data_dirs, data):
    estimates = jobs.approx_distinct_trips_and_riders(spark, data_dirs[data]).collect()
    exact_counts = query(
        data_dirs[data],
        """
        SELECT
            coalesce(month, 'all'), count(*),
            count(DISTINCT trip_uuid), count(DISTINCT employee_id), count(DISTINCT unit_code)
        FROM (SELECT *, strftime(event_date, '%Y-%m') AS month FROM trip_records)
        WHERE month IS NOT NULL
        GROUP BY ROLLUP (month)
        HAVING count(*) > 0
        """,
    )
    for estimated, exact in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


@ALL_DATA
def test_fare_quantiles_are_observed_fares_within_rank_tolerance(
    spark, data_dirs, data
):
    groups = query(
        data_dirs[data],
        """
        SELECT month_start, region, list(fare_value ORDER BY fare_value)
        FROM attributed_trips
        WHERE month_start IS NOT NULL AND isfinite(fare_value)
        GROUP BY ALL
        """,
    )
    fares_by_group = {(month, region): fares for month, region, fares in groups}
    estimates = jobs.approx_fare_quantiles(spark, data_dirs[data]).collect()
    for month, region, trip_count, *quantiles in estimates:
        fares = fares_by_group.pop((month, region))
        tolerance = 0.005 * trip_count + 1
        assert trip_count == len(fares) and quantiles == sorted(quantiles)
        for probability, fare in zip((0.5, 0.9, 0.99), quantiles):
            low = bisect_left(fares, fare) + 1
            high = bisect_right(fares, fare)
            assert (
                low <= high
                and low - tolerance <= probability * trip_count <= high + tolerance
            )
    assert not fares_by_group


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_all_hot_keys_are_detected_with_counts_within_tolerance(spark, data_dirs, data):
    hot_keys = {
        row[:2]: row[2:]
        for row in jobs.approx_hot_keys(spark, data_dirs[data]).collect()
    }
    frequent_keys = query(
        data_dirs[data],
        """
        SELECT name, value, count(*) AS rows, sum(count(*)) OVER (PARTITION BY name) AS total
        FROM (UNPIVOT daily_trips ON trip_uuid, unit_code, employee_id, cost_center)
        GROUP BY name, value
        QUALIFY rows >= 0.005 * total
        """,
    )
    for column, value, count, total in frequent_keys:
        if count >= 0.01 * total or (column, value) in hot_keys:
            assert hot_keys.pop((column, value)) == (
                total,
                pytest.approx(count, abs=0.005 * total),
            )
    assert not hot_keys


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_seen_filter_meets_size_and_error_bounds(spark, data_dirs, data, tmp_path):
    results = jobs.approx_seen_trip_filter(
        spark, data_dirs[data], str(tmp_path)
    ).collect()
    loaded_trips = query(
        data_dirs[data],
        "SELECT trip_uuid, ingested_at < '2024-02-01' FROM daily_trips WHERE trip_uuid IS NOT NULL",
    )
    existing_ids = {trip_id for trip_id, before_cutoff in loaded_trips if before_cutoff}
    incoming_ids = {
        trip_id for trip_id, before_cutoff in loaded_trips if not before_cutoff
    }
    assert_same_rows(
        [(row.trip_uuid, row.seen) for row in results],
        [(t, t in existing_ids) for t in incoming_ids],
    )
    assert all(row.maybe_seen for row in results if row.seen)
    false_positives = sum(row.maybe_seen for row in results if not row.seen)
    assert false_positives <= 0.005 * len(incoming_ids - existing_ids) + 5
    assert (
        sum(file.stat().st_size for file in list_data_files(str(tmp_path)))
        <= 3 * len(existing_ids) + 16384
    )


@ALL_DATA
def test_fare_model_scores_every_valid_holdout_trip(spark, data_dirs, data):
    scored = jobs.expected_fare_model(spark, data_dirs[data]).collect()
    holdout = [
        row
        for row in query(data_dirs[data], PRICED_TRIPS)
        if row[1] >= OPEN_PERIOD_START
    ]
    assert_same_rows([row[:3] for row in scored], holdout)
    for row in scored:
        assert 0 < row.expected_fare < math.inf
        assert row.overpriced == (row.fare_value > 2 * row.expected_fare)


def test_fare_model_beats_median_baseline_without_label_leakage(
    spark, data_dirs, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "farebook")
    scored = jobs.expected_fare_model(spark, data_dirs["small"]).collect()
    priced_trips = query(data_dirs["small"], PRICED_TRIPS)
    baseline = median(
        fare for _, date, fare in priced_trips if date < OPEN_PERIOD_START
    )
    error = median(abs(row.fare_value - row.expected_fare) for row in scored)
    assert error <= 0.5 * median(abs(row.fare_value - baseline) for row in scored)
    assert "median fare error" in caplog.text

    repriced_dir = write_modified_later_trips(
        data_dirs["small"], tmp_path, fare_value=999.0
    )
    rescored = jobs.expected_fare_model(spark, repriced_dir).collect()
    new_predictions = {row.trip_uuid: row.expected_fare for row in rescored}
    assert all(
        new_predictions[row.trip_uuid] == pytest.approx(row.expected_fare)
        for row in scored
    )


def test_fare_model_handles_single_training_trip_and_extreme_inputs(spark, tmp_path):
    base_trip = {"fare_value": 1.0, "distance_km": 1.0, "duration_min": 1}
    data_dir = write_bronze_trips(
        tmp_path,
        [
            {**base_trip, "pickup_datetime": moment("2024-01-01")},
            {
                **base_trip,
                "pickup_datetime": moment("2024-02-01"),
                "distance_km": 1e300,
            },
        ],
    )
    [scored] = jobs.expected_fare_model(spark, data_dir).collect()
    assert scored.expected_fare == pytest.approx(1e300)


def test_models_generalize_to_rare_vehicle_types_and_long_trips(spark, tmp_path):
    def make_trip(month, type_id, km, cancelled=False):
        return {
            "pickup_datetime": moment(f"2024-{month}-10 12:00"),
            "vehicle_type": f"type {type_id}",
            "distance_km": km,
            "duration_min": 2 * km,
            "fare_value": (3 + 2.0 * km) * (5 if type_id == 39 else 1),
            "payment_status": "cancelled" if cancelled else "approved",
        }

    common = [
        make_trip("01", type_id, km, km == 7)
        for type_id in range(39)
        for km in range(1, 21)
    ]
    rare = [make_trip("01", 39, km, cancelled=True) for km in (4, 9, 15)]
    holdout = [make_trip("02", 39, 10), make_trip("02", 0, 10), make_trip("02", 0, 500)]
    data_dir = write_bronze_trips(tmp_path, common + rare + holdout)

    fares = jobs.expected_fare_model(spark, data_dir).collect()
    assert [row.expected_fare / row.fare_value for row in fares] == pytest.approx(
        [1] * 3, rel=0.25
    )
    high_risk, low_risk, _ = sorted(
        jobs.cancellation_risk_model(spark, data_dir).collect()
    )
    assert high_risk.cancel_probability > 2 * low_risk.cancel_probability


@ALL_DATA
def test_risk_model_scores_every_holdout_trip(spark, data_dirs, data):
    scored = jobs.cancellation_risk_model(spark, data_dirs[data]).collect()
    holdout = query(
        data_dirs[data],
        """
        SELECT
            trip_uuid,
            event_date,
            CASE lower(trim(payment_status, ' '))
                WHEN 'cancelled' THEN true WHEN 'approved' THEN false
            END
        FROM first_trips
        WHERE event_date >= '2024-02-01'
        """,
    )
    assert_same_rows([row[:3] for row in scored], holdout)
    assert all(0 <= row.cancel_probability <= 1 for row in scored)


def test_risk_model_meets_auc_threshold_without_label_leakage(
    spark, data_dirs, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "farebook")
    scored = jobs.cancellation_risk_model(spark, data_dirs["sample"]).collect()
    approved = sorted(
        row.cancel_probability for row in scored if row.is_cancelled is False
    )
    auc = mean(
        (bisect_left(approved, row.cancel_probability) + bisect_right(approved, row[3]))
        / 2
        for row in scored
        if row.is_cancelled
    ) / len(approved)
    assert auc >= 0.7
    assert f"{auc:.3f}" in caplog.text

    relabelled_dir = write_modified_later_trips(
        data_dirs["sample"], tmp_path, payment_status="pending"
    )
    new_predictions = {
        row[0]: row[3]
        for row in jobs.cancellation_risk_model(spark, relabelled_dir).collect()
    }
    assert all(
        new_predictions[row[0]] == pytest.approx(row.cancel_probability)
        for row in scored
    )


def test_risk_model_requires_both_classes_in_training_data(spark, tmp_path):
    trips = [
        {"pickup_datetime": moment("2024-01-01"), "payment_status": "approved"},
        {"pickup_datetime": moment("2024-02-01"), "payment_status": "cancelled"},
    ]
    assert jobs.cancellation_risk_model(
        spark, write_bronze_trips(tmp_path, trips)
    ).isEmpty()


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_volume_is_estimated_for_every_day(spark, data_dirs, data):
    estimates = jobs.missing_day_volume_estimate(spark, data_dirs[data]).collect()
    exact_counts = query(
        data_dirs[data],
        """
        SELECT
            day,
            EXISTS (SELECT 1 FROM trip_records WHERE file_date = day),
            (SELECT count(*) FROM first_trips WHERE event_date = day)
        FROM due_days
        """,
    )
    assert_same_rows([row[:3] for row in estimates], exact_counts)
    for row in estimates:
        assert 0 <= row.expected_trips < math.inf
        assert row.shortfall == max(0, row.expected_trips - row.trips)
    if data == "large":
        days_with_file = [row for row in estimates if row.has_file]
        baseline = mean(row.trips for row in days_with_file)
        error = mean(abs(row.trips - row.expected_trips) for row in days_with_file)
        assert error <= 0.25 * mean(abs(row.trips - baseline) for row in days_with_file)


def test_volume_estimate_excludes_target_day_count(spark, tmp_path):
    trips = [
        {
            "pickup_datetime": moment(f"2024-01-0{date}"),
            "source_file": f"t-2024_01_0{date}.csv",
        }
        for date, count in {1: 3, 2: 20, 8: 7}.items()
        for _ in range(count)
    ]
    rows = jobs.missing_day_volume_estimate(
        spark, write_bronze_trips(tmp_path, trips)
    ).collect()
    estimates = {row.event_date: row.expected_trips for row in rows}
    assert [estimates[day(f"2024-01-{date:02}")] for date in (1, 2, 8, 15)] == [
        7,
        5,
        3,
        5,
    ]


@ALL_DATA
def test_unit_segments_have_correct_features_and_compact_clusters(
    spark, data_dirs, data
):
    units = sorted(jobs.unit_usage_segments(spark, data_dirs[data]).collect())
    expected_features = query(
        data_dirs[data],
        """
        SELECT
            unit_code,
            count(*),
            avg((hour(pickup_datetime) NOT BETWEEN 6 AND 21)::INTEGER),
            avg((isodow(event_date) > 5)::INTEGER),
            avg(distance_km)
        FROM first_trips
        WHERE unit_code IS NOT NULL AND event_date IS NOT NULL AND isfinite(distance_km)
        GROUP BY unit_code
        HAVING count(*) >= 10
        """,
    )
    for unit, expected in zip(units, sorted(expected_features), strict=True):
        assert unit[:5] == pytest.approx(expected) and unit.segment in range(4)
    if data == "sample":
        features = np.array([unit[2:5] for unit in units])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        segments = np.array([unit.segment for unit in units])
        assert set(segments) == set(range(4))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (
            features**2
        ).sum()


def test_identical_units_share_one_segment(spark, tmp_path):
    base_trip = {"pickup_datetime": moment("2024-01-01"), "distance_km": 0.1}
    trips = [{**base_trip, "unit_code": code} for code in 10 * ["01", "02"]]
    units = jobs.unit_usage_segments(
        spark, write_bronze_trips(tmp_path, trips)
    ).collect()
    assert [unit.segment for unit in units] == [0, 0]
