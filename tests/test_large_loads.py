"""Test that large loads match small-load results and avoid shuffling full rows."""

from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebook import jobs
from farebook.model import UNITS
from farebook.operators import audits, grid, joins, merge, sieve
from farebook.operators.trips import first_copies, build_trip_facts
from farebook.plans import acceptance, fact, pipeline, reconciliation, rollback, silver
from farebook.plans.warehouse import Warehouse
from farebook.sources.scratch import materialize
from farebook.sources.table import Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    executed_plan,
)

TRIP_COUNT = 3000


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 0)
    monkeypatch.setattr(sieve, "LARGE_FROM_ROWS", 0)
    monkeypatch.setattr(silver, "IN_PLACE_FROM_ROWS", 2)
    monkeypatch.setattr(grid, "ROWS_PER_TASK", 400)


@pytest.fixture
def coarse_sieve(monkeypatch):
    """Shrink the Bloom filters to force a high false positive rate."""
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 4)


@pytest.fixture(scope="module")
def records(spark):
    """Generate six days of trips, with a third skewed to one unit and 30 duplicate trip IDs."""
    trip_id_expr = f"id % {TRIP_COUNT}"
    return materialize(
        spark.range(0, TRIP_COUNT + 30, numPartitions=2).selectExpr(
            "id AS record_id",
            f"sha2(string({trip_id_expr}), 512) AS trip_uuid",
            "if(id % 97 = 1, NULL, make_timestamp_ntz(2024, 1, int(1 + id % 6), 9, 0, 0))"
            " AS pickup_datetime",
            "make_timestamp_ntz(2024, 1, 7, 0, 0, 0) AS dropoff_datetime",
            "array_join(transform(sequence(1, 8), n -> sha2(id || '/' || n, 512)), '') employee_id",
            f"if(id % 89 = 1, NULL, string(if({trip_id_expr} < 1000, 0, id % 23))) AS unit_code",
            "double(id) AS fare_value",
            "1D AS distance_km",
            "make_timestamp_ntz(2024, 2, int(1 + id div 1500), 0, 0, 0) AS ingested_at",
        )
    )


@pytest.fixture(scope="module")
def versions(spark):
    """Generate two SCD2 versions for each of 20 units, valid from January 2 and January 4."""
    return materialize(
        spark.range(0, 40, numPartitions=1).selectExpr(
            "id AS sk_unit",
            "string(id % 20) AS unit_code",
            *(f"string(id) AS {name}" for name in UNITS.attributes),
            "if(id < 20, DATE '2024-01-02', DATE '2024-01-04') AS valid_from",
            "if(id < 20, DATE '2024-01-03', NULL) AS valid_to",
        )
    )


@contextmanager
def shuffling_under(spark, bytes_per_trip):
    """Assert that the block's shuffle write is nonzero and below ``bytes_per_trip`` per trip.

    For reference, a full record takes over 1100 bytes and a trip ID over 128.
    """

    def get_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def flush_and_get_shuffle_bytes():
        # Executor metrics lag by up to one stage, so run a trivial job to flush them.
        spark.range(1).collect()
        return get_shuffle_bytes()

    bytes_before = flush_and_get_shuffle_bytes()
    yield
    assert (
        0 < (flush_and_get_shuffle_bytes() - bytes_before) / TRIP_COUNT < bytes_per_trip
    )


def assert_job_matches_sql(spark, job_name, data_dir):
    assert_matches_sql(job_name, getattr(jobs, job_name)(spark, data_dir), data_dir)


def test_bloom_filter_splits_rows_without_missing_duplicates(spark, coarse_sieve):
    df = spark.range(550).selectExpr("nullif(id % 500, 0) AS id")
    bloom_filter = sieve.KeySieve.of_repeats(df, ["id"])
    candidates = bloom_filter.caught(df).collect()
    unique_rows = bloom_filter.passed(df).collect()
    assert_same_rows(candidates + unique_rows, df)
    assert (
        len(candidates) > 100
        and unique_rows
        and all(row.id >= 50 for row in unique_rows)
    )


def test_unique_trips_are_written_without_shuffle(spark, new_table, records):
    table = new_table(partition_by="event_date")
    with shuffling_under(spark, 100):
        silver.replace_trips(records, table, first_copies)
    assert_same_rows(table.read(), first_copies(records))


def test_duplicate_detection_avoids_shuffling_all_ids(spark, records):
    with shuffling_under(spark, 60):
        dupes = reconciliation.doubled_trips(
            records, records.filter("record_id > 0")
        ).collect()
    assert_same_rows(
        [row[::2] for row in dupes], [("silver", 2)] * 30 + [("fact", 2)] * 29
    )


def test_join_by_period_preserves_overlaps_and_spreads_hot_key(
    monkeypatch, records, versions
):
    monkeypatch.setattr(grid, "DAYS_PER_TASK", 4)
    trips = materialize(first_copies(records))
    columns = versions.columns[:-2]
    edge_cases = (
        ("valid_from", "NULL"),
        ("NULL", "valid_to"),
        ("valid_from + 2", "valid_from"),
    )
    for start, end in edge_cases:
        versions = versions.union(
            versions.filter("sk_unit < 3").selectExpr(*columns, start, end)
        )
    facts = build_trip_facts(trips, versions, by_period=True)
    assert_same_rows(facts, build_trip_facts(trips, versions))
    fact_rows = facts.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({row.task for row in fact_rows if row.unit_code == "0"}) >= 8


def test_compression_uses_session_codec_or_defaults_to_zstd(
    spark, configure, new_table
):
    def write_and_get_codecs(table):
        table.append(spark.range(0, 10, numPartitions=1))
        files = list_data_files(table.path)
        return {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        }

    assert write_and_get_codecs(new_table("usual")) == {"ZSTD"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codecs(new_table("chosen")) == {"SNAPPY"}


def test_publish_gate_counts_are_exact_despite_false_positives(
    spark, data_dirs, coarse_sieve
):
    assert_job_matches_sql(spark, "fact_publish_gate", data_dirs["awkward"])


def test_replay_shuffles_only_ids(spark, tmp_path, records):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        warehouse.bronze_trips.append(records)
        with shuffling_under(spark, 400):
            pipeline.merge_trips(warehouse)
    assert_same_rows(warehouse.silver_trips.read(), first_copies(records))


def test_row_diff_shuffles_only_differing_rows(spark, records):
    changed_df = records.replace(7.0, None, "fare_value").union(
        records.filter("record_id < 2")
    )
    with shuffling_under(spark, 60):
        diff_counts = audits.count_row_differences(records, changed_df).first()
    assert tuple(diff_counts) == (TRIP_COUNT + 30, TRIP_COUNT + 32, 1, 3)


@pytest.fixture
def built(spark, tmp_path, records, versions):
    """Return a warehouse with its bronze, silver and fact tables populated from ``records``."""
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.bronze_trips.append(records)
    warehouse.units.gold.append(versions)
    warehouse.silver_trips.append(first_copies(records))
    warehouse.fact_trips.append(
        build_trip_facts(warehouse.silver_trips.read(), versions)
    )
    return warehouse


def test_rollback_shuffles_retained_trips_only_for_join(
    spark, built, records, versions
):
    with shuffling_under(spark, 1700):
        rollback.roll_back_trips(built, F.col("record_id") < 40)
    trips = first_copies(records.filter("record_id >= 40"))
    assert_same_rows(built.silver_trips.read(), trips)
    assert_same_rows(built.fact_trips.read(), build_trip_facts(trips, versions))


def test_refresh_with_quality_gate_joins_trips_once(
    spark, new_table, records, versions
):
    trips = new_table("trips", "event_date")
    facts = new_table("facts", "event_date")
    narrow_df = first_copies(records).withColumn("employee_id", F.lit("W1"))
    trips.append(narrow_df.filter("record_id < 1500"))
    fact.build_fact(trips.read(), versions, facts)
    trips.append(narrow_df.filter("record_id >= 1500"))
    files_before = list_data_files(facts.path)
    with pytest.raises(reconciliation.ReconciliationError):
        duplicated = versions.union(versions)
        fact.refresh_fact(
            trips.read(), duplicated, facts, gate=reconciliation.require_unique_trips
        )
    assert list_data_files(facts.path) == files_before

    with shuffling_under(spark, 125):
        fact.refresh_fact(
            trips.read(), versions, facts, gate=reconciliation.require_unique_trips
        )
    assert files_before < list_data_files(facts.path)
    assert_same_rows(facts.read(), build_trip_facts(narrow_df, versions))


def test_catalog_and_path_reads_match_after_combined_overwrite_and_append(
    spark, tmp_path
):
    table = Warehouse(spark, str(tmp_path)).table("gold.numbers", partition_by="day")
    df = spark.range(12).selectExpr("id", "int(nullif(id % 3, 0)) AS day")
    table.append(df.filter("id < 6"))
    assert spark.table(table.catalog_name).count() == 6
    table.replace_partitions(df.filter("id >= 6"), [1], extended=[None, 2])
    for actual_df in (spark.table(table.catalog_name), spark.read.parquet(table.path)):
        assert_same_rows(actual_df, df.filter("id NOT IN (1, 4)"))


def test_two_large_loads_are_published_without_superseded_rows(
    spark, data_dirs, coarse_sieve
):
    assert_job_matches_sql(spark, "warehouse_catalog_publish", data_dirs["awkward"])


def test_validation_shuffles_ids_only_to_join_trips_to_facts(spark, built):
    built.silver_trips.append(
        materialize(built.silver_trips.read().filter("record_id < 3"))
    )
    with shuffling_under(spark, 400):
        failures = dict(
            acceptance.validate(built).select("check_name", "failures").collect()
        )
    assert [failures[name] for name in ("silver_unique", "fact_unique")] == [3, 0]


def test_large_incremental_merge_does_not_shuffle_new_trips(spark, new_table, records):
    table = new_table(partition_by="event_date")
    table.append(first_copies(records.filter("record_id < 20")))
    with shuffling_under(spark, 300):
        silver.insert_trips(records.filter("record_id >= 10"), table, TRIP_COUNT + 20)
    assert_same_rows(table.read(), first_copies(records))


def test_fact_build_without_broadcast_shuffles_each_side_once(
    new_table, records, versions
):
    trips = materialize(first_copies(records))
    facts = new_table(partition_by="event_date")
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        fact.build_fact(trips, versions, facts)
    assert executed_plan(write_spy.call_args.args[1]).count("Exchange ") == 2
    assert_same_rows(facts.read(), build_trip_facts(trips, versions))


def test_upsert_does_not_shuffle_unchanged_rows(spark, new_table, records):
    table = new_table(partition_by="event_date")
    table.append(first_copies(records))
    corrections = materialize(
        first_copies(records.filter(f"record_id >= {TRIP_COUNT}"))
    )
    with shuffling_under(spark, 300):
        merge.upsert(corrections, table, ["trip_uuid"], ["fare_value"])
    assert_same_rows(table.read(), first_copies(records.filter("record_id >= 30")))


@pytest.fixture
def small_broadcasts(monkeypatch, configure):
    """Set the broadcast size limit to fit about half of ``versions``."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 3000)


def test_trips_with_hot_keys_are_not_shuffled(
    spark, new_table, records, versions, small_broadcasts
):
    trips = materialize(first_copies(records))
    facts = new_table(partition_by="event_date")
    overlapping_versions = versions.union(versions.filter("sk_unit < 3"))
    assert not joins.fits_broadcast(overlapping_versions)
    with shuffling_under(spark, 600):
        fact.build_fact(trips, overlapping_versions, facts)
    assert_same_rows(facts.read(), build_trip_facts(trips, overlapping_versions))


def test_false_positives_never_exceed_broadcast_limit(
    spark, monkeypatch, small_broadcasts
):
    df, lookup_df = spark.range(50), spark.range(5000)
    assert_same_rows(
        joins.build_hot_key_filter(df, lookup_df, ["id"]).caught(lookup_df), df
    )
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    assert joins.build_hot_key_filter(df, lookup_df, ["id"]) is None


def test_insert_shuffles_only_candidate_duplicate_ids(
    spark, monkeypatch, new_table, records
):
    monkeypatch.setattr(joins, "BROADCAST_KEY_LIMIT", 0)
    table = new_table(partition_by="event_date")
    table.append(first_copies(records.filter("record_id < 1500")))
    batch_df = records.filter("record_id >= 1490").union(
        records.filter("record_id = 2000")
    )
    with shuffling_under(spark, 70):
        silver.insert_trips(batch_df, table, TRIP_COUNT)
    assert_same_rows(table.read(), first_copies(records))


def test_bloom_filter_has_few_false_positives_with_multiple_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 256)
    matched_df = sieve.KeySieve.of_keys(spark.range(1000), ["id"]).caught(
        spark.range(51_000)
    )
    assert matched_df.filter("id < 1000").count() == 1000
    assert matched_df.filter("id >= 1000").count() < 500
