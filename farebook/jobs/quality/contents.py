"""Data quality checks for key uniqueness, unknown codes, implausible dates and missing values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import file_date, month_start
from farebook.functions.money import as_money, to_money
from farebook.functions.rows import concat_matching_labels
from farebook.functions.text import trim_lower, is_blank
from farebook.jobs.common import read_trips, union_all
from farebook.model import RECORD_ORDER, TRIP_ATTRIBUTES, TRIP_FIELDS, TRIP_KEY, UNITS
from farebook.operators.audits import (
    check_key_uniqueness,
    repeated_rows,
    with_code_repairs,
)
from farebook.operators.clusters import cluster_by_proximity
from farebook.operators.dedup import keep_first
from farebook.operators.joins import splittable_join
from farebook.operators.profiling import profile_columns
from farebook.operators.trips import first_copies
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize

BUSINESS_KEYS = {
    "daily_trips": TRIP_KEY,
    "unit_snapshots": UNITS.grain,
    "unit_versions": (*UNITS.keys, "valid_from"),
    "processed_snapshots": ("source_table", "snapshot_date"),
}


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored table's row count with its exact count of distinct business keys.

    Parquet has no key constraints, so this verifies each table's grain. Rows with a null in the
    key are counted separately from duplicates.
    """
    return union_all(
        check_key_uniqueness(read_input(spark, data_dir, name), keys).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, keys in BUSINESS_KEYS.items()
    )


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated trip ids; ``variants`` greater than 1 means the records conflict.

    Identical records are harmless once deduplicated. When records conflict, the reported figures
    depend on which one is kept.
    """
    duplicates = repeated_rows(read_input(spark, data_dir, "daily_trips"), TRIP_KEY)
    return duplicates.groupBy(*TRIP_KEY).agg(
        F.count("*").alias("copies"),
        F.count_distinct("source_file").alias("file_count"),
        F.count_distinct(F.struct(*TRIP_ATTRIBUTES)).alias("variants"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def lookalike_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose id differs from an earlier trip's only by case or surrounding spaces.

    Deduplication matches ids exactly, so these fares are double-counted. If ``same_details`` is
    true, the attributes match those of ``original_uuid`` and it is almost certainly the same ride.
    """
    bronze = read_input(spark, data_dir, "daily_trips").filter(~is_blank("trip_uuid"))
    records = bronze.withColumn("plain_id", trim_lower("trip_uuid"))
    # Shuffle only the ids to find the few that have multiple variants.
    variant_flags = records.groupBy("plain_id").agg(
        (F.min("trip_uuid") != F.max("trip_uuid")).alias("several")
    )
    colliding_ids = materialize(variant_flags.filter("several"))
    trips = materialize(
        first_copies(splittable_join(records, colliding_ids, ["plain_id"], "left_semi"))
    ).withColumn("details", F.struct(*TRIP_ATTRIBUTES))
    originals = keep_first(trips, ["plain_id"], RECORD_ORDER).selectExpr(
        "plain_id", "trip_uuid AS original_uuid", "details AS original"
    )
    same_details = F.equal_null("details", "original").alias("same_details")
    return (
        splittable_join(trips, originals, ["plain_id"], "inner")
        .filter("trip_uuid != original_uuid")
        .select("trip_uuid", "original_uuid", "event_date", "fare_value", same_details)
    )


def suspect_trip_dates(
    spark: SparkSession, data_dir: str, max_wait_days: int = 1
) -> DataFrame:
    """Return trips whose pickup date is missing, before the request date or long after it.

    The event date comes only from the pickup, so a missing or wrong timestamp moves the fare out of
    its month and often leaves the trip without a unit version. ``proposed_date`` is the request
    date, provided the source file is dated 0 to ``max_wait_days`` days after it.
    """

    def is_within_max_wait(date_column: str) -> Column:
        return F.datediff(date_column, "request_date").between(0, max_wait_days)

    problem = (
        F.when(F.isnull("event_date"), "no_pickup")
        .when(F.col("event_date") < F.col("request_date"), "before_request")
        .otherwise("long_after_request")
    )
    return (
        read_trips(spark, data_dir)
        .filter(F.isnull("event_date") | ~is_within_max_wait("event_date"))
        .withColumn("file_date", file_date("source_file"))
        .select(
            "trip_uuid",
            "event_date",
            "request_date",
            "file_date",
            problem.alias("problem"),
            F.when(is_within_max_wait("file_date"), F.col("request_date")).alias(
                "proposed_date"
            ),
        )
    )


def reissued_trip_clusters(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 120
) -> DataFrame:
    """Cluster each rider's trips by pickup or dropoff time to find likely duplicates.

    A ride reissued under a new id passes deduplication and is paid twice. Clustering is transitive,
    so a chain of near matches of any length forms one cluster.
    """
    time_columns = ["pickup_datetime", "dropoff_datetime"]
    trips = read_trips(spark, data_dir)
    return cluster_by_proximity(
        trips, "trip_uuid", "employee_id", time_columns, max_gap_seconds
    )


def ignored_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose latest record differs from the first, which is the one silver keeps.

    The changed columns and fare difference show which corrections are lost because silver is
    insert-only.
    """
    duplicates = repeated_rows(read_input(spark, data_dir, "daily_trips"), TRIP_KEY)
    record = F.struct(*RECORD_ORDER, *TRIP_ATTRIBUTES)
    changed = {
        name: F.expr(f"NOT kept.{name} <=> latest.{name}") for name in TRIP_ATTRIBUTES
    }
    fare_change = as_money(F.col("latest.fare_value")) - as_money(
        F.col("kept.fare_value")
    )
    return (
        duplicates.groupBy(*TRIP_KEY)
        .agg(F.min(record).alias("kept"), F.max(record).alias("latest"))
        .select(
            *TRIP_KEY,
            F.col("kept.record_id").alias("kept_record_id"),
            F.col("latest.record_id").alias("latest_record_id"),
            concat_matching_labels(changed).alias("changed_columns"),
            to_money(fare_change).alias("fare_change"),
        )
        .filter(F.col("changed_columns") != "")
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column by load month: nulls, blanks, distinct values and maximum length.

    The feed has no fixed schema, so a month-over-month jump is often the only sign that the source
    has changed.
    """
    bronze = read_input(spark, data_dir, "daily_trips")
    by_month = bronze.withColumn("month_start", month_start(F.to_date("ingested_at")))
    return profile_columns(by_month, list(TRIP_FIELDS), by=["month_start"])


def stripped_unit_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip unit codes that match no unit, with a suggested repair where it is unambiguous.

    A code can be repaired if it only lost its leading zeros or gained spaces.
    """
    known_codes = (
        read_input(spark, data_dir, "unit_snapshots")
        .select("unit_code")
        .dropna()
        .distinct()
    )
    unmatched_codes = (
        read_trips(spark, data_dir)
        .filter("unit_code IS NOT NULL")
        .groupBy("unit_code")
        .agg(F.count("*").alias("trips"))
        .join(known_codes, "unit_code", "left_anti")
    )
    return with_code_repairs(unmatched_codes, known_codes, "unit_code")
