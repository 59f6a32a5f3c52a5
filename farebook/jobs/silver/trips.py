"""Build silver trips using three deduplication strategies, and quarantine invalid records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import before
from farebook.model import OPEN_PERIOD_START, TRIP_ATTRIBUTES, TRIP_KEY
from farebook.operators.dedup import deduplicate_by_id
from farebook.operators.merge import upsert
from farebook.operators.trips import (
    first_copies,
    deduplicate_trips_keep_latest,
    trip_violations,
)
from farebook.operators.validation import split_by_rules
from farebook.plans.silver import replace_trips
from farebook.plans.warehouse import Warehouse
from farebook.session import run_concurrently
from farebook.sources.inputs import read_input
from farebook.sources.scratch import scratch_path
from farebook.streaming.backfill import replay_periods, compute_even_cutoffs
from farebook.streaming.trip_sinks import SilverTripSink


def silver_trips_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream bronze into insert-only silver, keeping each trip's first record, dated by pickup.

    Later duplicates never update a stored trip, so reported figures remain stable. Records without
    an id are written to ``silver.keyless_trips``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sink = SilverTripSink(warehouse.silver_trips, warehouse.keyless_trips)
    bronze = read_input(spark, data_dir, "daily_trips")
    checkpoint = scratch_path(spark, "progress")
    for feed in replay_periods(bronze, compute_even_cutoffs(bronze)):
        sink.catch_up(feed, checkpoint)
    return warehouse.silver_trips.read()


def trips_latest_copy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute ``silver.latest_trips`` from all of bronze, keeping each trip's latest record.

    This table is for consumers who prefer corrections over the original records. All columns of a
    row come from the same source record.
    """
    table = Warehouse(spark, warehouse_dir).table(
        "silver.latest_trips", partition_by="event_date"
    )
    table.replace(
        deduplicate_trips_keep_latest(read_input(spark, data_dir, "daily_trips"))
    )
    return table.read().select(
        "trip_uuid",
        "record_id",
        "pickup_datetime",
        "event_date",
        "unit_code",
        "fare_value",
        "payment_status",
        "ingested_at",
        "source_file",
    )


def trip_corrections_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = OPEN_PERIOD_START
) -> DataFrame:
    """Upsert records loaded on or after ``cutoff`` into silver, so corrections overwrite trips.

    Returns the merged table. ``merge_action`` is 'inserted', 'updated' or 'kept', and
    ``previous_event_date`` is the trip's event date before the merge.
    """
    bronze = read_input(spark, data_dir, "daily_trips")
    before_cutoff = before("ingested_at", cutoff)
    silver = Warehouse(spark).silver_trips
    replace_trips(bronze.filter(before_cutoff), silver, first_copies)
    changes = upsert(
        deduplicate_trips_keep_latest(bronze.filter(~before_cutoff)),
        silver,
        TRIP_KEY,
        TRIP_ATTRIBUTES,
    )
    return (
        silver.read()
        .join(changes, "trip_uuid", "left")
        .selectExpr(
            "trip_uuid",
            "coalesce(merge_action, 'kept') AS merge_action",
            "record_id",
            "event_date",
            "if(merge_action IS NULL, event_date, previous_day) AS previous_event_date",
            "unit_code",
            "fare_value",
            "payment_status",
        )
    )


def trip_rule_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split bronze records into passed and quarantine tables, and return every rule violation.

    A record fails if it lacks a usable id, unit code, date or fare. Exact duplicates count once,
    while other records for the same trip are validated independently.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    valid, rejected = split_by_rules(
        read_input(spark, data_dir, "daily_trips"), trip_violations()
    )
    quarantine = warehouse.table("silver.quarantined_trips")
    run_concurrently(
        spark,
        lambda: quarantine.replace(deduplicate_by_id(rejected, "record_id")),
        lambda: warehouse.table("silver.passed_trips").replace(
            deduplicate_by_id(valid, "record_id")
        ),
    )
    return quarantine.read().select(
        "record_id",
        F.explode("broken_rules").alias("rule_name"),
        "trip_uuid",
        "source_file",
    )
