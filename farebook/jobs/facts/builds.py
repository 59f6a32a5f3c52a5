"""Build and refresh trip facts."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import before
from farebook.jobs.common import read_history, read_trips
from farebook.model import COST_CENTERS, OPEN_PERIOD_START, STAFF, TRIP_KEY, UNITS
from farebook.operators.days import count_rows_per_day
from farebook.operators.dedup import keep_first
from farebook.operators.temporal import Lookup, point_in_time_join, stored_versions_join
from farebook.operators.trips import FACT_UNIT_COLUMNS, with_event_date
from farebook.plans.fact import build_fact, refresh_fact
from farebook.plans.reconciliation import ReconciliationError, doubled_trips, reconcile
from farebook.plans.silver import insert_trips, replace_trips
from farebook.plans.warehouse import Warehouse
from farebook.session import run_concurrently
from farebook.sources.inputs import read_input, create_small_dataframe
from farebook.sources.scratch import materialize

logger = logging.getLogger(__name__)


def gold_fact_trips_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table with each trip's point-in-time cost centre, unit name and region.

    Silver and the dimension are updated first. The job fails unless there is exactly one fact row
    per trip, and logs how many rows have no matching version.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _update_fact_inputs(
        warehouse,
        read_input(spark, data_dir, "daily_trips"),
        read_input(spark, data_dir, "unit_snapshots"),
    )
    trips = warehouse.silver_trips.read()
    build_fact(trips, warehouse.units.gold.read(), warehouse.fact_trips)
    facts = warehouse.fact_trips.read()
    reconcile(trips, facts)
    return facts


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: date = OPEN_PERIOD_START
) -> DataFrame:
    """Build the fact table as of ``cutoff``, then refresh only the dates affected by later rows.

    Returns the dates with inserted or restated rows.
    """
    records = read_input(spark, data_dir, "daily_trips")
    snapshots = read_input(spark, data_dir, "unit_snapshots")
    before_cutoff = before("ingested_at", cutoff)
    warehouse = Warehouse(spark)
    fact_table = warehouse.fact_trips
    _update_fact_inputs(
        warehouse, records.filter(before_cutoff), snapshots.filter(before_cutoff)
    )
    build_fact(warehouse.silver_trips.read(), warehouse.units.gold.read(), fact_table)

    _update_fact_inputs(warehouse, records.filter(~before_cutoff), snapshots)
    refreshed = refresh_fact(
        warehouse.silver_trips.read(), warehouse.units.gold.read(), fact_table
    )
    row_counts = count_rows_per_day(fact_table.read(), "event_date")
    return create_small_dataframe(
        spark,
        [
            (
                day.event_date,
                day.inserted_rows,
                day.restated_rows,
                row_counts[day.event_date],
            )
            for day in refreshed
            if day.inserted_rows or day.restated_rows
        ],
        "event_date date, inserted_rows bigint, restated_rows bigint, fact_rows bigint",
    )


def fact_publish_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the pre-publish uniqueness checks on one valid fact build and then two faulty ones.

    The second attempt uses a silver table deduplicated only within each load, and the third uses
    the stored dimension with its overlaps. A staged fact is published only if neither it nor its
    silver table has duplicate ids. Duplicate ids are appended to ``control.doubled_trips``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = read_input(spark, data_dir, "daily_trips")
    _update_fact_inputs(
        warehouse, bronze, read_input(spark, data_dir, "unit_snapshots")
    )
    per_load_table = warehouse.table("silver.trips_per_load", partition_by="event_date")
    replace_trips(bronze, per_load_table, _deduplicate_per_load)
    trips = warehouse.silver_trips.read()
    versions = warehouse.units.gold.read()
    stored_versions = read_input(spark, data_dir, "unit_versions")
    attempts = [
        (trips, versions),
        (per_load_table.read(), versions),
        (trips, stored_versions),
    ]
    return create_small_dataframe(
        spark,
        [
            _try_publish_fact(warehouse, attempt_no, *inputs)
            for attempt_no, inputs in enumerate(attempts, start=1)
        ],
        "attempt_no int, silver_rows bigint, silver_doubled bigint, fact_rows bigint, "
        "fact_doubled bigint, passed boolean, published_rows bigint",
    )


def fact_multi_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``gold.fact_trips_wide`` with point-in-time unit, rider and cost centre attributes.

    The cost centre join key comes from the unit dimension, never from the rider-entered value.
    """
    trips = read_trips(spark, data_dir).select(
        "trip_uuid", "event_date", "employee_id", "unit_code", "fare_value"
    )
    lookups = [
        Lookup(
            read_history(spark, data_dir, dimension),
            dimension.keys,
            dimension.attributes,
        )
        for dimension in (UNITS, STAFF, COST_CENTERS)
    ]
    fact_table = Warehouse(spark, warehouse_dir).table(
        "gold.fact_trips_wide", partition_by="event_date"
    )
    fact_table.replace(point_in_time_join(trips, "event_date", *lookups))
    return fact_table.read()


def trips_with_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to every stored version valid on its event date; overlaps duplicate the trip.

    The stored intervals are used as is, to show the fact table they would produce. A trip with no
    matching version appears once, with nulls.
    """
    trips = read_trips(spark, data_dir).drop("cost_center")
    lookup = Lookup(
        read_input(spark, data_dir, "unit_versions"), UNITS.keys, FACT_UNIT_COLUMNS
    )
    return stored_versions_join(trips, "event_date", lookup).select(
        "trip_uuid",
        "sk_unit",
        "event_date",
        "unit_code",
        "fare_value",
        "cost_center",
        "unit_name",
        "region",
    )


def _deduplicate_per_load(bronze: DataFrame) -> DataFrame:
    deduped = keep_first(
        bronze.dropna(subset=TRIP_KEY), [*TRIP_KEY, "ingested_at"], ["record_id"]
    )
    return with_event_date(deduped)


def _try_publish_fact(
    warehouse: Warehouse, attempt_no: int, trips: DataFrame, versions: DataFrame
) -> tuple:
    """Try to publish a fact table built from ``trips`` and return the validation metrics."""
    metrics = []

    def check_unique_keys(trips: DataFrame, staged: DataFrame) -> None:
        tasks = (
            partial(materialize, doubled_trips(trips, staged)),
            trips.count,
            staged.count,
        )
        duplicates, trip_rows, fact_rows = run_concurrently(warehouse.spark, *tasks)
        dup_counts = dict(duplicates.groupBy("layer").count().collect())
        metrics.extend(
            [
                trip_rows,
                dup_counts.get("silver", 0),
                fact_rows,
                dup_counts.get("fact", 0),
                not dup_counts,
            ]
        )
        if dup_counts:
            audit_records = duplicates.withColumn("attempt_no", F.lit(attempt_no))
            warehouse.table("control.doubled_trips").append(audit_records)
            raise ReconciliationError(f"doubled ids by layer: {dup_counts}")

    try:
        build_fact(trips, versions, warehouse.fact_trips, check_unique_keys)
    except ReconciliationError as error:
        logger.warning("attempt %d was not published; %s", attempt_no, error)
    return attempt_no, *metrics, warehouse.fact_trips.read().count()


def _update_fact_inputs(
    warehouse: Warehouse, new_records: DataFrame, snapshots: DataFrame
) -> None:
    """Merge trip records into silver and update the unit dimension from all snapshot rows."""

    def update_trips() -> None:
        insert_trips(new_records, warehouse.silver_trips, new_records.count())

    def update_units() -> None:
        warehouse.units.clean(snapshots)
        warehouse.units.update_history()

    run_concurrently(warehouse.spark, update_trips, update_units)
