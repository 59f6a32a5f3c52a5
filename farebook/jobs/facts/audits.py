"""Fact table audits for completeness, join fan-out and point-in-time correctness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.money import money_total
from farebook.jobs.common import (
    daily_spend,
    read_history,
    read_trips,
    read_valid_snapshots,
    spend_by,
)
from farebook.model import UNITS
from farebook.operators.history import version_key
from farebook.operators.joins import splittable_join
from farebook.operators.temporal import count_covering_versions
from farebook.operators.trips import FACT_UNIT_COLUMNS, first_copies, with_unit_version
from farebook.plans.reconciliation import reconcile_layer_totals
from farebook.plans.warehouse import Warehouse
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize


def attribution_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and the first and last event date for each unit version.

    Multiple non-overlapping date ranges for a unit confirm that its trips were joined to the
    attributes valid on the event date rather than the current ones.
    """
    version_cols = ["valid_from", *UNITS.attributes]
    return (
        daily_spend(
            read_trips(spark, data_dir), read_history(spark, data_dir), version_cols
        )
        .filter("valid_from IS NOT NULL")
        .groupBy("unit_code", *version_cols)
        .agg(
            F.sum("trips").alias("trips"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
        )
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and fare totals across bronze, silver and the fact table in one row.

    Uses the stored tables of a warehouse. For a plain data directory, they are computed first.
    """
    bronze = read_input(spark, data_dir, "daily_trips")
    warehouse = Warehouse(spark, data_dir)
    if warehouse.is_refined():
        return reconcile_layer_totals(
            bronze, warehouse.silver_trips.read(), warehouse.fact_trips.read()
        )
    silver = materialize(
        first_copies(bronze).select("unit_code", "event_date", "fare_value")
    )
    versions = read_history(spark, data_dir).withColumn(
        "sk_unit", F.xxhash64(version_key(UNITS))
    )
    return reconcile_layer_totals(
        bronze, silver, with_unit_version(silver, versions, FACT_UNIT_COLUMNS)
    )


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact rows and fares per unit that overlapping stored versions would duplicate.

    Measures the fan-out without generating the duplicate rows, to help prioritise repairs.
    """
    daily_totals = spend_by(read_trips(spark, data_dir), ["unit_code", "event_date"])
    stored_versions = read_input(spark, data_dir, "unit_versions")
    extra_matches = F.col("versions") - 1
    return (
        count_covering_versions(
            daily_totals, stored_versions, UNITS.keys, "event_date", "versions"
        )
        .filter(extra_matches > 0)
        .groupBy("unit_code")
        .agg(
            F.sum("trips").alias("affected_trips"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
            F.sum(F.col("trips") * extra_matches).alias("surplus_rows"),
            money_total(F.col("fare") * extra_matches).alias("surplus_fare"),
        )
    )


def orphan_trip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with no matching unit version, each with the first applicable reason.

    Their spend is not attributed to any cost centre. The reason indicates whether the issue is in
    the trip feed or in the unit extracts.
    """
    snapshots = read_valid_snapshots(spark, data_dir)
    start_dates = snapshots.groupBy("unit_code").agg(
        F.min("snapshot_date").alias("first_valid_from")
    )
    reason = (
        F.when(F.isnull("unit_code"), "no_unit_code")
        .when(F.isnull("event_date"), "no_event_date")
        .when(F.isnull("first_valid_from"), "unknown_unit")
        .when(F.col("event_date") < F.col("first_valid_from"), "before_first_version")
    )
    return (
        splittable_join(read_trips(spark, data_dir), start_dates, UNITS.keys)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(
            "trip_uuid",
            "event_date",
            "unit_code",
            "fare_value",
            "reason",
            "first_valid_from",
        )
    )
