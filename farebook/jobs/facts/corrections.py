"""Proposed adjustments for trips that are unattributed or misattributed in the fact tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.functions.dates import month_start
from farebook.functions.money import as_money, money_total, to_money
from farebook.jobs.common import read_history, read_trips, spend_by
from farebook.jobs.facts.audits import orphan_trip_reasons
from farebook.model import UNITS
from farebook.operators.audits import with_code_repairs
from farebook.operators.history import repair_history
from farebook.operators.temporal import (
    Lookup,
    as_known_join,
    sum_covered_points,
    point_in_time_join,
)
from farebook.operators.trips import with_unit_version
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize


def orphan_trip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a unit version for each orphan trip that has an unambiguous match.

    ``code_repaired`` flags an unknown code that matches exactly one unit after normalising zeros
    and spaces. ``backdated`` flags a trip that predates its unit's first extract and is assigned
    the first version. The fact table is not modified, since both assumptions need manual approval.
    """
    versions = materialize(read_history(spark, data_dir))
    orphans = orphan_trip_reasons(spark, data_dir).dropna(
        subset=["unit_code", "event_date"]
    )
    candidates = with_code_repairs(orphans, versions, "unit_code").withColumn(
        "matched_code", F.expr("if(reason = 'unknown_unit', repaired_code, unit_code)")
    )
    is_first = F.col("valid_from") == F.min("valid_from").over(
        Window.partitionBy("unit_code")
    )
    backdated_versions = versions.withColumns(
        {
            "matched_code": F.col("unit_code"),
            "version_start": F.col("valid_from"),
            "valid_from": F.when(is_first, F.expr("DATE '0001-01-01'")).otherwise(
                F.col("valid_from")
            ),
        }
    )
    lookup = Lookup(
        backdated_versions, ["matched_code"], ["version_start", "cost_center"]
    )
    return (
        point_in_time_join(candidates, "event_date", lookup)
        .filter("version_start IS NOT NULL")
        .selectExpr(
            "trip_uuid",
            "event_date",
            "fare_value",
            "unit_code",
            "matched_code",
            "version_start AS valid_from",
            "cost_center",
            "matched_code != unit_code AS code_repaired",
            "event_date < version_start AS backdated",
        )
    )


def live_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost centre transfers that reconcile the live fact with the final attribution.

    The live fact attributes a trip using the snapshots known at ingestion and is never restated.
    Returns the trips and fares reattributed by later snapshots, per month and cost centre pair.
    """
    load_totals = spend_by(
        read_trips(spark, data_dir), ["unit_code", "event_date", "ingested_at"]
    )
    snapshots = read_input(spark, data_dir, "unit_snapshots")
    booked = as_known_join(
        materialize(load_totals), snapshots, UNITS, "event_date", "ingested_at"
    )
    return (
        with_unit_version(
            booked.withColumnRenamed("cost_center", "booked_cost_center"),
            read_history(spark, data_dir),
            ["cost_center"],
        )
        .filter(~F.equal_null("booked_cost_center", "cost_center"))
        .groupBy(
            month_start("event_date").alias("month_start"),
            "booked_cost_center",
            F.col("cost_center").alias("final_cost_center"),
        )
        .agg(F.sum("trips").alias("trips"), money_total("fare").alias("fare_total"))
    )


def unit_history_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cost centre's spend under the stored and the repaired unit dimension.

    Overlaps count a trip multiple times and gaps leave it unattributed. ``adjustment`` is the
    change in spend from repairing them, to be approved before the dimension is modified.
    """
    stored = read_input(spark, data_dir, "unit_versions")
    repaired = repair_history(stored, UNITS).valid.select(
        *stored.columns, F.lit("repaired")
    )
    versions = stored.withColumn("view", F.lit("stored")).union(repaired)
    fare = as_money(F.col("fare_value")).alias("fare")
    trips = read_trips(spark, data_dir).select(
        "unit_code", "event_date", F.lit(1).alias("trips"), fare
    )
    metrics = []
    for view in ("stored", "repaired"):
        in_view = F.col("view") == view
        metrics.append(
            F.sum(F.when(in_view, F.col("trips")).otherwise(0)).alias(f"{view}_trips")
        )
        metrics.append(
            money_total(F.when(in_view, F.col("fare"))).alias(f"{view}_fare")
        )
    return (
        sum_covered_points(
            trips, versions, UNITS.keys, "event_date", ["cost_center", "view"]
        )
        .filter("trips > 0")
        .groupBy("cost_center")
        .agg(*metrics)
        .withColumn("adjustment", to_money(F.expr("repaired_fare - stored_fare")))
    )
