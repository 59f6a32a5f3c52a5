"""Checks that each day's trips arrived in full, in the right file and on time."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.functions.dates import file_date
from farebook.jobs.common import read_trips
from farebook.model import (
    FIRST_FILE_DAY,
    LAST_FILE_DAY,
    RECORD_ORDER,
    TRIP_ATTRIBUTES,
    TRIP_KEY,
)
from farebook.operators.audits import find_file_date_mismatches, repeated_rows
from farebook.operators.dedup import keep_first
from farebook.operators.joins import splittable_join
from farebook.operators.trips import first_copies, with_event_date
from farebook.plans.acceptance import (
    check_anomalies,
    find_days_without_file,
    read_anomalies,
)
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize

logger = logging.getLogger(__name__)


def missing_file_days(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_FILE_DAY,
    last: date = LAST_FILE_DAY,
) -> DataFrame:
    """Return days with no trip file, and how many of each day's rows arrived in other files.

    Those rows would hide the gap from a check based on event dates.
    """
    bronze = read_input(spark, data_dir, "daily_trips")
    rows_per_day = bronze.groupBy(F.to_date("pickup_datetime").alias("day")).count()
    return (
        find_days_without_file(bronze, first, last)
        .join(rows_per_day, "day", "left")
        .selectExpr("day AS missing_date", "coalesce(count, 0) AS rows_filed_elsewhere")
    )


def arrival_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose file date and event date differ, flagging midnight cutoff cases.

    These records explain why totals by file and by day disagree. Exact duplicates count once.
    """
    bronze = read_input(spark, data_dir, "daily_trips")
    return (
        find_file_date_mismatches(bronze, "source_file", "pickup_datetime")
        .select(
            "record_id",
            "trip_uuid",
            "file_date",
            "event_date",
            "lag_days",
            "drift_kind",
        )
        .distinct()
    )


def trip_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, kept and dropped row counts for each loaded file.

    Every bronze row is accounted for as a kept trip, a dropped duplicate or a row without an id.
    """
    bronze = read_input(spark, data_dir, "daily_trips")
    file_stats = (
        with_event_date(bronze)
        .groupBy("source_file")
        .agg(
            F.min("ingested_at").alias("first_ingested_at"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("trip_uuid")).alias("keyless_rows"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
        )
    )
    trip_counts = (
        first_copies(bronze)
        .groupBy("source_file")
        .agg(F.count("*").alias("kept_trips"))
    )
    return (
        file_stats.join(trip_counts, "source_file", "left")
        .fillna({"kept_trips": 0})
        .select(
            "source_file",
            file_date("source_file").alias("file_date"),
            "first_ingested_at",
            "row_count",
            "keyless_rows",
            "kept_trips",
            F.expr("row_count - keyless_rows - kept_trips").alias("dropped_copies"),
            "first_event_date",
            "last_event_date",
        )
    )


def resent_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's duplicate trips, grouped by the file that first delivered them.

    ``share_of_original`` is the fraction of the original file's trips that were resent, so a value
    near 1 indicates a fully resent file, regardless of its name. ``corrected_trips`` counts trips
    resent with different attributes, which insert-only silver ignores.
    """
    bronze = read_input(spark, data_dir, "daily_trips")
    details = F.struct(*TRIP_ATTRIBUTES)
    # A file's records for a trip all match the original only if their min and max both do.
    per_file = materialize(
        repeated_rows(bronze, TRIP_KEY)
        .groupBy(*TRIP_KEY, "source_file")
        .agg(
            F.min(F.struct(*RECORD_ORDER, details.alias("details"))).alias("first"),
            F.min(details).alias("lowest"),
            F.max(details).alias("highest"),
        )
    )
    originals = keep_first(per_file, TRIP_KEY, ["first"]).selectExpr(
        *TRIP_KEY, "source_file AS original_file", "first.details AS original"
    )
    is_corrected = F.expr("lowest != original OR highest != original")
    overlaps = (
        splittable_join(per_file, originals, TRIP_KEY, "inner")
        .filter("source_file != original_file")
        .groupBy("source_file", "original_file")
        .agg(
            F.count("*").alias("repeated_trips"),
            F.count_if(is_corrected).alias("corrected_trips"),
        )
    )
    trip_counts = (
        first_copies(bronze)
        .groupBy(F.col("source_file").alias("original_file"))
        .count()
    )
    return (
        splittable_join(overlaps, trip_counts, ["original_file"])
        .withColumn("share_of_original", F.col("repeated_trips") / F.col("count"))
        .drop("count")
    )


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingestion lag per event date, to help decide when a period is safe to close.

    A trip's lag is the number of days from its pickup to the ingestion of its first record.
    """
    lag = F.datediff(F.to_date("ingested_at"), "event_date").alias("lag")
    dated_trips = read_trips(spark, data_dir).filter("event_date IS NOT NULL")
    window = Window.partitionBy("event_date")
    running_total = F.sum("count").over(window.orderBy("lag"))
    total = F.sum("count").over(window)

    def count_arrived_within(days: int) -> Column:
        return F.sum(F.when(F.col("lag") <= days, F.col("count")).otherwise(0))

    return (
        dated_trips.groupBy("event_date", lag)
        .count()
        .withColumn("nearly_complete", running_total * 100 >= total * 99)
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("trips"),
            count_arrived_within(1).alias("within_1_day"),
            count_arrived_within(2).alias("within_2_days"),
            count_arrived_within(7).alias("within_7_days"),
            F.min(F.when(F.col("nearly_complete"), F.col("lag"))).alias(
                "days_to_99_percent"
            ),
            F.max("lag").alias("max_lag_days"),
        )
    )


def anomaly_expectation_check(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_FILE_DAY,
    last: date = LAST_FILE_DAY,
    anomalies: str | None = None,
) -> DataFrame:
    """Compare missing files, duplicates and midnight cutoffs in bronze with reported anomalies.

    Reports are read from the ``anomalies`` path, or from ``data_dir`` by default. The check is
    logged as 'passed' only if the detected and reported anomalies match exactly.
    """
    reported = read_anomalies(
        spark, anomalies or f"{data_dir}/reported_anomalies.parquet"
    )
    outcomes = check_anomalies(
        read_input(spark, data_dir, "daily_trips"), reported, first, last
    )
    if mismatch_count := outcomes.filter("outcome != 'confirmed'").count():
        logger.warning(
            "anomaly check failed: %d findings or reports are unconfirmed",
            mismatch_count,
        )
    else:
        logger.info("anomaly check passed")
    return outcomes
