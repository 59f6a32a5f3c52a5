"""The final pipeline stage: validate the stored tables and the list of expected anomalies."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import file_date
from farebook.functions.text import trim_lower
from farebook.model import FIRST_FILE_DAY, LAST_FILE_DAY, TRIP_KEY
from farebook.operators.audits import (
    check_expectations,
    find_duplicate_keys,
    find_file_date_mismatches,
    find_missing_days,
)
from farebook.operators.joins import splittable_join
from farebook.operators.sieve import find_duplicate_candidates
from farebook.plans.warehouse import Warehouse
from farebook.session import run_concurrently
from farebook.sources.inputs import INPUT_SCHEMAS, create_small_dataframe
from farebook.sources.scratch import materialize

logger = logging.getLogger(__name__)

ANOMALY_KINDS = ("missing_file", "duplicates", "day_cut")

_RESULT_SCHEMA = "check_name string, checked bigint, failures bigint, passed boolean"


def validate(
    warehouse: Warehouse,
    anomalies_path: str | None = None,
    start_date: date = FIRST_FILE_DAY,
    end_date: date = LAST_FILE_DAY,
) -> DataFrame:
    """Run all acceptance checks and return the ``checked`` and ``failures`` counts for each.

    Results are written to ``control.acceptance_results`` and failed items to
    ``control.acceptance_failures``. If ``anomalies_path`` is given, anomalies from ``start_date``
    to ``end_date`` are checked too. The run is logged as failed unless all checks have
    ``passed``.
    """
    spark = warehouse.spark
    trips = warehouse.silver_trips.read()
    facts = warehouse.fact_trips.read()
    trip_count, fact_count = run_concurrently(spark, trips.count, facts.count)
    duplicate_count = F.col("copies") - 1
    date_mismatches = trips.filter(
        ~F.equal_null("event_date", F.to_date("pickup_datetime"))
    )
    unmatched_trips = splittable_join(
        trips.select(*TRIP_KEY), facts.select(*TRIP_KEY), TRIP_KEY, "left_anti"
    )
    checks = {
        "silver_unique": (
            trip_count,
            _to_check_items(
                _find_duplicates(trips, trip_count), failures=duplicate_count
            ),
        ),
        "fact_unique": (
            fact_count,
            _to_check_items(
                _find_duplicates(facts, fact_count), failures=duplicate_count
            ),
        ),
        "event_dates": (trip_count, _to_check_items(date_mismatches)),
        "fact_complete": (trip_count, _to_check_items(unmatched_trips)),
        "no_orphans": (fact_count, _to_check_items(facts.filter("sk_unit IS NULL"))),
    }
    if anomalies_path:
        reported = read_anomalies(spark, anomalies_path)
        outcomes = check_anomalies(
            warehouse.bronze_trips.read(), reported, start_date, end_date
        )
        day_counts = dict(outcomes.groupBy("kind").count().collect())
        for kind in ANOMALY_KINDS:
            unconfirmed = outcomes.filter(
                (F.col("kind") == kind) & (F.col("outcome") != "confirmed")
            )
            checks[kind] = (
                day_counts.get(kind, 0),
                _to_check_items(unconfirmed, "anomaly_date"),
            )

    failures_table = warehouse.table("control.acceptance_failures")
    failure_dfs = (
        df.select(F.lit(name).alias("check_name"), "*")
        for name, (_, df) in checks.items()
    )
    failures_table.replace(reduce(DataFrame.union, failure_dfs))
    failures = dict(
        failures_table.read().groupBy("check_name").sum("failures").collect()
    )
    rows = [
        (name, checked, failures.get(name, 0), name not in failures)
        for name, (checked, _) in checks.items()
    ]
    results_table = warehouse.table("control.acceptance_results")
    results_table.replace(create_small_dataframe(spark, rows, _RESULT_SCHEMA))
    if failures:
        logger.error("the run failed its checks: %s", ", ".join(sorted(failures)))
    else:
        logger.info("the run passed all its checks")
    return results_table.read()


def read_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Read reported anomalies (``anomaly_date``, ``kind``, ``remark``) from Parquet or ``.csv``."""
    reader = spark.read.schema(INPUT_SCHEMAS["reported_anomalies"])
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)


def check_anomalies(
    bronze: DataFrame, reported: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compare anomalies in bronze with reported ones by kind and date (``check_expectations``)."""
    duplicates = _find_duplicates(bronze, bronze.count(), ["source_file", "trip_uuid"])
    date_mismatches = find_file_date_mismatches(
        bronze, "source_file", "pickup_datetime"
    )
    detected_days = (
        find_days_without_file(bronze, start_date, end_date),
        duplicates.select(file_date("source_file").alias("day")).dropna(),
        date_mismatches.filter("drift_kind = 'day_cut'").select("event_date"),
    )
    detected = reduce(
        DataFrame.union,
        (
            days.toDF("anomaly_date").withColumn("kind", F.lit(kind))
            for kind, days in zip(ANOMALY_KINDS, detected_days)
        ),
    )
    expected = reported.withColumn("kind", trim_lower("kind")).filter(
        F.col("kind").isin(*ANOMALY_KINDS) & F.isnotnull("anomaly_date")
    )
    return materialize(check_expectations(detected, expected, ["kind", "anomaly_date"]))


def find_days_without_file(
    bronze: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each ``day`` in the date range that does not appear in any loaded file's name."""
    file_dates = (
        bronze.select("source_file")
        .distinct()
        .select(file_date("source_file").alias("day"))
    )
    return find_missing_days(file_dates, "day", start_date, end_date)


def _find_duplicates(
    df: DataFrame, row_count: int, keys: Sequence[str] = TRIP_KEY
) -> DataFrame:
    return find_duplicate_keys(find_duplicate_candidates(df, keys, row_count), keys)


def _to_check_items(
    df: DataFrame, item_col: str = "trip_uuid", failures: Column | int = 1
) -> DataFrame:
    return df.select(
        F.col(item_col).cast("string").alias("item"),
        F.lit(failures).cast("bigint").alias("failures"),
    )
