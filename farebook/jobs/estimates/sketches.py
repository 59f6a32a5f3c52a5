"""Low-cost approximate checks using bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import before, month_start
from farebook.functions.money import is_finite
from farebook.jobs.common import read_history, read_trips
from farebook.model import OPEN_PERIOD_START, TRIP_KEY
from farebook.operators.joins import prefilter_by_keys
from farebook.operators.profiling import find_frequent_values
from farebook.operators.seen_filter import build_bloom_filter, probe_bloom_filter
from farebook.operators.trips import with_event_date, with_unit_version
from farebook.plans.warehouse import Warehouse
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize

# HyperLogLog sketches of 2**14 buckets take at most 16 KB and have a standard error of 0.8%.
LOG_BUCKETS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

_DISTINCT_COUNT_COLUMNS = {
    "trips": "trip_uuid",
    "riders": "employee_id",
    "units": "unit_code",
}
_PERCENTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}


def approx_distinct_trips_and_riders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct trips, riders and units per month and overall from daily HLL sketches.

    The sketches are persisted in ``control.daily_sketches`` and can be merged for any other period.
    """
    trips = with_event_date(read_input(spark, data_dir, "daily_trips")).dropna(
        subset="event_date"
    )
    # Hash each value first, because HLL sketches ignore empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), LOG_BUCKETS
        ).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    sketch_table = Warehouse(spark, warehouse_dir).table("control.daily_sketches")
    sketch_table.replace(
        trips.groupBy("event_date").agg(F.count("*").alias("row_count"), *sketches)
    )

    month = F.col("event_date").cast("string").substr(1, len("yyyy-MM"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        sketch_table.read()
        .withColumn("period_name", F.explode(F.array(month, F.lit("all"))))
        .groupBy("period_name")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of fares per month and historical region.

    Unlike averages, percentiles are robust to a few outliers. Each result is an actual fare from
    its group.
    """
    trips = read_trips(spark, data_dir).filter(
        F.isnotnull("event_date") & is_finite("fare_value")
    )
    quantiles = F.percentile_approx(
        "fare_value", list(_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_unit_version(trips, read_history(spark, data_dir), ["region"])
        .groupBy(month_start("event_date").alias("month_start"), "region")
        .agg(F.count("*").alias("trips"), quantiles.alias("fares"))
        .withColumns(
            {name: F.col("fares")[index] for index, name in enumerate(_PERCENTILES)}
        )
        .drop("fares")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find hot keys among the trip ids, units, riders and cost centres in bronze.

    The default ``min_share`` finds every value in at least 1% of the rows and none under 0.5%.
    """
    columns = ["trip_uuid", "unit_code", "employee_id", "cost_center"]
    return find_frequent_values(
        read_input(spark, data_dir, "daily_trips"), columns, min_share
    )


def approx_seen_trip_filter(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = OPEN_PERIOD_START,
) -> DataFrame:
    """Check trip ids ingested on or after ``cutoff`` against a Bloom filter of all earlier ids.

    Only ids flagged ``maybe_seen`` get an exact lookup in history to determine ``seen``.
    The filter is persisted in ``control.seen_trip_filter``.
    """
    bronze = read_input(spark, data_dir, "daily_trips").filter("trip_uuid IS NOT NULL")
    before_cutoff = before("ingested_at", cutoff)
    existing_ids = bronze.filter(before_cutoff).select(*TRIP_KEY)
    bloom_table = Warehouse(spark, warehouse_dir).table("control.seen_trip_filter")
    bloom_table.replace(build_bloom_filter(existing_ids, "trip_uuid"))

    incoming_ids = bronze.filter(~before_cutoff).select(*TRIP_KEY).distinct()
    probed_ids = materialize(
        probe_bloom_filter(incoming_ids, bloom_table.read(), "trip_uuid")
    )
    candidates = probed_ids.filter("maybe_seen")
    seen_ids = prefilter_by_keys(
        existing_ids, candidates, TRIP_KEY, candidates.count()
    ).distinct()
    return (
        candidates.join(seen_ids.withColumn("seen", F.lit(True)), "trip_uuid", "left")
        .unionByName(probed_ids.filter("NOT maybe_seen"), allowMissingColumns=True)
        .fillna({"seen": False})
    )
