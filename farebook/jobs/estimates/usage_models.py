"""Baseline usage models: expected daily trip volume and unit segmentation."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.functions.money import is_finite
from farebook.jobs.common import read_trips
from farebook.model import FIRST_FILE_DAY, LAST_FILE_DAY
from farebook.operators.days import build_calendar
from farebook.operators.features import assemble_feature_vector, is_night, is_weekend
from farebook.operators.trips import first_copies
from farebook.plans.acceptance import find_days_without_file
from farebook.session import run_concurrently
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize

# A day is compared with the same weekday up to this many weeks before and after it.
NEIGHBOUR_WEEKS = 4

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def missing_day_volume_estimate(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_FILE_DAY,
    last: date = LAST_FILE_DAY,
) -> DataFrame:
    """Estimate daily trip volume and the ``shortfall`` caused by a missing or incomplete file.

    The estimate is the median of the same weekday in the surrounding weeks, which tracks the trend
    and is robust to holidays and other low-volume days. If none of those days has a file, it falls
    back to the mean of all other days that have one. A day's own count is always excluded.
    """
    bronze = read_input(spark, data_dir, "daily_trips")
    counts = first_copies(bronze).groupBy("event_date").agg(F.count("*").alias("trips"))
    missing_days = find_days_without_file(bronze, first, last).selectExpr(
        "day AS event_date", "false AS has_file"
    )
    days = (
        build_calendar(spark, first, last, "event_date")
        .join(missing_days, "event_date", "left")
        .join(counts, "event_date", "left")
        .fillna({"has_file": True, "trips": 0})
    )
    # These windows stay small: the input has one row per day of the period.
    weekday_window = Window.partitionBy(F.weekday("event_date")).orderBy("event_date")
    global_window = Window.partitionBy()
    observed = F.when(F.col("has_file"), F.col("trips"))
    week_offsets = [
        offset for offset in range(-NEIGHBOUR_WEEKS, NEIGHBOUR_WEEKS + 1) if offset
    ]
    neighbours = F.array(
        *(F.lag(observed, offset).over(weekday_window) for offset in week_offsets)
    )
    leave_one_out_mean = F.try_divide(
        F.sum(observed).over(global_window) - F.coalesce(observed, F.lit(0)),
        F.count(observed).over(global_window) - F.col("has_file").cast("int"),
    )
    return (
        days.withColumn("neighbours", F.sort_array(F.array_compact(neighbours)))
        .withColumn(
            "expected_trips",
            F.coalesce(_median("neighbours"), leave_one_out_mean, F.lit(0.0)),
        )
        .withColumn(
            "shortfall",
            F.greatest(F.col("expected_trips") - F.col("trips"), F.lit(0.0)),
        )
        .drop("neighbours")
    )


def unit_usage_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, min_trips: int = 10
) -> DataFrame:
    """Cluster units by night share, weekend share and mean distance for peer comparison.

    Units with fewer than ``min_trips`` trips are excluded because their shares are unreliable.
    """
    metrics = {
        "night_share": F.avg(is_night().cast("int")),
        "weekend_share": F.avg(is_weekend().cast("int")),
        "mean_distance_km": F.avg("distance_km"),
    }
    units = materialize(
        read_trips(spark, data_dir)
        .filter(
            F.isnotnull("unit_code")
            & F.isnotnull("event_date")
            & is_finite("distance_km")
        )
        .groupBy("unit_code")
        .agg(
            F.count("*").alias("trips"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .filter(F.col("trips") >= min_trips)
    )
    if units.isEmpty():
        return units.withColumn("segment", F.lit(0))
    unit_features = units.select(
        "*", assemble_feature_vector(_standardise(units, list(metrics)))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(k=segments, tol=1e-2, solver="row", predictionCol="segment")
    fit_tasks = (
        partial(k_means.fit, unit_features, {k_means.seed: seed}) for seed in SEEDS
    )
    models = run_concurrently(spark, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(unit_features).drop("features")


def _median(column: str) -> Column:
    """Return the median of a sorted array column, or null if the array is empty."""
    lower, upper = (
        f"get({column}, int((size({column}) - {offset}) / 2))" for offset in (1, 0)
    )
    return F.expr(f"({lower} + {upper}) / 2")


def _standardise(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale the columns to zero mean and unit variance; a constant column becomes 0."""
    moments = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    scaled = []
    for name, (mean, stddev) in zip(columns, moments):
        # Use a tolerance: averages of equal values can differ by floating-point rounding error.
        has_variance = abs(mean) * 1e-12 < stddev < math.inf
        scaled.append((F.col(name) - mean) / stddev if has_variance else F.lit(0.0))
    return scaled
