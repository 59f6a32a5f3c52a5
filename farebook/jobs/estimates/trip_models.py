"""Models that train on trips before a cutoff date and score trips on or after it."""

import logging
from datetime import date
from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import before
from farebook.functions.money import is_finite
from farebook.functions.text import trim_lower
from farebook.jobs.common import read_trips
from farebook.model import OPEN_PERIOD_START
from farebook.operators.features import (
    assemble_feature_vector,
    one_hot_encode,
    is_night,
    is_weekend,
    with_vehicle_effect,
)
from farebook.sources.inputs import create_small_dataframe
from farebook.sources.scratch import materialize

logger = logging.getLogger(__name__)

# A trip is overpriced if it cost more than this many times its expected fare.
OVERPRICE_FACTOR = 2

# Small ridge (L2) penalties keep the fits well defined when features are constant or collinear.
_FARE_PENALTY = 1e-4
_RISK_PENALTY = 1e-3

# Pseudo-counts, in trips, that shrink each vehicle type's effect towards the overall average.
_FARE_PRIOR_TRIPS = 0.5
_RISK_PRIOR_TRIPS = 10

# Log-scale bounds on predicted fares: from one cent to nearly the largest finite double.
_LOG_FARE_RANGE = (-4.6, 700.0)

_FARE_COLUMNS = "trip_uuid string, event_date date, fare_value double, expected_fare double, overpriced boolean"
_RISK_COLUMNS = (
    "trip_uuid string, event_date date, is_cancelled boolean, cancel_probability double"
)


def expected_fare_model(
    spark: SparkSession, data_dir: str, cutoff: date = OPEN_PERIOD_START
) -> DataFrame:
    """Predict the fare of each trip on or after ``cutoff`` and flag overpriced trips.

    Vehicle class and time of day have multiplicative effects, so the model is a linear regression
    on log fare, which also dampens outliers in the training data. Smoothed vehicle type effects are
    fitted alternately with the regression (backfitting). A trip above the training range is scaled
    down into it and its prediction scaled back up. The median absolute error on the scored trips
    is logged alongside that of a baseline that predicts the training median.
    """
    measures = ("fare_value", "distance_km", "duration_min")
    valid_trips = read_trips(spark, data_dir).dropna(subset="event_date")
    for name in measures:
        valid_trips = valid_trips.filter(is_finite(name) & (F.col(name) > 0))
    trips = materialize(
        valid_trips.select(
            "trip_uuid",
            "event_date",
            *measures,
            F.hour("pickup_datetime").alias("hour"),
            trim_lower("vehicle_type").alias("vehicle"),
        )
    )
    train = trips.filter(before("event_date", cutoff))
    log_cols = [F.log(name) for name in measures[1:]]
    median_fare, *bounds = train.agg(
        F.percentile_approx("fare_value", 0.5),
        *(F.array(F.min(x), F.max(x)) for x in log_cols),
    ).first()
    if median_fare is None:
        return create_small_dataframe(spark, [], _FARE_COLUMNS)

    log_excess = F.greatest(
        F.lit(0.0), *(x - upper for x, (_, upper) in zip(log_cols, bounds))
    )
    clipped = [
        F.greatest(x - log_excess, F.lit(lower))
        for x, (lower, _) in zip(log_cols, bounds)
    ]
    features = _fare_features(clipped)
    log_fare = F.log("fare_value")
    regression = LinearRegression(solver="normal", regParam=_FARE_PENALTY)
    smoothed_effect = F.sum(log_fare - F.col("prediction")) / (
        F.count("*") + _FARE_PRIOR_TRIPS
    )
    effects = create_small_dataframe(spark, [], "vehicle string, effect double")
    for _ in range(2):
        label = (log_fare - F.col("effect")).alias("label")
        model = regression.fit(
            with_vehicle_effect(train, effects).select(features, label)
        )
        fitted = model.transform(train.select("vehicle", "fare_value", features))
        effects = materialize(
            fitted.groupBy("vehicle").agg(smoothed_effect.alias("effect"))
        )

    log_min, log_max = map(F.lit, _LOG_FARE_RANGE)
    log_pred = F.least(
        F.greatest(F.col("prediction") + F.col("effect") + log_excess, log_min), log_max
    )
    holdout = with_vehicle_effect(trips.filter(~before("event_date", cutoff)), effects)
    scored = materialize(
        model.transform(holdout.select("*", features))
        .withColumn("expected_fare", F.round(F.exp(log_pred), 2))
        .select("trip_uuid", "event_date", "fare_value", "expected_fare")
        .withColumn(
            "overpriced",
            F.col("fare_value") > OVERPRICE_FACTOR * F.col("expected_fare"),
        )
    )
    errors = [
        F.percentile_approx(F.abs(F.col("fare_value") - prediction), 0.5)
        for prediction in (F.col("expected_fare"), F.lit(median_fare))
    ]
    logger.info(
        "median fare error: %s; with the past median: %s", *scored.agg(*errors).first()
    )
    return scored


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = OPEN_PERIOD_START
) -> DataFrame:
    """Predict the payment cancellation probability of each trip on or after ``cutoff``.

    Training trips are pre-aggregated by label, vehicle type and a few coarse features. The logistic
    regression uses the counts as sample weights, with vehicle type target-encoded by its smoothed
    log odds ratio of cancellation. The ROC AUC on the scored trips is logged.
    """
    status = trim_lower("payment_status")
    label = F.when(status.isin("cancelled", "approved"), status == "cancelled")
    feature_cols = {
        "night": is_night(),
        "weekend": is_weekend(),
        "intercity": F.coalesce(
            trim_lower("pickup_city") != trim_lower("dropoff_city"), F.lit(False)
        ),
        "distance_band": _log_bucket("distance_km"),
        "duration_band": _log_bucket("duration_min"),
    }
    trips = materialize(
        read_trips(spark, data_dir)
        .dropna(subset="event_date")
        .withColumns(
            {
                **feature_cols,
                "is_cancelled": label,
                "vehicle": trim_lower("vehicle_type"),
            }
        )
        .select("trip_uuid", "event_date", "is_cancelled", "vehicle", *feature_cols)
    )
    train = trips.filter(before("event_date", cutoff) & F.isnotnull("is_cancelled"))
    label = F.col("is_cancelled").cast("double").alias("label")
    train_counts = materialize(train.groupBy(label, "vehicle", *feature_cols).count())
    cancelled = F.sum(F.col("label") * F.col("count"))
    total = F.sum("count")
    (base_rate,) = train_counts.agg(cancelled / total).first()
    if base_rate in (None, 0, 1):
        return create_small_dataframe(spark, [], _RISK_COLUMNS)

    rate = (cancelled + _RISK_PRIOR_TRIPS * base_rate) / (total + _RISK_PRIOR_TRIPS)
    log_odds_ratio = F.log(rate / (1 - rate) * (1 - base_rate) / base_rate).alias(
        "effect"
    )
    effects = materialize(train_counts.groupBy("vehicle").agg(log_odds_ratio))
    features = assemble_feature_vector(map(F.col, [*feature_cols, "effect"]))
    model = LogisticRegression(weightCol="count", regParam=_RISK_PENALTY, tol=1e-4).fit(
        with_vehicle_effect(train_counts, effects).select(features, "label", "count")
    )
    probability = vector_to_array(F.col("probability"))[1].alias("cancel_probability")
    holdout = with_vehicle_effect(trips.filter(~before("event_date", cutoff)), effects)
    holdout = model.transform(holdout.select("*", features))
    scored = materialize(
        holdout.select("trip_uuid", "event_date", "is_cancelled", probability)
    )
    logger.info(
        "cancellation risk: area under the ROC curve is %.3f", _area_under_roc(scored)
    )
    return scored


def _fare_features(log_cols: list[Column]) -> Column:
    """Assemble quadratic features of log distance and duration, one-hot hour and a weekend flag."""
    quadratic_terms = [
        left * right for left, right in combinations_with_replacement(log_cols, 2)
    ]
    time_indicators = [*one_hot_encode("hour", range(24)), is_weekend()]
    return assemble_feature_vector([*log_cols, *quadratic_terms, *time_indicators])


def _log_bucket(column: str) -> Column:
    """Bucket a column in half steps of log2; null, non-finite and values up to 1 map to 0."""
    is_valid = is_finite(column) & (F.col(column) > 1)
    return F.when(is_valid, F.floor(2 * F.log2(column))).otherwise(0)


def _area_under_roc(scored: DataFrame) -> float:
    """Compute exact ROC AUC from counts by score and label (one score per feature combination)."""
    label = F.col("is_cancelled").cast("double").alias("label")
    counts = scored.dropna().groupBy("cancel_probability", label).count()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="cancel_probability", weightCol="count", numBins=0
    )
    return evaluator.evaluate(counts)
