"""Model features derived from trip columns."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.operators.joins import splittable_join

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6


def is_night() -> Column:
    """Return whether the pickup is at night."""
    hour = F.hour("pickup_datetime")
    return (hour >= NIGHT_START_HOUR) | (hour < NIGHT_END_HOUR)


def is_weekend() -> Column:
    """Return whether the pickup is on a Saturday or Sunday."""
    return F.weekday("event_date") >= 5


def with_vehicle_effect(trips: DataFrame, effects: DataFrame) -> DataFrame:
    """Add the learned ``effect`` of each trip's ``vehicle``, or zero for unseen vehicles."""
    return splittable_join(trips, effects, ["vehicle"], null_safe=True).fillna(
        {"effect": 0.0}
    )


def one_hot_encode(column: str, categories: Iterable) -> list[Column]:
    """Return one boolean indicator per category. All are false for unknown values and nulls."""
    return [F.equal_null(column, F.lit(category)) for category in categories]


def assemble_feature_vector(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into an MLlib ``features`` vector."""
    values = F.array(*(feature.cast("double") for feature in features))
    return array_to_vector(values).alias("features")
