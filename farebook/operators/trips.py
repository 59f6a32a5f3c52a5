"""Transformations from bronze trip records to deduplicated trips, and from trips to facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.money import is_finite
from farebook.functions.text import is_blank
from farebook.model import RECORD_ORDER, TRIP_KEY, UNITS
from farebook.operators.dedup import keep_first, keep_latest
from farebook.operators.grid import partition_for_range_join
from farebook.operators.temporal import Lookup, point_in_time_join, stored_versions_join

FACT_TRIP_COLUMNS = (
    "trip_uuid",
    "event_date",
    "pickup_datetime",
    "dropoff_datetime",
    "employee_id",
    "unit_code",
    "fare_value",
    "distance_km",
)
FACT_UNIT_COLUMNS = ("sk_unit", "cost_center", "unit_name", "region")


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, derived from the pickup time rather than the source file's date."""
    return df.withColumn("event_date", F.to_date("pickup_datetime"))


def first_copies(bronze: DataFrame) -> DataFrame:
    """Keep the first delivered record for each non-null trip id and add ``event_date``."""
    with_trip_id = bronze.filter("trip_uuid IS NOT NULL")
    return with_event_date(keep_first(with_trip_id, TRIP_KEY, RECORD_ORDER))


def deduplicate_trips_keep_latest(bronze: DataFrame) -> DataFrame:
    """Keep the last delivered record for each non-null trip id and add ``event_date``."""
    with_trip_id = bronze.filter("trip_uuid IS NOT NULL")
    return with_event_date(keep_latest(with_trip_id, TRIP_KEY, RECORD_ORDER))


def with_unit_version(
    df: DataFrame, versions: DataFrame, columns: Sequence[str], hot_keys: bool = True
) -> DataFrame:
    """Add ``columns`` from the unit version valid on ``event_date``, replacing existing ones.

    In particular, the dimension's cost centre overrides the one entered by the rider.
    """
    lookup = Lookup(versions, UNITS.keys, columns)
    return point_in_time_join(
        df.drop(*columns), "event_date", lookup, hot_keys=hot_keys
    )


def build_trip_facts(
    trips: DataFrame,
    versions: DataFrame,
    has_hot_keys: bool = False,
    by_period: bool = False,
) -> DataFrame:
    """Enrich each trip with its unit's cost centre, name and region as of the event date.

    Set ``has_hot_keys`` if some units have many versions. It speeds up the join without changing
    the result. Facts joined ``by_period`` can be written to daily partitions with no extra shuffle.
    """
    join = stored_versions_join if has_hot_keys else point_in_time_join
    lookup = Lookup(versions, UNITS.keys, FACT_UNIT_COLUMNS)
    trips = trips.select(*FACT_TRIP_COLUMNS)
    if by_period:
        trips, lookup = partition_for_range_join(trips, "event_date", lookup, *TRIP_KEY)
    return join(trips, "event_date", lookup).select(
        *FACT_TRIP_COLUMNS, *FACT_UNIT_COLUMNS
    )


def trip_violations() -> dict[str, Column]:
    """Return the violation condition for each trip data quality rule, keyed by rule name."""
    return {
        "no_id": F.isnull("trip_uuid") | is_blank("trip_uuid"),
        "no_unit": F.isnull("unit_code") | is_blank("unit_code"),
        "no_pickup": F.isnull("pickup_datetime"),
        "ends_before_start": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "bad_fare": F.isnull("fare_value")
        | ~is_finite("fare_value")
        | (F.col("fare_value") < 0),
    }
