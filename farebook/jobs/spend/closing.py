"""Month-end reconciliation of spend totals across aggregation methods and reporting times."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import file_date, month_start, as_timestamp_ntz
from farebook.functions.money import money_total, to_money
from farebook.jobs.common import read_trips, spend_by, union_all
from farebook.model import UNITS
from farebook.operators.temporal import as_known_join
from farebook.operators.trips import first_copies, with_event_date
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize


def month_close_cutoff_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly spend by file date and by event date, and count the trips causing the gap.

    Trips whose file month differs from their event month only shift spend between months, so the
    gaps sum to zero across all months.
    """
    spend_by_file = spend_by(read_trips(spark, data_dir), ["event_date", "source_file"])
    spend_with_months = spend_by_file.withColumns(
        {
            "happened": month_start("event_date"),
            "filed": month_start(file_date("source_file")),
        }
    ).dropna(subset=["happened", "filed"])
    is_event_month = F.col("happened") == F.col("month_start")
    is_file_month = F.col("filed") == F.col("month_start")
    return (
        spend_with_months.withColumn(
            "month_start", F.explode(F.array_distinct(F.array("happened", "filed")))
        )
        .groupBy("month_start")
        .agg(
            _sum_fare_where(is_event_month).alias("event_fare"),
            _sum_fare_where(is_file_month).alias("filed_fare"),
            _sum_trips_where(~is_file_month).alias("trips_out"),
            _sum_fare_where(~is_file_month).alias("fare_out"),
            _sum_trips_where(~is_event_month).alias("trips_in"),
            _sum_fare_where(~is_event_month).alias("fare_in"),
        )
        .withColumn("gap", _money_difference("filed_fare", "event_fare"))
    )


def duplicate_spend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much daily spend would be overstated by summing bronze without deduplication.

    Each bronze row counts on its own pickup date, and each trip on that of its first record.
    """
    bronze = read_input(spark, data_dir, "daily_trips").filter("trip_uuid IS NOT NULL")
    daily_totals = [
        spend_by(with_event_date(bronze), ["event_date"]).withColumn(
            "raw", F.lit(True)
        ),
        spend_by(first_copies(bronze), ["event_date"]).withColumn("raw", F.lit(False)),
    ]
    is_raw = F.col("raw")
    return (
        union_all(daily_totals)
        .groupBy("event_date")
        .agg(
            _sum_trips_where(is_raw).alias("raw_rows"),
            _sum_fare_where(is_raw).alias("raw_fare"),
            _sum_trips_where(~is_raw).alias("trips"),
            _sum_fare_where(~is_raw).alias("trip_fare"),
        )
        .withColumn("excess_fare", _money_difference("raw_fare", "trip_fare"))
    )


def closed_month_restatement(
    spark: SparkSession, data_dir: str, grace_days: int = 2
) -> DataFrame:
    """Compare each cost centre's monthly spend as of the close with its final spend.

    A month closes ``grace_days`` after its end. Trips and snapshots loaded later adjust it.
    """
    cutoff_date = F.date_add(F.last_day("event_date"), grace_days + 1)
    closed_at = cutoff_date.cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")
    # If a trip had any record by the close, its first record overall is also its first as of then.
    trips = (
        read_trips(spark, data_dir)
        .filter("event_date IS NOT NULL")
        .withColumn("in_time", F.col("ingested_at") <= closed_at)
    )
    as_of_close = F.col("closed")
    known_at = F.when(as_of_close, closed_at).otherwise(as_timestamp_ntz(datetime.max))
    as_of_spend = materialize(
        spend_by(trips, ["unit_code", "event_date", "in_time"])
        .withColumn("closed", F.explode(F.lit([True, False])))
        .filter("in_time OR NOT closed")
        .withColumn("known_at", known_at)
    )
    snapshots = read_input(spark, data_dir, "unit_snapshots")
    return (
        as_known_join(as_of_spend, snapshots, UNITS, "event_date", "known_at")
        .groupBy(month_start("event_date").alias("month_start"), "cost_center")
        .agg(
            _sum_trips_where(as_of_close).alias("closed_trips"),
            _sum_fare_where(as_of_close).alias("closed_fare"),
            _sum_trips_where(~as_of_close).alias("final_trips"),
            _sum_fare_where(~as_of_close).alias("final_fare"),
        )
        .withColumn("adjustment", _money_difference("final_fare", "closed_fare"))
    )


def _sum_trips_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("trips")).otherwise(0))


def _sum_fare_where(condition: Column) -> Column:
    return money_total(F.when(condition, F.col("fare")))


def _money_difference(left_column: str, right_column: str) -> Column:
    return to_money(F.col(left_column) - F.col(right_column))
