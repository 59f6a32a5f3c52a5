"""Spend reports by the cost centre and region of each trip's unit as of the trip date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import month_start
from farebook.functions.money import money_total, to_money
from farebook.functions.text import trim_lower
from farebook.jobs.common import daily_spend, read_history, read_trips, spend_by
from farebook.operators.dedup import top_n_per_key
from farebook.operators.joins import keyed_join
from farebook.operators.trips import with_unit_version

PAYMENT_STATUSES = ("approved", "pending", "cancelled")

_UNIT_DAY = ("unit_code", "event_date")


def spend_by_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by the cost centre in effect on each trip date.

    Every trip is counted once, regardless of payment status. Trips with no matching unit version
    are grouped under a null cost centre.
    """
    return (
        daily_spend(
            read_trips(spark, data_dir), read_history(spark, data_dir), ["cost_center"]
        )
        .groupBy("cost_center")
        .agg(
            F.sum("trips").alias("trips"),
            F.count_distinct("unit_code").alias("units"),
            money_total("fare").alias("fare_total"),
        )
    )


def monthly_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend by month, region and cost centre, with subtotals and a grand total.

    ``rollup_level`` is the number of columns that a row is grouped by.
    """
    levels = ["month_start", "region", "cost_center"]
    per_rider = spend_by(
        _monthly_trips(spark, data_dir, levels[1:]), [*levels, "employee_id"]
    )
    return (
        per_rider.rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("rollup_level"),
            F.sum("trips").alias("trips"),
            F.count_distinct("employee_id").alias("riders"),
            money_total("fare").alias("fare_total"),
        )
        .select("rollup_level", *levels, "trips", "riders", "fare_total")
    )


def spend_by_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cost centre's monthly spend into approved, pending, cancelled and other.

    The fact table includes trips of every status, so this shows how much of a total is unsettled.
    """
    daily = spend_by(read_trips(spark, data_dir), [*_UNIT_DAY, "payment_status"])
    status = trim_lower("payment_status")
    bucket = F.when(status.isin(*PAYMENT_STATUSES), status).otherwise("other")
    fare_aggs = [
        money_total(F.when(F.col("bucket") == name, F.col("fare"))).alias(
            f"{name}_fare"
        )
        for name in (*PAYMENT_STATUSES, "other")
    ]
    return (
        with_unit_version(daily, read_history(spark, data_dir), ["cost_center"])
        .withColumn("bucket", bucket)
        .groupBy(month_start("event_date").alias("month_start"), "cost_center")
        .agg(F.sum("trips").alias("trips"), *fare_aggs)
    )


def current_vs_historic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend attribution under each unit's historic and current cost centre.

    Returns one row per pair of historic and current cost centre. ``misattributed`` flags the spend
    that would be assigned incorrectly without a point-in-time join.
    """
    versions = read_history(spark, data_dir)
    current = versions.filter("is_current").selectExpr(
        "unit_code", "cost_center AS current_cost_center"
    )
    group_keys = ("historic_cost_center", "current_cost_center")
    return (
        daily_spend(read_trips(spark, data_dir), versions, ["cost_center"])
        .withColumnRenamed("cost_center", "historic_cost_center")
        .join(current, "unit_code", "left")
        .groupBy(*group_keys)
        .agg(F.sum("trips").alias("trips"), money_total("fare").alias("fare_total"))
        .withColumn("misattributed", ~F.equal_null(*group_keys))
    )


def cost_center_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per assigned cost centre by whether the rider-entered code matches it.

    A stale code was previously assigned to the unit; a foreign code is any other mismatch.
    """
    versions = read_history(spark, data_dir)
    assigned = versions.groupBy("unit_code", F.col("cost_center").alias("typed")).agg(
        F.min("valid_from").alias("first_held")
    )
    trips = read_trips(spark, data_dir).withColumnRenamed("cost_center", "typed")
    match_status = (
        F.when(F.isnull("typed"), "missing")
        .when(F.col("typed") == F.col("cost_center"), "matching")
        .when(F.col("first_held") <= F.col("event_date"), "stale")
        .otherwise("foreign")
    )

    def count_trips_with_status(status: str) -> Column:
        trip_count = F.when(F.col("verdict") == status, F.col("trips")).otherwise(0)
        return F.sum(trip_count).alias(f"{status}_trips")

    daily = keyed_join(
        spend_by(trips, [*_UNIT_DAY, "typed"]), assigned, ["unit_code", "typed"]
    )
    return (
        with_unit_version(daily, versions, ["cost_center"])
        .filter("cost_center IS NOT NULL")
        .withColumn("verdict", match_status)
        .groupBy("cost_center")
        .agg(
            F.sum("trips").alias("trips"),
            *map(count_trips_with_status, ("missing", "matching", "stale", "foreign")),
        )
    )


def top_riders_by_cost_center(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` employees by spend for each cost centre and month.

    Used to prioritise expense reviews. Ties are broken by employee id.
    """
    keys = ["month_start", "cost_center"]
    trips = _monthly_trips(spark, data_dir, ["cost_center"]).filter(
        "cost_center IS NOT NULL AND employee_id IS NOT NULL"
    )
    totals = spend_by(trips, [*keys, "employee_id"])
    ranked = top_n_per_key(
        totals, keys, [F.desc("fare"), "employee_id"], top_n, "rider_rank"
    )
    fare = to_money(F.col("fare")).alias("fare_total")
    return ranked.select(*keys, "rider_rank", "employee_id", "trips", fare)


def _monthly_trips(
    spark: SparkSession, data_dir: str, attributes: list[str]
) -> DataFrame:
    trips = read_trips(spark, data_dir).withColumn(
        "month_start", month_start("event_date")
    )
    return with_unit_version(trips, read_history(spark, data_dir), attributes)
