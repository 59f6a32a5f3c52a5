"""Spend rollups over the cost centre and management hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import date_array
from farebook.functions.money import MONEY, money_total
from farebook.jobs.common import (
    daily_spend,
    read_history,
    read_latest_snapshots,
    read_trips,
    spend_by,
)
from farebook.model import COST_CENTERS, STAFF
from farebook.operators.days import get_distinct_days
from farebook.operators.hierarchy import compute_subtree_totals
from farebook.operators.temporal import versions_on
from farebook.sources.inputs import read_input


def cost_center_tree_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost centre's own trips and subtree totals, using the tree as of each trip date.

    The tree only changes on snapshot dates, so spend is aggregated per interval between snapshots
    and the trees for all intervals are rolled up together.
    """
    snapshots = read_input(spark, data_dir, "cost_center_snapshots")
    snapshot_dates = [
        day for day in get_distinct_days(snapshots, "snapshot_date") if day
    ]
    trees = versions_on(
        read_history(spark, data_dir, COST_CENTERS), snapshot_dates, "tree"
    )
    node = F.struct("tree", "cost_center").alias("node")
    parent = F.struct("tree", F.col("parent_cost_center").alias("cost_center")).alias(
        "parent"
    )
    edges = trees.filter("parent_cost_center IS NOT NULL").select(node, parent)

    candidate_dates = F.filter(
        date_array(snapshot_dates), lambda day: day <= F.col("event_date")
    )
    node_spend = (
        daily_spend(
            read_trips(spark, data_dir), read_history(spark, data_dir), ["cost_center"]
        )
        .filter("cost_center IS NOT NULL")
        .withColumn("tree", F.array_max(candidate_dates))
        .select(node, "trips", "fare")
    )
    return (
        compute_subtree_totals(edges, node_spend)
        .filter("total.trips > 0")
        .groupBy("node.cost_center")
        .agg(
            F.sum("own.trips").alias("own_trips"),
            F.sum("total.trips").alias("total_trips"),
            money_total("total.fare").alias("total_fare"),
        )
    )


def manager_chain_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, depth and ride spend of each manager's current team.

    A team includes all direct and indirect reports. If the hierarchy contains a cycle, each
    employee counts once and managers are excluded from their own team.
    """
    staff = read_latest_snapshots(spark, data_dir, STAFF)
    edges = staff.selectExpr("employee_id AS node", "manager_id AS parent")
    employee_trips = read_trips(spark, data_dir).filter("employee_id IS NOT NULL")
    node_spend = spend_by(employee_trips, ["employee_id"]).withColumnRenamed(
        "employee_id", "node"
    )
    return (
        compute_subtree_totals(edges, node_spend)
        .filter("total.nodes > 1")
        .selectExpr(
            "node AS manager_id",
            "total.nodes - 1 AS team_size",
            "int(depth) AS team_depth",
            "total.trips - own.trips AS trips",
            f"try_cast(total.fare - own.fare AS {MONEY}) AS fare_total",
        )
    )
