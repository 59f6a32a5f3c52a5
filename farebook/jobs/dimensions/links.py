"""Referential integrity checks within and across dimensions, based on the latest extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.jobs.common import read_latest_snapshots, read_valid_snapshots, union_all
from farebook.model import COST_CENTERS, STAFF, UNITS, Dimension
from farebook.operators.hierarchy import compute_subtree_totals

# Each entry is (referencing dimension, foreign key column, referenced dimension).
FOREIGN_KEYS = (
    (UNITS, "cost_center", COST_CENTERS),
    (STAFF, "home_unit_code", UNITS),
    (STAFF, "manager_id", STAFF),
    (COST_CENTERS, "parent_cost_center", COST_CENTERS),
)


def dangling_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced cost centres, units and managers that appear in no valid extract row.

    Each missing key causes nulls in the wide fact table or an incomplete roll-up. ``pointing_keys``
    counts the members that reference it, and ``example_key`` is the smallest of their keys.
    """

    def find_dangling_keys(
        source: Dimension, fk_col: str, target: Dimension
    ) -> DataFrame:
        keys_df = (
            read_valid_snapshots(spark, data_dir, target)
            .select(*target.keys)
            .toDF("missing_key")
        )
        return (
            read_latest_snapshots(spark, data_dir, source)
            .filter(F.isnotnull(fk_col))
            .groupBy(F.col(fk_col).alias("missing_key"))
            .agg(
                F.count("*").alias("pointing_keys"),
                F.min(*source.keys).alias("example_key"),
            )
            .join(keys_df.distinct(), "missing_key", "left_anti")
            .select(
                F.lit(source.source).alias("source_table"),
                F.lit(fk_col).alias("link"),
                "*",
            )
        )

    return union_all(find_dangling_keys(*foreign_key) for foreign_key in FOREIGN_KEYS)


def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees and cost centres that are part of a hierarchy cycle, including self-loops.

    ``loop_id`` is the smallest key in each cycle. ``stranded_keys`` counts the cycle's members and
    their descendants, none of which has a path to a root.
    """

    def build_edges(dimension: Dimension, fk_col: str) -> DataFrame:
        source = F.lit(dimension.source).alias("source")
        node, parent = (
            F.struct(source, F.col(name).alias("key"))
            for name in (*dimension.keys, fk_col)
        )
        members_df = read_latest_snapshots(spark, data_dir, dimension).filter(
            F.isnotnull(fk_col)
        )
        return members_df.select(node.alias("node"), parent.alias("parent"))

    edges_df = union_all(
        build_edges(dim, fk_col)
        for dim, fk_col, target in FOREIGN_KEYS
        if dim == target
    )
    return (
        compute_subtree_totals(edges_df)
        .filter("loop IS NOT NULL")
        .selectExpr(
            "node.source AS source_table",
            "node.key AS member_key",
            "loop.key AS loop_id",
            "total.nodes AS stranded_keys",
        )
    )
