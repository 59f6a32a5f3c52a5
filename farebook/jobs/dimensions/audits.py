"""Read-only checks on the stored unit dimension, its ledger and its snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import is_in_dates
from farebook.functions.money import money_total
from farebook.jobs.common import (
    read_snapshots,
    read_trips,
    read_valid_snapshots,
    spend_by,
    union_all,
)
from farebook.model import COST_CENTERS, STAFF, UNITS
from farebook.operators.days import get_distinct_days
from farebook.operators.history import classify_changes, clean_snapshots
from farebook.operators.history_audits import (
    audit_history,
    compute_churn,
    find_unmatched_snapshots,
    find_removed_keys,
    count_versions,
)
from farebook.plans.ledger import get_applied_dates, find_pending_snapshots
from farebook.sources.inputs import read_input


def pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending snapshot dates for each dimension, flagging late arrivals.

    An ``out_of_order`` date precedes one already applied. An incremental load would partly ignore
    it, so the history should be restated instead.
    """
    available_df = union_all(
        read_valid_snapshots(spark, data_dir, dimension).select(
            F.lit(dimension.source).alias("source_table"), "snapshot_date"
        )
        for dimension in (UNITS, STAFF, COST_CENTERS)
    )
    return find_pending_snapshots(
        available_df, read_input(spark, data_dir, "processed_snapshots")
    )


def unit_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify units in the latest snapshot as new, changed or unchanged against the dimension.

    Nothing is written. Classification uses content hashes; ``attributes_differ`` reveals rows
    misclassified because of a stale or ambiguous hash.
    """
    valid_df = read_valid_snapshots(spark, data_dir)
    is_latest = is_in_dates(
        "snapshot_date", get_distinct_days(valid_df, "snapshot_date")[-1:]
    )
    versions_df = read_input(spark, data_dir, "unit_versions")
    return classify_changes(
        clean_snapshots(valid_df.filter(is_latest), UNITS), versions_df, UNITS
    )


def unit_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dimension for overlaps, gaps, inverted intervals, incorrect flags and stale hashes.

    None of these fails a join: overlaps silently duplicate trips and gaps leave them orphaned.
    Returns one row per version and issue.
    """
    return audit_history(read_input(spark, data_dir, "unit_versions"), UNITS)


def unit_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored versions and distinct states per unit to detect excessive history growth.

    Many versions with few distinct states indicate that snapshots were applied twice.
    """
    return count_versions(read_input(spark, data_dir, "unit_versions"), UNITS)


def ledger_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot rows marked as applied in the ledger but not reflected in the dimension.

    The ledger does not track the dimension's contents. If versions are lost, an incremental load
    still finds nothing pending, so only this reconciliation detects the loss.
    """
    applied_dates = get_applied_dates(
        read_input(spark, data_dir, "processed_snapshots"), UNITS.source
    )
    applied_df = read_snapshots(spark, data_dir).filter(
        is_in_dates("snapshot_date", applied_dates)
    )
    return find_unmatched_snapshots(
        applied_df, read_input(spark, data_dir, "unit_versions"), UNITS
    )


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive unit extracts to detect truncated extracts and bulk changes.

    Returns one row per extract date with counts of added, changed, unchanged and removed units.
    """
    renames = {
        status: f"{status}_units"
        for status in ("added", "changed", "unchanged", "removed")
    }
    return compute_churn(read_snapshots(spark, data_dir), UNITS).withColumnsRenamed(
        {"listed": "units", **renames}
    )


def missing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units that no longer appear in the extracts, with the spend charged to them since.

    Their last version remains current, so their trips are still attributed to a cost centre that
    may no longer be responsible.
    """
    removed_df = find_removed_keys(
        read_input(spark, data_dir, "unit_snapshots"), UNITS
    ).selectExpr(
        "unit_code", "snapshot_date AS last_seen", "missing_since", "cost_center"
    )
    daily_df = spend_by(read_trips(spark, data_dir), ["unit_code", "event_date"])
    is_after_removal = F.col("event_date") >= F.col("missing_since")
    return (
        removed_df.join(daily_df, "unit_code", "left")
        .groupBy(*removed_df.columns)
        .agg(
            F.sum(F.when(is_after_removal, F.col("trips")).otherwise(0)).alias(
                "trips_since"
            ),
            money_total(F.when(is_after_removal, F.col("fare"))).alias("fare_since"),
        )
    )
