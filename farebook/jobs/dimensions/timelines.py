"""Timeline and change-history views of the unit and staff dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.jobs.common import read_history, read_snapshots, read_valid_snapshots
from farebook.model import STAFF, UNITS
from farebook.operators.days import get_distinct_days
from farebook.operators.history import build_history_with_closures
from farebook.operators.history_audits import detect_attribute_changes
from farebook.operators.ordering import number_rows
from farebook.operators.temporal import Lookup, overlay_histories, versions_on
from farebook.sources.inputs import read_input


def unit_history_with_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 unit history, closing a version when a full snapshot omits the unit.

    The standard dimension keeps a closed unit current indefinitely. Here ``end_reason``
    distinguishes a change from a deletion, and a unit that reappears starts a new version.
    """
    return build_history_with_closures(
        read_input(spark, data_dir, "unit_snapshots"), UNITS
    )


def employee_unit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each employee's home unit and cost centre.

    An interval ends when the employee changes unit or the unit changes cost centre, so both
    dimensions are needed to derive it.
    """
    units = read_history(spark, data_dir).withColumnRenamed(
        "unit_code", "home_unit_code"
    )
    timeline = overlay_histories(
        read_history(spark, data_dir, STAFF),
        STAFF.keys,
        Lookup(units, ["home_unit_code"], ["cost_center"]),
    )
    return timeline.select(
        "employee_id", "valid_from", "valid_to", "home_unit_code", "cost_center"
    )


def unit_snapshot_timeline(
    spark: SparkSession, data_dir: str, unit_code: str | None = None
) -> DataFrame:
    """Return each unit's cost centre per snapshot, with a global row number.

    These are the source rows for the dimension's versions, optionally filtered by ``unit_code``.
    """
    snapshots = read_snapshots(spark, data_dir).select(*UNITS.grain, "cost_center")
    if unit_code is not None:
        snapshots = snapshots.filter(F.col("unit_code") == unit_code)
    return number_rows(snapshots, "sort_position", order=UNITS.grain)


def unit_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unit transfers, renames and reclassifications, flagging reversals and cosmetic changes.

    Each change creates a version. Changes that only revert an earlier one, or only affect case,
    whitespace or Unicode normalisation, usually indicate a data quality issue in the extract.
    """
    return detect_attribute_changes(read_snapshots(spark, data_dir), UNITS)


def units_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full unit dimension as of the last day of each month that has a snapshot.

    Monthly statements can join this by unit and month, without dealing with validity intervals.
    """
    snapshots = read_valid_snapshots(spark, data_dir)
    month_ends = get_distinct_days(
        snapshots.select(F.last_day("snapshot_date").alias("day")), "day"
    )
    active_versions = versions_on(
        read_history(spark, data_dir), month_ends, "as_of_date"
    )
    return active_versions.select(
        "as_of_date", *UNITS.keys, *UNITS.attributes, "valid_from"
    )
