"""Build silver units and quarantine invalid snapshot rows."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.model import UNITS
from farebook.operators.joins import splittable_join
from farebook.operators.validation import split_required
from farebook.plans.feed import report_rejects
from farebook.plans.live import LiveTables
from farebook.plans.warehouse import Warehouse
from farebook.sources.inputs import read_input
from farebook.sources.scratch import scratch_path
from farebook.streaming.backfill import replay_periods
from farebook.streaming.runner import drain


def silver_units_clean(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite silver units with the latest valid row for each unit and snapshot date.

    Rows missing a required field are counted in the log and do not fail the job, so one bad row
    cannot block the dimension load.
    """
    units = Warehouse(spark, warehouse_dir).units
    units.clean(read_input(spark, data_dir, "unit_snapshots"))
    return units.silver.read()


def silver_units_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 1, 1), date(2024, 2, 1)),
) -> DataFrame:
    """Clean and upsert new bronze rows into ``silver.live_dim_unit``, and return the run log.

    Use this instead of ``silver_units_clean`` once there are too many extracts for a full refresh.
    It runs after each of ``cutoffs`` and after the last load. The log records what each run read,
    rejected and merged per date.
    """
    sink = LiveTables(Warehouse(spark, warehouse_dir)).clean_units
    checkpoint = scratch_path(spark, "progress")
    feeds = replay_periods(read_input(spark, data_dir, "unit_snapshots"), cutoffs)
    for run_no, feed in enumerate(feeds, start=1):
        drain(feed.read_stream(), checkpoint, replace(sink, run_no=run_no))
    return sink.log.read()


def unit_snapshot_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine unit rows that are missing a required field.

    ``has_valid_copy`` distinguishes harmless rejects from those that leave a gap in a snapshot.
    """
    bronze = read_input(spark, data_dir, "unit_snapshots")
    valid, rejected = split_required(bronze, UNITS.required)
    valid_keys = valid.select(
        *UNITS.grain, F.lit(True).alias("has_valid_copy")
    ).distinct()
    quarantine = Warehouse(spark, warehouse_dir).table("silver.quarantined_units")
    quarantine.replace(
        splittable_join(rejected, valid_keys, UNITS.grain).fillna(
            {"has_valid_copy": False}
        )
    )
    report_rejects(bronze, UNITS)
    return quarantine.read().select(
        "record_id", *UNITS.grain, "source_file", "missing_columns", "has_valid_copy"
    )
