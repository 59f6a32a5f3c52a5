"""Backfill the live tables by replaying bronze through their streaming sinks in load order."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farebook.plans.live import LiveTables
from farebook.plans.warehouse import Warehouse
from farebook.sources.inputs import read_input
from farebook.sources.table import Table
from farebook.streaming.backfill import replay_loads


def stream_fact_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the live fact table, attributing trips using the unit snapshots known at load time.

    Late-arriving snapshots never update existing rows; ``live_fact_corrections`` returns the
    transfers needed to account for them.
    """
    snapshot_table = Table.scratch(spark, "snapshots")
    sink = replace(
        LiveTables(Warehouse(spark, warehouse_dir)).fact, snapshots=snapshot_table
    )
    replay_loads(
        read_input(spark, data_dir, "daily_trips").select(*sink.COLUMNS),
        sink,
        alongside=[(read_input(spark, data_dir, "unit_snapshots"), snapshot_table)],
    )
    return sink.fact.read()


def stream_daily_unit_spend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain running spend totals per day and unit, counting each trip exactly once.

    A late-arriving trip updates the total for its event date. Later duplicates are ignored.
    """
    sink = LiveTables(Warehouse(spark, warehouse_dir)).daily_spend
    replay_loads(read_input(spark, data_dir, "daily_trips").select(*sink.COLUMNS), sink)
    return sink.totals.read()


def stream_unit_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the unit dimension, handling late, out-of-order and corrected snapshot rows.

    After every batch, each unit has a contiguous version history. ``last_confirmed`` is the latest
    snapshot that matched a version.
    """
    sink = LiveTables(Warehouse(spark, warehouse_dir)).unit_history
    replay_loads(read_input(spark, data_dir, "unit_snapshots"), sink)
    return sink.versions.read().drop("key_bucket")


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, duplicate, null-key and late rows in each load.

    A load is all rows with the same ``ingested_at``. These metrics reveal resent or malformed files
    at ingestion, before anyone reads a report.
    """
    sink = LiveTables(Warehouse(spark)).load_monitor
    replay_loads(read_input(spark, data_dir, "daily_trips").select(*sink.COLUMNS), sink)
    return sink.metrics.read().drop("load_date")
