"""Live tables, streamed directly from bronze without waiting for the silver and gold stages."""

from functools import partial

from pyspark.sql import DataFrame

from farebook.model import UNITS
from farebook.plans.warehouse import Warehouse
from farebook.session import run_concurrently
from farebook.sources.table import Table
from farebook.streaming.history_sink import HistorySink, SnapshotMergeSink
from farebook.streaming.runner import BatchSink, drain
from farebook.streaming.trip_sinks import DailySpendSink, LiveFactSink, LoadMonitorSink


class LiveTables:
    """The streaming sinks that maintain a warehouse's live tables."""

    def __init__(self, warehouse: Warehouse):
        table = warehouse.table
        self.warehouse = warehouse
        self.fact = LiveFactSink(
            fact=table("gold.live_fact_trips", partition_by="event_date"),
            snapshots=warehouse.units.bronze,
        )
        self.daily_spend = DailySpendSink(
            counted=table("control.counted_trips", partition_by="event_date"),
            totals=table("gold.daily_unit_spend", partition_by="event_date"),
        )
        self.load_monitor = LoadMonitorSink(
            first_loads=table("control.first_loads", partition_by="load_date"),
            file_counts=table("control.load_file_counts", partition_by="load_date"),
            metrics=table("control.load_metrics", partition_by="load_date"),
        )
        self.unit_history = HistorySink(
            dimension=UNITS,
            accepted=table("control.accepted_unit_rows", partition_by="key_bucket"),
            versions=table("gold.live_dim_unit", partition_by="key_bucket"),
        )
        self.clean_units = SnapshotMergeSink(
            dimension=UNITS,
            silver=table("silver.live_dim_unit", partition_by="snapshot_date"),
            log=table("control.unit_merges", partition_by="run_no"),
        )

    def update(self) -> None:
        """Run each sink on the bronze rows it has not processed yet."""
        warehouse = self.warehouse
        trips = warehouse.bronze_trips.read_stream()
        snapshots = warehouse.units.bronze.read_stream()

        def make_task(
            name: str, stream: DataFrame, sink: BatchSink, *targets: Table
        ) -> partial:
            return partial(drain, stream, warehouse.progress(name, *targets), sink)

        fact, spend = self.fact, self.daily_spend
        monitor = self.load_monitor
        history = self.unit_history
        clean_units = self.clean_units
        monitor_tables = (monitor.first_loads, monitor.file_counts, monitor.metrics)
        run_concurrently(
            warehouse.spark,
            make_task("live_fact", trips.select(*fact.COLUMNS), fact, fact.fact),
            make_task(
                "daily_spend",
                trips.select(*spend.COLUMNS),
                spend,
                spend.counted,
                spend.totals,
            ),
            make_task(
                "load_monitor", trips.select(*monitor.COLUMNS), monitor, *monitor_tables
            ),
            make_task(
                "live_unit_history",
                snapshots,
                history,
                history.accepted,
                history.versions,
            ),
            make_task(
                "live_clean_units",
                snapshots,
                clean_units,
                clean_units.silver,
                clean_units.log,
            ),
        )
