"""The pipeline stages from landed files to the fact table.

::

    trip files -> ingest_trips ---> merge_trips -------------------------+
                                                                         +-> update_fact
    unit files -> load_snapshots -> clean_dimensions -> update_histories +

Staff and cost centre extracts go through the same stages as unit extracts, if the warehouse has
landing folders for them.

Each stage reads and writes persisted tables. Stages are idempotent and can run independently, so
rerun the pipeline to recover from any failure.
"""

from collections.abc import Callable
from functools import partial

from farebook.model import TRIP_FIELDS
from farebook.plans.fact import build_fact, refresh_fact
from farebook.plans.reconciliation import FactCounts, reconcile, require_unique_trips
from farebook.plans.warehouse import Warehouse
from farebook.session import run_concurrently
from farebook.streaming.ingest import Inference, ingest_csv
from farebook.streaming.trip_sinks import SilverTripSink


def run_pipeline(
    warehouse: Warehouse, inference: Inference | None = None
) -> FactCounts:
    """Set up the warehouse and run all stages, from the landing folders to the fact table."""
    warehouse.setup()
    load_trips = partial(ingest_trips, warehouse, inference)
    run_concurrently(warehouse.spark, load_trips, *_get_snapshot_loaders(warehouse))
    return run_silver_and_gold(warehouse)


def run_silver_and_gold(warehouse: Warehouse) -> FactCounts:
    """Run the silver and gold stages, regardless of which loader populated bronze."""

    def update_dimensions() -> None:
        clean_dimensions(warehouse)
        update_histories(warehouse)

    run_concurrently(
        warehouse.spark, partial(merge_trips, warehouse), update_dimensions
    )
    return update_fact(warehouse)


def ingest_trips(warehouse: Warehouse, inference: Inference | None = None) -> None:
    """Append trip files that have not been ingested yet to bronze.

    Extra columns are read as strings, unless a saved schema provides a safe type or
    ``inference`` finds one.
    """
    column_types = dict(TRIP_FIELDS)
    if warehouse.trip_schema.exists():
        safe_types = warehouse.trip_schema.read().filter(
            "zero_padded = 0 AND final_type != 'string'"
        )
        for name, dtype in sorted(
            safe_types.select("column_name", "final_type").collect()
        ):
            column_types.setdefault(
                name, "timestamp_ntz" if dtype == "timestamp" else dtype
            )
    checkpoint = warehouse.progress("bronze_trips", warehouse.bronze_trips)
    ingest_csv(
        warehouse.trip_landing,
        warehouse.bronze_trips,
        checkpoint,
        column_types,
        inference,
    )


def load_snapshots(warehouse: Warehouse) -> None:
    """Append landed extract rows to bronze, skipping key and date pairs already loaded."""
    for load in _get_snapshot_loaders(warehouse):
        load()


def merge_trips(warehouse: Warehouse) -> None:
    """Insert new trips from unprocessed bronze rows into silver, keeping each id's first record."""
    sink = SilverTripSink(warehouse.silver_trips, warehouse.keyless_trips)
    checkpoint = warehouse.progress("silver_trips", sink.silver, sink.rejects)
    sink.catch_up(warehouse.bronze_trips, checkpoint)


def clean_dimensions(warehouse: Warehouse) -> None:
    """Overwrite each silver dimension with the latest valid bronze row per key and date."""
    for feed in warehouse.feeds.values():
        if feed.bronze.exists():
            feed.refresh_silver()


def update_histories(warehouse: Warehouse) -> None:
    """Sync each dimension's history with its silver snapshots.

    Updates run sequentially because the shared ledger does not support concurrent writers.
    """
    for feed in warehouse.feeds.values():
        if feed.silver.exists():
            feed.update_history()


def update_fact(warehouse: Warehouse) -> FactCounts:
    """Refresh the fact table's stale partitions and reconcile it with silver.

    A duplicate trip in either table fails the run before it is published to the fact table.
    """
    trips = warehouse.silver_trips.read()
    fact = warehouse.fact_trips
    update = refresh_fact if fact.exists() else build_fact
    update(trips, warehouse.units.gold.read(), fact, gate=require_unique_trips)
    return reconcile(trips, fact.read())


def _get_snapshot_loaders(warehouse: Warehouse) -> list[Callable[[], None]]:
    return [feed.load for feed in warehouse.feeds.values() if feed.landing.exists()]
