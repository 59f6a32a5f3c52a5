"""Input readers and transformations shared across jobs.

If the pipeline has already refined a warehouse, trips, clean snapshots and dimension versions are
read from its silver and gold tables. Reports then avoid deduplicating bronze and rebuilding history,
and stay consistent with the fact table. For other data directories, they are computed from bronze.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.money import as_money, money_subtotal
from farebook.model import (
    COST_CENTERS,
    STAFF,
    TRIP_FIELDS,
    UNIT_FIELDS,
    UNITS,
    Dimension,
)
from farebook.operators.dedup import keep_latest
from farebook.operators.history import (
    build_history,
    clean_snapshots,
    get_latest_snapshots,
    version_columns,
)
from farebook.operators.trips import first_copies, with_unit_version
from farebook.operators.validation import split_required
from farebook.plans.feed import SnapshotFeed
from farebook.plans.warehouse import Warehouse
from farebook.sources.csv_files import LINE_ORDER, CsvFiles
from farebook.sources.inputs import read_input
from farebook.sources.landing import Landing
from farebook.sources.scratch import materialize

SNAPSHOT_INPUTS = {
    UNITS: "unit_snapshots",
    STAFF: "employee_snapshots",
    COST_CENTERS: "cost_center_snapshots",
}


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated trips with ``event_date``, keeping the first ingested record per trip."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.is_refined():
        columns = [
            "record_id",
            *TRIP_FIELDS,
            "ingested_at",
            "source_file",
            "event_date",
        ]
        return warehouse.silver_trips.read().select(*columns)
    return first_copies(read_input(spark, data_dir, "daily_trips"))


def read_valid_snapshots(
    spark: SparkSession, data_dir: str, dimension: Dimension = UNITS
) -> DataFrame:
    """Read a dimension's snapshot rows that have all required fields, without deduplicating."""
    bronze_df = read_input(spark, data_dir, SNAPSHOT_INPUTS[dimension])
    return split_required(bronze_df, dimension.required).valid


def read_snapshots(
    spark: SparkSession, data_dir: str, dimension: Dimension = UNITS
) -> DataFrame:
    """Read the keys, attributes and dates of a dimension's clean snapshots."""
    if feed := _get_refined_feed(spark, data_dir, dimension):
        df = feed.silver.read()
    else:
        df = clean_snapshots(
            read_input(spark, data_dir, SNAPSHOT_INPUTS[dimension]), dimension
        )
    return df.select(*dimension.keys, *dimension.attributes, "snapshot_date")


def read_history(
    spark: SparkSession, data_dir: str, dimension: Dimension = UNITS
) -> DataFrame:
    """Return the SCD Type 2 history derived from all snapshots of a dimension."""
    if feed := _get_refined_feed(spark, data_dir, dimension):
        return feed.gold.read().select(*version_columns(dimension))
    return build_history(read_snapshots(spark, data_dir, dimension), dimension)


def read_latest_snapshots(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Read the latest clean snapshot for each key of a dimension."""
    return get_latest_snapshots(
        read_input(spark, data_dir, SNAPSHOT_INPUTS[dimension]), dimension
    )


def read_trip_files(
    spark: SparkSession, data_dir: str, unloaded_only: bool = False
) -> CsvFiles:
    """Read trip files from the warehouse's landing directory, falling back to the line archive.

    With ``unloaded_only``, landing files are limited to those the next run will ingest.
    """
    landing = Warehouse(spark, data_dir).trip_landing
    if unloaded_only and landing.exists():
        return landing.read_unloaded(read_input(spark, data_dir, "daily_trips"))
    return _read_landed_files(landing, data_dir, "trip_file_lines")


def read_landed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the last valid row per unit and date from the landed extracts, ingested or not."""
    files = _read_landed_files(
        Warehouse(spark, data_dir).units.landing, data_dir, "unit_file_lines"
    )
    # Materialize first to avoid re-parsing the line for every predicate on a field.
    parsed_df = materialize(files.by_position(UNIT_FIELDS).drop("record_id"))
    return keep_latest(
        split_required(parsed_df, UNITS.required).valid, UNITS.grain, LINE_ORDER
    )


def spend_by(trips_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate the trip count (``trips``) and fare subtotal (``fare``) per group."""
    return trips_df.groupBy(*group_cols).agg(
        F.count("*").alias("trips"),
        money_subtotal(as_money(F.col("fare_value"))).alias("fare"),
    )


def daily_spend(
    trips_df: DataFrame, versions_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Aggregate spend by unit and day, then join ``columns`` from the unit version valid that day.

    Pre-aggregating to one row per unit and day prevents high-volume units from skewing the join.
    """
    daily_df = spend_by(trips_df, ["unit_code", "event_date"])
    return with_unit_version(daily_df, versions_df, columns, hot_keys=False)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _read_landed_files(landing: Landing, data_dir: str, archive_table: str) -> CsvFiles:
    if landing.exists():
        return landing.read_files()
    return CsvFiles.from_archive(read_input(landing.spark, data_dir, archive_table))


def _get_refined_feed(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> SnapshotFeed | None:
    warehouse = Warehouse(spark, data_dir)
    feed = warehouse.feeds[dimension]
    return feed if warehouse.is_refined() and feed.gold.exists() else None
