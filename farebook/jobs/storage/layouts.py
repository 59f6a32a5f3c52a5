"""Compact the trip table and compare storage layouts."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.money import as_money, money_total
from farebook.jobs.common import read_trips, union_all
from farebook.model import RECORD_ORDER
from farebook.operators.joins import splittable_join
from farebook.operators.layout import (
    bytes_per_row,
    compact,
    estimate_lookup_cost,
    estimate_file_ranges,
    value_ranks,
    with_z_order,
)
from farebook.operators.ordering import number_rows
from farebook.operators.trips import first_copies
from farebook.session import run_concurrently
from farebook.sources.inputs import read_input, create_small_dataframe
from farebook.sources.scratch import materialize
from farebook.sources.table import Table

# About 128 MB of trips in Parquet.
ROWS_PER_FILE = 2_500_000

LOOKUP_COLUMNS = ("event_date", "unit_code", "trip_uuid")

# Candidate layouts as (optional partition column, sort order across files).
LAYOUTS = {
    "arrival_order": (None, RECORD_ORDER),
    "date_partitions_by_unit": ("event_date", ("event_date", "unit_code", "trip_uuid")),
    "by_unit_then_date": (None, ("unit_code", "event_date", "trip_uuid")),
    "z_order_of_date_and_unit": (None, ("z_order", "trip_uuid")),
    "by_trip_id": (None, ("trip_uuid",)),
}


def trip_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a trip table that has separate files for every load, clustering each day by unit.

    Returns daily totals from the compacted table, with file counts before and after compaction.
    """
    table = Table.scratch(spark, "trips", partition_by="event_date")
    table.append(
        _partition_trips_by_load(read_input(spark, data_dir, "daily_trips")),
        arranged=True,
    )
    file_counts = create_small_dataframe(
        spark,
        compact(table, cluster_by=["unit_code", "trip_uuid"]),
        "event_date date, files_before bigint, files_after bigint",
    )
    daily_totals = (
        table.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("unit_code").alias("units"),
            money_total(as_money(F.col("fare_value"))).alias("fare_total"),
        )
    )
    return splittable_join(daily_totals, file_counts, ["event_date"], null_safe=True)


def trip_layout_evaluation(
    spark: SparkSession, data_dir: str, min_files: int = 16
) -> DataFrame:
    """Estimate the read cost of trip point lookups for each layout in ``LAYOUTS``.

    Returns one row per layout and ``lookup_column``. Costs are averaged over all values of that
    column, assuming file skipping based on min/max statistics. ``layout_rank`` is 1 for the layout
    that reads the fewest bytes.

    File ranges are derived from the key columns of all trips, and file sizes from the measured
    size of a bronze row. Estimates use at least ``min_files`` files, since a small table would
    otherwise have no files to skip under any layout.
    """
    trips = materialize(
        read_trips(spark, data_dir).select(*LOOKUP_COLUMNS, *RECORD_ORDER)
    )
    row_bytes = bytes_per_row(read_input(spark, data_dir, "daily_trips"))
    n_files = max(min_files, ceil(trips.count() / ROWS_PER_FILE))
    rank_dfs = run_concurrently(
        spark, *(partial(value_ranks, trips, name) for name in LOOKUP_COLUMNS)
    )
    ranks = dict(zip(LOOKUP_COLUMNS, rank_dfs))
    z_order_ranks = {name: ranks[name] for name in ("event_date", "unit_code")}

    def estimate_layout_ranges(layout: str) -> DataFrame:
        partition_by, order = LAYOUTS[layout]
        df = (
            with_z_order(trips, z_order_ranks, "z_order")
            if "z_order" in order
            else trips
        )
        ranges = estimate_file_ranges(
            df, LOOKUP_COLUMNS, order, n_files, row_bytes, partition_by
        )
        return ranges.withColumn("layout", F.lit(layout))

    ranges = materialize(union_all(map(estimate_layout_ranges, LAYOUTS)))
    costs = union_all(
        estimate_lookup_cost(ranges, name, ranks[name], by="layout").withColumn(
            "lookup_column", F.lit(name)
        )
        for name in LOOKUP_COLUMNS
    )
    return costs.selectExpr(
        "layout",
        "lookup_column",
        "table_files",
        "table_bytes",
        "mean_files_read",
        "mean_bytes_read",
        "mean_bytes_read / table_bytes AS share_read",
        "rank() OVER (PARTITION BY lookup_column ORDER BY mean_bytes_read) AS layout_rank",
    )


def _partition_trips_by_load(bronze: DataFrame) -> DataFrame:
    """Repartition trips by load so that one write reproduces the file layout of daily appends.

    Loads never share a partition, and each load's partition count scales with its size.
    """
    loads = bronze.groupBy("ingested_at").agg(
        F.ceil(F.count("*") / ROWS_PER_FILE).alias("width")
    )
    load_splits = loads.selectExpr("*", "explode(sequence(1, width)) AS share")
    tasks = number_rows(load_splits, "task", ["ingested_at", "share"], start=0)
    trips = first_copies(bronze)
    joined = splittable_join(trips, tasks.filter("share = 1"), ["ingested_at"])
    task_id = F.col("task") + F.pmod(F.xxhash64("trip_uuid"), "width")
    return joined.repartitionById(max(1, tasks.count()), task_id.cast("int")).select(
        *trips.columns
    )
