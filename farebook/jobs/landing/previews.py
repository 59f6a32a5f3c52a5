"""Dry runs that preview which landed rows a load would add and which it would skip."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import before
from farebook.functions.money import as_money, money_total
from farebook.functions.rows import any_null, concat_matching_labels
from farebook.jobs.common import (
    read_landed_units,
    read_trip_files,
    read_valid_snapshots,
)
from farebook.model import OPEN_PERIOD_START, RECORD_ORDER, TRIP_FIELDS, TRIP_KEY, UNITS
from farebook.operators.dedup import keep_first, keep_latest
from farebook.operators.joins import keyed_join, prefilter_by_keys, splittable_join
from farebook.operators.trips import with_event_date
from farebook.sources.csv_files import LINE_ORDER, CsvColumn
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize

_PREVIEW_COLUMNS = ("trip_uuid", "pickup_datetime", "unit_code", "fare_value")


def trip_load_preview(
    spark: SparkSession,
    data_dir: str,
    open_from: date = OPEN_PERIOD_START,
    unloaded_only: bool = False,
) -> DataFrame:
    """Return the trip count and fare total that each landed file would add to the fact table.

    Use this to hold back files that would create orphan trips or change the closed period before
    ``open_from``. Unit extracts that the same run will load are taken into account. A line is a
    duplicate if its id is already in bronze or on an earlier landed line. Files without data lines
    are excluded.
    """
    columns = [
        CsvColumn.for_header(name, TRIP_FIELDS[name]) for name in _PREVIEW_COLUMNS
    ]
    parsed = read_trip_files(spark, data_dir, unloaded_only).bind(columns)
    lines = materialize(parsed.select(*_PREVIEW_COLUMNS, *LINE_ORDER))
    keyed_lines = lines.dropna(subset=TRIP_KEY)
    bronze = read_input(spark, data_dir, "daily_trips").select(*TRIP_KEY)
    loaded_keys = prefilter_by_keys(
        bronze, keyed_lines, TRIP_KEY, lines.count()
    ).distinct()
    new_trips = keyed_join(
        keep_first(keyed_lines, TRIP_KEY, LINE_ORDER),
        loaded_keys,
        TRIP_KEY,
        "left_anti",
    )
    start_dates = _get_unit_start_dates(spark, data_dir)
    is_effective = F.col("valid_from") <= F.col("event_date")
    new_trip_stats = (
        splittable_join(
            with_event_date(new_trips), start_dates, UNITS.keys, condition=is_effective
        )
        .groupBy("source_file")
        .agg(
            F.count("*").alias("new_trips"),
            money_total(as_money(F.col("fare_value"))).alias("new_fare"),
            F.count_if(F.isnull("valid_from")).alias("orphan_trips"),
            F.count_if(before("event_date", open_from)).alias("closed_period_trips"),
        )
    )
    return (
        lines.groupBy("source_file")
        .agg(F.count("*").alias("data_lines"), F.count("trip_uuid").alias("keyed"))
        .join(new_trip_stats, "source_file", "left")
        .fillna(0)
        .selectExpr(
            "source_file",
            "data_lines",
            "data_lines - keyed AS keyless_lines",
            "keyed - new_trips AS repeated_lines",
            *new_trip_stats.drop("source_file").columns,
        )
    )


def ignored_unit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed unit lines that the load skips even though they differ from bronze.

    Bronze accepts each unit and date from only one load, even if that row was invalid. In that case
    ``fills_gap`` is true; otherwise the line conflicts with the row used to build the dimension.
    """
    snapshots = read_input(spark, data_dir, "unit_snapshots").withColumn(
        "is_valid", ~any_null(UNITS.required)
    )
    existing = keep_latest(snapshots, UNITS.grain, ["is_valid", *RECORD_ORDER]).select(
        *UNITS.grain, F.struct("record_id", "is_valid", *UNITS.attributes).alias("held")
    )
    changed = {name: ~F.equal_null(name, f"held.{name}") for name in UNITS.attributes}
    return (
        keyed_join(read_landed_units(spark, data_dir), existing, UNITS.grain, "inner")
        .select(
            *UNITS.grain,
            "source_file",
            "line_no",
            F.col("held.record_id").alias("held_record_id"),
            concat_matching_labels(changed).alias("changed_columns"),
            (~F.col("held.is_valid")).alias("fills_gap"),
        )
        .filter(F.col("changed_columns") != "")
    )


def _get_unit_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest ``valid_from`` each unit will have once landed extracts are loaded."""
    loaded_keys = read_input(spark, data_dir, "unit_snapshots").select(*UNITS.grain)
    new_keys = (
        read_landed_units(spark, data_dir)
        .select(*UNITS.grain)
        .subtract(loaded_keys.distinct())
    )
    dates = read_valid_snapshots(spark, data_dir).select(*UNITS.grain).union(new_keys)
    return dates.groupBy(*UNITS.keys).agg(F.min("snapshot_date").alias("valid_from"))
