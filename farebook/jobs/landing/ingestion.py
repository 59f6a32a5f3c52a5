"""Backfills that replay archived files through the landing folders into bronze."""

from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import period_conditions
from farebook.model import TRIP_FIELDS, UNIT_FIELDS
from farebook.plans.pipeline import ingest_trips, merge_trips
from farebook.plans.warehouse import Warehouse
from farebook.sources.csv_files import stored_columns
from farebook.sources.inputs import read_input, create_small_dataframe
from farebook.sources.landing import Landing, with_file_arrival
from farebook.streaming.ingest import Inference, ingest_csv


def bronze_trips_ingest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = (date(2024, 1, 15),)
) -> DataFrame:
    """Ingest the archived trip files incrementally and return every row with its source file.

    Ingestion runs at each of ``cutoffs`` and after the last file. Each run reads only new files.
    """
    warehouse = Warehouse(spark)
    archive = read_input(spark, data_dir, "trip_file_lines")
    for _ in _land_files_by_period(archive, warehouse.trip_landing, cutoffs):
        ingest_trips(warehouse)
    return warehouse.bronze_trips.read().select(*TRIP_FIELDS, "source_file")


def bronze_units_load(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = (date(2024, 1, 15),)
) -> DataFrame:
    """Load the archived unit extracts, appending only (unit, date) keys not already in bronze.

    Returns bronze with the ``load_no`` that added each row. A final load with no new files shows
    that the load is idempotent.
    """
    warehouse = Warehouse(spark)
    archive = read_input(spark, data_dir, "unit_file_lines")
    for load_no in _land_files_by_period(archive, warehouse.units.landing, cutoffs):
        warehouse.units.load(load_no=F.lit(load_no))
    warehouse.units.load(load_no=F.lit(len(cutoffs) + 2))
    return warehouse.units.bronze.read().select(*UNIT_FIELDS, "source_file", "load_no")


def trip_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2024, 1, 10), date(2024, 1, 24)),
) -> DataFrame:
    """Evolve the bronze and silver schemas as later trip files add columns, without reloading.

    Returns each silver trip's value in each added column, and the run that added the column.
    """
    warehouse = Warehouse(spark)
    archive = read_input(spark, data_dir, "trip_file_lines")
    added_in_run = {}
    for run_no in _land_files_by_period(archive, warehouse.trip_landing, cutoffs):
        ingest_trips(warehouse)
        merge_trips(warehouse)
        for column in stored_columns(warehouse.silver_trips.schema):
            if column.header not in TRIP_FIELDS:
                added_in_run.setdefault(column, run_no)
    added_values = F.array(
        *(
            F.struct(
                F.lit(column.header), F.col(column.name).alias("value"), F.lit(run_no)
            )
            for column, run_no in added_in_run.items()
        )
    ).cast(
        "array<struct<column_name: string, column_value: string, added_in_run: int>>"
    )
    return warehouse.silver_trips.read().select("trip_uuid", F.inline(added_values))


def inferred_types_ingest(
    spark: SparkSession,
    data_dir: str,
    text_columns: Sequence[str] = ("unit_code", "project_code"),
    cutoffs: Sequence[date] = (date(2023, 12, 25), date(2024, 1, 24)),
) -> DataFrame:
    """Ingest the archived trip files with schema inference and profile the resulting columns.

    A column's type is inferred in the first run that contains it and never changes. Only
    ``text_columns`` skip inference. ``rescued_count`` is the number of later values that did not
    match the type and were kept as strings in ``rescued_values``.
    """
    warehouse = Warehouse(spark)
    landing = warehouse.trip_landing
    bronze = warehouse.bronze_trips
    progress = warehouse.progress("bronze_trips", bronze)
    added_in_run = {}
    for run_no in _land_files_by_period(
        read_input(spark, data_dir, "trip_file_lines"), landing, cutoffs
    ):
        ingest_csv(
            landing, bronze, progress, {}, Inference(text_columns, keep_zeros=False)
        )
        for column in stored_columns(bronze.schema):
            added_in_run.setdefault(column, run_no)
    trips = bronze.read()
    row_count, *value_counts = trips.agg(
        F.count("*"), *(F.count(col.name) for col in added_in_run)
    ).first()
    rescued_by_column = (
        trips.select(F.inline("rescued_values")).groupBy("column_name").count()
    )
    rescued = Counter(dict(rescued_by_column.collect()))
    return create_small_dataframe(
        spark,
        [
            (
                col.header,
                col.kind.removesuffix("_ntz"),
                run_no,
                row_count,
                value_count,
                rescued[col.header],
            )
            for (col, run_no), value_count in zip(added_in_run.items(), value_counts)
        ],
        "column_name string, stored_type string, added_in_run int, row_count bigint, "
        "value_count bigint, rescued_count bigint",
    )


def _land_files_by_period(
    archive: DataFrame, landing: Landing, cutoffs: Sequence[date]
) -> Iterator[int]:
    """Replay files into the landing zone one period at a time, yielding its 1-based number."""
    lines = with_file_arrival(archive)
    for period_no, in_period in enumerate(
        period_conditions("arrived_at", cutoffs), start=1
    ):
        landing.replay(lines.filter(in_period))
        yield period_no
