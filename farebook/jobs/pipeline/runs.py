"""Warehouse setup, end-to-end and incremental pipeline runs, and idempotency checks."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import before, period_conditions
from farebook.jobs.common import union_all
from farebook.model import OPEN_PERIOD_START
from farebook.operators.audits import count_row_differences
from farebook.plans.acceptance import validate
from farebook.plans.pipeline import run_silver_and_gold, run_pipeline
from farebook.plans.rollback import roll_back_trips
from farebook.plans.warehouse import CORE_TABLES, FIXED_TABLE_SCHEMAS, Warehouse
from farebook.session import run_concurrently
from farebook.sources.inputs import read_input, create_small_dataframe
from farebook.sources.scratch import materialize


def layer_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new warehouse with the stored dimension and ledger, and list its fixed-schema tables.

    Setup runs again after the tables are populated, to show that it preserves existing rows.
    """
    warehouse = Warehouse(spark)
    warehouse.setup()
    warehouse.units.gold.append(read_input(spark, data_dir, "unit_versions"))
    warehouse.ledger.table.append(read_input(spark, data_dir, "processed_snapshots"))
    warehouse.setup()

    def describe_table(name: str) -> DataFrame:
        table = spark.table(warehouse.table(name).catalog_name)
        return table.select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(table.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    return union_all(map(describe_table, FIXED_TABLE_SCHEMAS))


def landing_to_fact_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived trip and unit files, run every stage, and return the fact table.

    Equivalent to ``farebook run`` on a new warehouse, with the archived file lines as input.
    """
    warehouse = Warehouse(spark)
    run_concurrently(
        spark,
        partial(
            warehouse.trip_landing.replay,
            read_input(spark, data_dir, "trip_file_lines"),
        ),
        partial(
            warehouse.units.landing.replay,
            read_input(spark, data_dir, "unit_file_lines"),
        ),
    )
    run_pipeline(warehouse)
    return warehouse.fact_trips.read()


def scheduled_incremental_runs(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2024, 1, 1), date(2024, 2, 1)),
) -> DataFrame:
    """Run silver and gold incrementally, and return the table row counts after each run.

    The pipeline runs after each of ``cutoffs``, after the last load, and again with no new data.
    """
    records = read_input(spark, data_dir, "daily_trips")
    snapshots = read_input(spark, data_dir, "unit_snapshots")
    warehouse = Warehouse(spark)

    def run_and_count() -> tuple[int, ...]:
        trip_count, fact_count, orphan_count = run_silver_and_gold(warehouse)
        units = warehouse.units.silver.read()
        versions = warehouse.units.gold.read()
        return (
            trip_count,
            *run_concurrently(spark, units.count, versions.count),
            fact_count,
            orphan_count,
        )

    counts = []
    for period in period_conditions("ingested_at", cutoffs):
        _append_to_bronze(warehouse, records.filter(period), snapshots.filter(period))
        counts.append(run_and_count())
    counts.append(run_and_count())
    return create_small_dataframe(
        spark,
        [(run_no, *run_counts) for run_no, run_counts in enumerate(counts, start=1)],
        "run_no int, silver_trips bigint, clean_snapshots bigint, versions bigint, "
        "facts bigint, orphan_facts bigint",
    )


def rerun_diff_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and process all of bronze twice, and diff the stored tables between the two runs.

    Full rows are compared because equal counts could hide regenerated keys or changed end dates.
    The pipeline is idempotent if ``only_first`` and ``only_second`` are 0 for every table.
    """
    records = read_input(spark, data_dir, "daily_trips")
    snapshots = read_input(spark, data_dir, "unit_snapshots")
    warehouse = Warehouse(spark)
    tables = {
        "silver.daily_trips": warehouse.silver_trips,
        "silver.dim_unit": warehouse.units.silver,
        "gold.dim_unit": warehouse.units.gold,
        "gold.fact_trips": warehouse.fact_trips,
        "control.processed_snapshots": warehouse.ledger.table,
    }
    _append_to_bronze(warehouse, records, snapshots)
    run_silver_and_gold(warehouse)
    baselines = run_concurrently(
        spark, *(partial(materialize, table.read()) for table in tables.values())
    )
    _append_to_bronze(warehouse, records, snapshots)
    run_silver_and_gold(warehouse)
    return union_all(
        count_row_differences(baseline, table.read()).select(
            F.lit(name).alias("table_name"), "*"
        )
        for (name, table), baseline in zip(tables.items(), baselines)
    )


def warehouse_acceptance_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    anomalies: str | None = None,
) -> DataFrame:
    """Build a new warehouse from the bronze tables, validate it, and return each check's result.

    Expected anomalies are read from the ``anomalies`` path, or from ``data_dir`` by default. The
    run succeeds only if every row has ``passed``. ``farebook validate`` runs just the checks.
    """
    warehouse = _build_full_warehouse(Warehouse(spark, warehouse_dir), data_dir)
    return validate(warehouse, anomalies or f"{data_dir}/reported_anomalies.parquet")


def warehouse_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = OPEN_PERIOD_START,
) -> DataFrame:
    """Load a new warehouse in two runs, and count table rows via the catalog and as raw Parquet.

    Rows loaded on or after ``cutoff`` restate history. Matching counts show that neither SQL
    queries nor direct file reads return superseded rows.
    """
    records = read_input(spark, data_dir, "daily_trips")
    snapshots = read_input(spark, data_dir, "unit_snapshots")
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.setup()
    for period in period_conditions("ingested_at", [cutoff]):
        _append_to_bronze(warehouse, records.filter(period), snapshots.filter(period))
        run_silver_and_gold(warehouse)

    def get_table_stats(name: str) -> tuple:
        table = warehouse.table(name).catalog_name
        metadata = dict(
            row[:2] for row in spark.sql(f"DESC EXTENDED {table}").collect()
        )
        parquet_rows = spark.read.schema(spark.table(table).schema).parquet(
            metadata["Location"]
        )
        is_partitioned = "# Partition Information" in metadata
        partition_count = (
            spark.sql(f"SHOW PARTITIONS {table}").count() if is_partitioned else None
        )
        return name, spark.table(table).count(), parquet_rows.count(), partition_count

    return create_small_dataframe(
        spark,
        run_concurrently(
            spark, *(partial(get_table_stats, name) for name in CORE_TABLES)
        ),
        "table_name string, rows_by_name bigint, rows_in_folder bigint, date_partitions bigint",
    )


def trip_load_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    loaded_from: date = date(2024, 1, 8),
    loaded_before: date = date(2024, 1, 15),
) -> DataFrame:
    """Build a new warehouse, roll back the trip loads in a period, and return the affected trips.

    This simulates ``farebook withdraw``. A trip is 'replaced' if a record from another load takes
    its place, and 'removed' otherwise.
    """
    warehouse = _build_full_warehouse(Warehouse(spark, warehouse_dir), data_dir)
    period = ~before("ingested_at", loaded_from) & before("ingested_at", loaded_before)
    return roll_back_trips(warehouse, period)


def _build_full_warehouse(warehouse: Warehouse, data_dir: str) -> Warehouse:
    read = partial(read_input, warehouse.spark, data_dir)
    _append_to_bronze(warehouse, read("daily_trips"), read("unit_snapshots"))
    run_silver_and_gold(warehouse)
    return warehouse


def _append_to_bronze(
    warehouse: Warehouse, records: DataFrame, snapshots: DataFrame
) -> None:
    run_concurrently(
        warehouse.spark,
        partial(warehouse.bronze_trips.append, records),
        partial(warehouse.units.bronze.append, snapshots),
    )
