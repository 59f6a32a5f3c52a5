"""Jobs that build, incrementally update and recover the stored dimensions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.dates import before
from farebook.jobs.common import (
    read_history,
    read_snapshots,
    read_valid_snapshots,
    union_all,
)
from farebook.model import STAFF, UNITS
from farebook.operators.history import (
    clean_snapshots,
    repair_history,
    version_columns,
    version_key,
)
from farebook.plans.warehouse import Warehouse
from farebook.session import run_concurrently
from farebook.sources.inputs import read_input
from farebook.sources.scratch import materialize


def gold_unit_history_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 unit dimension from snapshots not yet recorded in the ledger.

    The job is idempotent: a rerun on the same warehouse finds nothing pending and writes nothing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.declare_tables()
    _apply_pending(warehouse, read_valid_snapshots(spark, data_dir))
    return warehouse.units.gold.read()


def gold_unit_history_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every pending snapshot to a copy of the stored dimension, and return all versions.

    ``stored_sk`` holds the surrogate key of existing versions and is null for new ones.
    """
    warehouse = _copy_stored_state(spark, data_dir)
    _apply_pending(warehouse, read_valid_snapshots(spark, data_dir))
    versions_df = _with_stored_state(warehouse.units.gold.read(), data_dir)
    return versions_df.select("sk_unit", "stored_sk", *version_columns(UNITS))


def unit_history_apply_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the oldest pending snapshot to a copy of the stored dimension.

    Returns the affected versions, with ``merge_action`` set to 'expire' or 'open'.
    """
    warehouse = _copy_stored_state(spark, data_dir)
    _apply_pending(warehouse, read_valid_snapshots(spark, data_dir), max_dates=1)
    return (
        _with_stored_state(warehouse.units.gold.read(), data_dir)
        .filter("stored_sk IS NULL OR (was_current AND NOT is_current)")
        .selectExpr(
            "unit_code",
            "if(stored_sk IS NULL, 'open', 'expire') AS merge_action",
            "sk_unit",
            "stored_sk",
            *UNITS.attributes,
            "valid_from",
            "valid_to",
            "is_current",
        )
    )


def unit_history_crash_resume(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: date = date(2024, 1, 1),
    crash_cutoff: date = date(2024, 2, 1),
) -> DataFrame:
    """Simulate two dimension load failures and count the versions and ledger entries after recovery.

    The second of four runs writes its versions but not its ledger entries, and the ledger is lost
    before the fourth. The counts per snapshot date must match those of a single successful run.
    """
    warehouse = Warehouse(spark)
    warehouse.declare_tables()
    history = warehouse.units.history
    snapshots_df = _materialize_snapshots(spark, data_dir)
    history.catch_up(snapshots_df.filter(before("snapshot_date", first_cutoff)))
    history.extend(snapshots_df.filter(before("snapshot_date", crash_cutoff)))
    history.catch_up(snapshots_df)
    warehouse.ledger.forget(UNITS.source)
    history.catch_up(snapshots_df)

    versions_df = warehouse.units.gold.read()
    event_dfs = [
        versions_df.selectExpr("valid_from AS snapshot_date", "1 AS opened"),
        versions_df.selectExpr("valid_to + 1 AS snapshot_date", "1 AS closed").dropna(),
        warehouse.ledger.entries().selectExpr("snapshot_date", "1 AS recorded"),
    ]
    return (
        union_all(event_dfs)
        .groupBy("snapshot_date")
        .agg(
            F.count("opened").alias("versions_opened"),
            F.count("closed").alias("versions_closed"),
            F.count("recorded").alias("ledger_entries"),
        )
    )


def ledger_reset_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the unit dimension's entries in a copy of the ledger and rebuild the dimension in full.

    Returns the ledger. Entries from other sources retain their timestamp as ``kept_processed_at``,
    and new entries report the ``versions_opened`` count for their date.
    """
    warehouse = Warehouse(spark)
    warehouse.ledger.table.replace(read_input(spark, data_dir, "processed_snapshots"))
    warehouse.units.history.rebuild(_materialize_snapshots(spark, data_dir))
    counts_df = (
        warehouse.units.gold.read()
        .groupBy(F.col("valid_from").alias("snapshot_date"))
        .count()
    )
    is_new = F.col("source_table").eqNullSafe(UNITS.source)
    return (
        warehouse.ledger.entries()
        .join(counts_df, "snapshot_date", "left")
        .select(
            "snapshot_date",
            "source_table",
            F.when(~is_new, F.col("processed_at")).alias("kept_processed_at"),
            F.when(is_new, F.coalesce("count", F.lit(0))).alias("versions_opened"),
        )
    )


def late_snapshot_restatement(
    spark: SparkSession, data_dir: str, grace_days: int = 7
) -> DataFrame:
    """Restate unit history for rows ingested more than ``grace_days`` after their snapshot date.

    Builds the history without the late-arriving rows, restates it with them, and returns the
    versions that were 'added', 'removed' or 'altered'.
    """
    bronze_df = read_input(spark, data_dir, "unit_snapshots").drop("source_file")
    is_on_time = F.datediff(F.to_date("ingested_at"), "snapshot_date") <= grace_days
    history = Warehouse(spark).units.history
    history.restate(materialize(clean_snapshots(bronze_df.filter(is_on_time), UNITS)))
    return history.restate(materialize(clean_snapshots(bronze_df, UNITS))).selectExpr(
        "unit_code",
        "valid_from",
        "change_kind",
        "old.valid_to AS old_valid_to",
        "new.valid_to AS new_valid_to",
        "old.cost_center AS old_cost_center",
        "new.cost_center AS new_cost_center",
    )


def unit_history_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair the stored dimension so each unit has contiguous, non-overlapping versions.

    Writes the result to ``gold.dim_unit_repaired`` and rejected rows to ``gold.dim_unit_set_aside``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    repaired_df, rejected_df = repair_history(
        read_input(spark, data_dir, "unit_versions"), UNITS
    )
    warehouse.table("gold.dim_unit_set_aside").replace(rejected_df)
    repaired_table = warehouse.table("gold.dim_unit_repaired")
    repaired_table.replace(repaired_df)
    return repaired_table.read()


def employee_history_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 staff dimension, using hash keys that are stable across rebuilds.

    Staff attributes are nullable and change detection is null-safe, so gaining or losing a manager
    creates a new version. Writes to ``gold.dim_employee_hashed``.
    """
    versions_df = read_history(spark, data_dir, STAFF).drop("content_hash")
    table = Warehouse(spark, warehouse_dir).table("gold.dim_employee_hashed")
    table.replace(versions_df.select(version_key(STAFF).alias("version_key"), "*"))
    return table.read()


def _apply_pending(
    warehouse: Warehouse, valid_df: DataFrame, max_dates: int | None = None
) -> None:
    """Apply pending snapshots, finding their dates before deduplication to shuffle only those rows."""
    history = warehouse.units.history
    history.apply(
        clean_snapshots(valid_df, UNITS), history.pending(valid_df)[:max_dates]
    )


def _materialize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the clean unit snapshots so downstream steps do not recompute them."""
    return materialize(read_snapshots(spark, data_dir))


def _copy_stored_state(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark)
    run_concurrently(
        spark,
        partial(
            warehouse.units.gold.replace, read_input(spark, data_dir, "unit_versions")
        ),
        partial(
            warehouse.ledger.table.replace,
            read_input(spark, data_dir, "processed_snapshots"),
        ),
    )
    return warehouse


def _with_stored_state(versions_df: DataFrame, data_dir: str) -> DataFrame:
    """Add each version's surrogate key and ``is_current`` flag from the original dimension."""
    original_df = read_input(
        versions_df.sparkSession, data_dir, "unit_versions"
    ).selectExpr("sk_unit", "sk_unit AS stored_sk", "is_current AS was_current")
    return versions_df.join(original_df, "sk_unit", "left")
