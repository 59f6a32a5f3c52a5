"""A control table that tracks which snapshots have been applied to stored dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.dates import utc_now
from farebook.model import LEDGER_FIELDS, to_ddl
from farebook.operators.days import get_distinct_days
from farebook.sources.inputs import create_small_dataframe
from farebook.sources.table import Table

_ENTRY_KEY = ["source_table", "snapshot_date"]


def get_applied_dates(entries: DataFrame, source: str) -> set[date]:
    """Return the snapshot dates recorded in the ledger entries for a source."""
    source_entries = entries.filter(F.col("source_table") == source)
    return set(get_distinct_days(source_entries, "snapshot_date")) - {None}


def find_pending_snapshots(available: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the available (``source_table``, ``snapshot_date``) pairs not yet in the ledger.

    ``apply_order`` numbers them per source, oldest first. A date is ``out_of_order`` if a later one
    has been applied, in which case the history has to be restated rather than extended.
    """
    latest_applied = entries.groupBy("source_table").agg(
        F.max("snapshot_date").alias("newest")
    )
    source_window = Window.partitionBy("source_table").orderBy("snapshot_date")
    is_out_of_order = F.coalesce(F.col("newest") > F.col("snapshot_date"), F.lit(False))
    return (
        available.select(*_ENTRY_KEY)
        .distinct()
        .join(entries, _ENTRY_KEY, "left_anti")
        .join(latest_applied, "source_table", "left")
        .select(
            *_ENTRY_KEY,
            F.row_number().over(source_window).alias("apply_order"),
            is_out_of_order.alias("out_of_order"),
        )
    )


@dataclass(frozen=True)
class Ledger:
    """A persisted log of applied snapshots, shared by any number of sources."""

    table: Table

    def entries(self) -> DataFrame:
        """Read all entries, creating an empty table if it does not exist."""
        self.table.declare(to_ddl(LEDGER_FIELDS))
        return self.table.read()

    def pending(self, source: str, dates: Sequence[date]) -> list[date]:
        """Return the ``dates`` not yet recorded for a source, oldest first."""
        return sorted(set(dates) - get_applied_dates(self.entries(), source))

    def record(self, source: str, dates: Sequence[date]) -> None:
        """Mark dates as applied, writing a single file so they become visible atomically."""
        if dates:
            rows = [(day, source) for day in dates]
            new_entries = create_small_dataframe(
                self.table.spark, rows, "snapshot_date date, source_table string"
            )
            self.table.append(
                new_entries.withColumn("processed_at", utc_now()).coalesce(1)
            )

    def forget(self, source: str) -> None:
        """Delete the entries for one source, leaving all others unchanged."""
        self.table.replace(
            self.entries().filter(~F.col("source_table").eqNullSafe(source))
        )
