"""Process a dimension's landed extracts through bronze and silver into its gold history."""

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.dates import is_in_dates, utc_now
from farebook.model import Dimension
from farebook.operators.days import get_distinct_days, find_first_changed_day
from farebook.operators.history import clean_snapshots
from farebook.operators.merge import find_new_rows_null_safe
from farebook.operators.validation import SplitCounts, count_required
from farebook.plans.dimension import StoredDimension
from farebook.plans.ledger import Ledger
from farebook.session import run_concurrently
from farebook.sources.csv_files import CsvFiles
from farebook.sources.landing import Landing
from farebook.sources.scratch import materialize
from farebook.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotFeed:
    """A feed of full ``dimension`` extracts. ``fields`` maps column names to types in file order.

    Each step reads and writes persisted tables, and is idempotent.
    """

    dimension: Dimension
    fields: Mapping[str, str]
    landing: Landing
    bronze: Table
    silver: Table
    gold: Table
    ledger: Ledger

    @property
    def history(self) -> StoredDimension:
        """The dimension history stored in ``gold``, with progress tracked in the ledger."""
        return StoredDimension(self.dimension, self.gold, self.ledger)

    def load(self, **audit_columns: Column) -> None:
        """Append landed rows whose key and date are new to bronze, adding any ``audit_columns``.

        Source file checksums are saved in the bronze metadata. Files dated before the earliest new
        or changed file cannot add any rows, so they are skipped.
        """
        # Take the timestamp first, so trips loaded in the same run treat these rows as known.
        audit_columns = {"ingested_at": utc_now(), **audit_columns}
        checksums = self.landing.digest()
        if first_changed_day := find_first_changed_day(
            self.bronze.note().get("files"), checksums
        ):
            self._append_unseen(
                self.landing.read_files(first_changed_day), audit_columns
            )
            self.bronze.leave_note({"files": checksums})

    def refresh_silver(self) -> None:
        """Run ``clean`` on all of bronze, unless silver was built from the same bronze files."""
        raw_snapshots = self.bronze.read()
        file_names = sorted(
            path.rpartition("/")[2] for path in raw_snapshots.inputFiles()
        )
        source_state = {
            "bronze": hashlib.sha256(" ".join(file_names).encode()).hexdigest()
        }
        if self.silver.note() != source_state:
            self.clean(raw_snapshots)
            self.silver.leave_note(source_state)

    def clean(self, raw_snapshots: DataFrame) -> SplitCounts:
        """Overwrite silver with the latest valid row in ``raw_snapshots`` for each key and date."""
        cleaned = clean_snapshots(raw_snapshots, self.dimension).select(
            *self.fields, "ingested_at"
        )
        _, counts = run_concurrently(
            raw_snapshots.sparkSession,
            lambda: self.silver.replace(cleaned),
            lambda: report_rejects(raw_snapshots, self.dimension),
        )
        return counts

    def update_history(self) -> None:
        """Sync the gold history with silver, including late and corrected snapshots."""
        self.history.restate(self.silver.read())

    def _append_unseen(self, files: CsvFiles, audit_columns: dict[str, Column]) -> None:
        bronze = self.bronze
        if not bronze.exists():
            bronze.append(files.by_position(self.fields).withColumns(audit_columns))
            return
        (last_id,) = bronze.read().agg(F.max("record_id")).first()
        incoming = materialize(files.by_position(self.fields, (last_id or 0) + 1))
        date_filter = is_in_dates(
            "snapshot_date", get_distinct_days(incoming, "snapshot_date")
        )
        new_rows = find_new_rows_null_safe(
            incoming, bronze, self.dimension.grain, among=date_filter
        )
        bronze.append(new_rows.withColumns(audit_columns))


def report_rejects(raw_snapshots: DataFrame, dimension: Dimension) -> SplitCounts:
    """Log and return the counts of valid and rejected snapshot rows."""
    counts = count_required(raw_snapshots, dimension.required)
    level = logging.WARNING if counts.rejected else logging.INFO
    logger.log(
        level,
        "%s: %d rows are valid, %d lack a required field",
        dimension.source,
        *counts,
    )
    return counts
