"""A persisted SCD Type 2 dimension, maintained from snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.dates import before, is_in_dates
from farebook.model import Dimension
from farebook.operators.days import (
    compute_day_checksums,
    get_distinct_days,
    find_first_changed_day,
)
from farebook.operators.history import (
    build_history,
    compare_histories,
    expire_versions,
    build_new_versions,
    repair_history,
)
from farebook.operators.merge import insert_new
from farebook.operators.ordering import number_rows
from farebook.plans.ledger import Ledger
from farebook.sources.scratch import materialize
from farebook.sources.table import Table

_LAST_KEY_TAG = "last_issued"


@dataclass(frozen=True)
class StoredDimension:
    """Maintains the versions of ``dimension`` in ``table`` and tracks progress in ``ledger``.

    Expired and new versions are committed atomically, before the ledger is updated. A failure in
    between leaves dates pending, and replaying them is idempotent. Surrogate keys are stable and
    never reused. All methods expect cleaned snapshots.
    """

    dimension: Dimension
    table: Table
    ledger: Ledger

    def catch_up(
        self, snapshots: DataFrame, max_dates: int | None = None
    ) -> list[date]:
        """Apply pending snapshots to the history, oldest first, and return their dates.

        Only pending snapshots are compared, and only against current versions, so a snapshot older
        than a key's current version has no effect on it. Nothing is written if nothing is pending.
        """
        dates = self.pending(snapshots)[:max_dates]
        self.apply(snapshots, dates)
        return dates

    def pending(self, snapshots: DataFrame) -> list[date]:
        """Return the snapshot dates not in the ledger, oldest first, ignoring duplicate rows."""
        available_dates = get_distinct_days(snapshots, "snapshot_date")
        return self.ledger.pending(self.dimension.source, available_dates)

    def apply(self, snapshots: DataFrame, dates: Sequence[date]) -> None:
        """Apply the snapshots for ``dates`` to the history, then record them in the ledger."""
        if dates:
            self.extend(snapshots.filter(is_in_dates("snapshot_date", dates)))
            self.ledger.record(self.dimension.source, dates)

    def extend(self, snapshots: DataFrame) -> int:
        """Insert new versions and expire the ones they supersede, without updating the ledger.

        Returns the number of new versions. Nothing is written if there are none.
        """
        existing = self._stored(snapshots)
        last_key = self._last_key(existing)
        new_versions = number_rows(
            build_new_versions(existing, snapshots, self.dimension),
            self.dimension.surrogate_key,
            start=last_key + 1,
        )
        if count := new_versions.count():
            expired = expire_versions(existing, new_versions, self.dimension)
            self._store(
                expired.unionByName(new_versions.drop("replaces")), last_key + count
            )
        return count

    def restate(self, snapshots: DataFrame) -> DataFrame:
        """Restate the history to match all ``snapshots``, including late or corrected ones.

        Per-date checksums identify the earliest snapshot added or changed since the last
        restatement, and the history is recomputed from that date. Older versions are assumed to be
        correct, so ``repair`` a corrupt dimension first. Versions with an unchanged key and start
        date keep their surrogate key. Returns the differences in ``compare_histories`` format.
        """
        dimension = self.dimension
        existing = self._stored(snapshots)
        states = snapshots.select(*dimension.grain, *dimension.attributes)
        checksums = compute_day_checksums(states, "snapshot_date")
        dates = sorted(map(date.fromisoformat, checksums))
        first_changed_day = find_first_changed_day(
            self.table.note().get("digest"), checksums
        )
        if first_changed_day and dates:
            changes = self._restate_from(
                max(first_changed_day, dates[0]), existing, states
            )
            self.table.leave_note({"digest": checksums})
        else:
            changes = compare_histories(existing, existing, dimension).limit(0)
        self.ledger.record(
            dimension.source, self.ledger.pending(dimension.source, dates)
        )
        return changes

    def rebuild(self, snapshots: DataFrame) -> None:
        """Reset this dimension's progress and rebuild it from all ``snapshots``.

        Use this to recover a truncated table, which would otherwise stay empty because the ledger
        lists its snapshots as applied.
        """
        self.ledger.forget(self.dimension.source)
        if self.table.exists():
            self.table.leave_note({})
        self.restate(snapshots)

    def repair(self, quarantine: Table) -> int:
        """Make each key's versions contiguous and return the number of versions affected.

        Dropped versions are written to ``quarantine`` first, so none are lost on failure.
        Nothing is written if the dimension is already valid.
        """
        existing = self.table.read()
        retained, dropped = map(materialize, repair_history(existing, self.dimension))
        if affected_count := retained.filter("repaired").count() + dropped.count():
            insert_new(dropped, quarantine, [self.dimension.surrogate_key])
            self._store(retained.drop("repaired"), self._last_key(existing))
        return affected_count

    def _restate_from(
        self, start_date: date, existing: DataFrame, states: DataFrame
    ) -> DataFrame:
        """Recompute the history from ``start_date`` onwards and write it if it has changed."""
        dimension = self.dimension
        key = self.dimension.surrogate_key
        prior_states = existing.filter(before("valid_from", start_date)).select(
            *dimension.keys,
            F.col("valid_from").alias("snapshot_date"),
            *dimension.attributes,
        )
        recent_states = states.filter(~before("snapshot_date", start_date))
        recomputed = build_history(prior_states.unionByName(recent_states), dimension)
        last_key = self._last_key(existing)
        changes = number_rows(
            compare_histories(existing, recomputed, dimension),
            "_fresh_key",
            start=last_key + 1,
        )
        if count := changes.count():
            upserts = changes.dropna(subset="new").select(
                F.coalesce(key, "_fresh_key").alias(key),
                *dimension.keys,
                "valid_from",
                "new.*",
            )
            unchanged = existing.join(changes.select(key).dropna(), key, "left_anti")
            self._store(unchanged.unionByName(upserts), last_key + count)
        return changes.drop("_fresh_key")

    def _stored(self, snapshots: DataFrame) -> DataFrame:
        """Read the stored versions, creating the table if it does not exist."""
        if not self.table.exists():
            key = F.lit(None).cast("bigint").alias(self.dimension.surrogate_key)
            self.table.declare(
                build_history(snapshots, self.dimension).select(key, "*").schema
            )
        return self.table.read()

    def _last_key(self, existing: DataFrame) -> int:
        """Return the highest surrogate key issued, even if a restatement deleted its version."""
        key = self.dimension.surrogate_key
        (max_key,) = existing.agg(F.max(key)).first()
        return max(max_key or 0, self.table.schema[key].metadata.get(_LAST_KEY_TAG, 0))

    def _store(self, versions: DataFrame, last_key: int) -> None:
        with_metadata = versions.withMetadata(
            self.dimension.surrogate_key, {_LAST_KEY_TAG: last_key}
        )
        self.table.replace(with_metadata.hint("rebalance"))
