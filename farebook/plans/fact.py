"""Build the trip fact table in full, or incrementally refresh its stale daily partitions.

Each successful update saves the source state in the table's metadata: dimension checksums and the
latest trip ingestion time. Without that state a refresh is still correct, but does more work.

Trips are expected to come from a table partitioned by day. If the dimension is small enough to
broadcast, that partitioning is preserved and no shuffle is needed. For a larger dimension, only the
hot keys are broadcast. The remaining trips are shuffled once, for both the join and the write.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.dates import is_in_dates
from farebook.model import TRIP_KEY, UNITS
from farebook.operators.days import (
    DailyChecksums,
    compute_day_checksums,
    find_first_changed_day,
    count_rows_per_day,
)
from farebook.operators.joins import (
    build_hot_key_filter,
    fits_broadcast,
    prefilter_by_keys,
)
from farebook.operators.sieve import is_large
from farebook.operators.temporal import find_hot_keys
from farebook.operators.trips import (
    FACT_UNIT_COLUMNS,
    build_trip_facts,
    with_unit_version,
)
from farebook.session import run_concurrently
from farebook.sources.table import Table

# Called with the trips and unpublished facts; raises to prevent them from being published.
FactValidator = Callable[[DataFrame, DataFrame], None]


class StalePartition(NamedTuple):
    """Row counts describing how a fact partition differs from current silver and dimension data.

    Restated rows have changed unit attributes. Outdated rows include those, plus rows where only
    the surrogate key has changed.
    """

    event_date: date | None
    inserted_rows: int
    restated_rows: int
    outdated_rows: int


class _SourceState(NamedTuple):
    digest: DailyChecksums | None = None
    last_load: str | None = None


class _SilverDayStats(NamedTuple):
    trips: int = 0
    recent_trips: int = 0
    first_recent_file: int | None = None
    last_load: str | None = None


class _Lookup(NamedTuple):
    """The dimension columns needed to build facts, and flags that select the join strategy."""

    versions: DataFrame
    is_broadcast: bool
    is_crowded: bool

    def facts_of(self, trips: DataFrame) -> DataFrame:
        return build_trip_facts(trips, self.versions, self.is_crowded)

    def to_write(self, trips: DataFrame) -> DataFrame:
        """Return the same rows as ``facts_of``, partitioned for writing by day."""
        if self.is_broadcast:
            return self.facts_of(trips)
        if self.is_crowded or not is_large(trips.count()):
            return self.facts_of(trips).hint("rebalance", "event_date")
        hot_keys = build_hot_key_filter(trips, self.versions, UNITS.keys)
        if hot_keys is None:
            return build_trip_facts(trips, self.versions, by_period=True)
        broadcast_facts = build_trip_facts(
            hot_keys.caught(trips), F.broadcast(hot_keys.caught(self.versions))
        )
        shuffled_facts = build_trip_facts(
            hot_keys.passed(trips), hot_keys.passed(self.versions), by_period=True
        )
        return shuffled_facts.union(broadcast_facts)


def build_partitioned_facts(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Build facts from trips partitioned by day, ready to be written to daily partitions."""
    return _prepare_lookup(versions).to_write(trips)


def build_fact(
    trips: DataFrame,
    versions: DataFrame,
    fact: Table,
    gate: FactValidator | None = None,
) -> None:
    """Overwrite the fact table, unless ``gate`` rejects the trips or the staged facts."""

    def write_facts() -> None:
        facts = build_partitioned_facts(trips, versions)
        fact.replace(facts, arranged=True, check=gate and partial(gate, trips))

    _, checksums, (last_load,) = run_concurrently(
        trips.sparkSession,
        write_facts,
        lambda: _compute_version_checksums(versions),
        trips.agg(_last_load()).first,
    )
    fact.leave_note(_SourceState(checksums, last_load)._asdict())


def refresh_fact(
    trips: DataFrame,
    versions: DataFrame,
    fact: Table,
    corrected: Collection[date | None] = (),
    gate: FactValidator | None = None,
) -> list[StalePartition]:
    """Refresh only the partitions affected by new trips or changed versions, and return them.

    New trips are detected from daily row counts. This assumes trips are insert-only, so pass any
    dates with in-place updates as ``corrected``. Unit attributions are checked from the first day
    on which the dimension has changed. Neither check reads trip ids.

    Partitions that are only missing recently loaded trips are appended to, so a few late arrivals
    never trigger a full scan or rewrite of a large partition. Other stale partitions are
    overwritten. Beforehand, ``gate`` validates the new facts and all trips that may share an id
    with them. Large updates are staged for validation, so their trips are joined only once.
    """
    fact.declare(build_trip_facts(trips, versions).schema)
    previous_state = _SourceState(**fact.note())
    checksums, lookup, facts = run_concurrently(
        trips.sparkSession,
        lambda: _compute_version_checksums(versions),
        lambda: _prepare_lookup(versions),
        fact.read,
    )
    first_changed_day = find_first_changed_day(previous_state.digest, checksums)
    is_recent = _loaded_after(previous_state.last_load)
    silver_stats, fact_counts, stale_counts = run_concurrently(
        trips.sparkSession,
        lambda: _collect_silver_day_stats(trips, is_recent),
        lambda: count_rows_per_day(facts, "event_date"),
        lambda: (
            _count_stale_facts(facts, versions, first_changed_day)
            if first_changed_day
            else {}
        ),
    )

    stale_partitions = []
    append_days = []
    overwrite_days = []
    for day in silver_stats.keys() | fact_counts.keys():
        expected = silver_stats.get(day, _SilverDayStats())
        missing_count = expected.trips - fact_counts[day]
        rows_unchanged = day not in stale_counts and day not in corrected
        if missing_count or not rows_unchanged:
            stale_partitions.append(
                StalePartition(day, missing_count, *stale_counts.get(day, (0, 0)))
            )
            (
                append_days
                if rows_unchanged and missing_count == expected.recent_trips
                else overwrite_days
            ).append(day)

    overwrite_trips = trips.filter(is_in_dates("event_date", overwrite_days))
    # Parquet cannot skip data by ingestion time, but file listing can prune by modification time.
    min_file_time = min(
        (silver_stats[day].first_recent_file for day in append_days), default=0
    )
    should_append = (
        is_in_dates("event_date", append_days)
        & (_file_time() >= min_file_time)
        & is_recent
    )
    append_trips = trips.filter(should_append)
    incoming = overwrite_trips.union(append_trips)
    incoming_count = sum(silver_stats[day].recent_trips for day in append_days)
    incoming_count += sum(
        silver_stats.get(day, _SilverDayStats()).trips for day in overwrite_days
    )

    def prepare_commit(new_facts: DataFrame) -> None:
        if gate:
            gate(
                prefilter_by_keys(trips, incoming, TRIP_KEY, incoming_count), new_facts
            )
        # Clear the saved state so the next refresh rechecks everything if this one fails midway.
        fact.leave_note({})

    if stale_partitions and is_large(incoming_count):
        staged = lookup.to_write(incoming)
        fact.replace_partitions(
            staged,
            overwrite_days,
            arranged=True,
            check=prepare_commit,
            extended=append_days,
        )
    elif stale_partitions:
        prepare_commit(lookup.facts_of(incoming))
        if overwrite_days:
            fact.replace_partitions(
                lookup.to_write(overwrite_trips), overwrite_days, arranged=True
            )
        if append_days:
            fact.append(lookup.to_write(append_trips), arranged=True)
    if stale_partitions or first_changed_day:
        last_load = max(
            (stats.last_load for stats in silver_stats.values()), default=None
        )
        fact.leave_note(_SourceState(checksums, last_load)._asdict())
    return stale_partitions


def _prepare_lookup(versions: DataFrame) -> _Lookup:
    lookup_df = versions.select(
        *UNITS.keys, *FACT_UNIT_COLUMNS, "valid_from", "valid_to"
    )
    checks = (
        partial(fits_broadcast, lookup_df),
        find_hot_keys(lookup_df, UNITS.keys).isEmpty,
    )
    is_small, no_hot_keys = run_concurrently(lookup_df.sparkSession, *checks)
    is_broadcast = is_small and no_hot_keys
    return _Lookup(
        F.broadcast(lookup_df) if is_broadcast else lookup_df,
        is_broadcast,
        not no_hot_keys,
    )


def _last_load() -> Column:
    return F.max("ingested_at").cast("string")


def _loaded_after(watermark: str | None) -> Column:
    return (
        F.col("ingested_at") > F.lit(watermark).cast("timestamp_ntz")
        if watermark
        else F.lit(True)
    )


def _file_time() -> Column:
    return F.unix_micros("_metadata.file_modification_time")


def _collect_silver_day_stats(
    trips: DataFrame, is_recent: Column
) -> dict[date | None, _SilverDayStats]:
    daily_stats = trips.groupBy("event_date").agg(
        F.count("*"),
        F.count_if(is_recent),
        F.min(F.when(is_recent, _file_time())),
        _last_load(),
    )
    return {day: _SilverDayStats(*stats) for day, *stats in daily_stats.collect()}


def _compute_version_checksums(versions: DataFrame) -> DailyChecksums:
    """Compute a checksum of the versions that start or end on each day the dimension changes."""
    boundaries = "stack(2, valid_from, true, valid_to + 1, false) AS (day, starts)"
    return compute_day_checksums(
        versions.selectExpr(*UNITS.keys, *FACT_UNIT_COLUMNS, boundaries), "day"
    )


def _count_stale_facts(
    facts: DataFrame, versions: DataFrame, start_date: date
) -> dict[date, list[int]]:
    """Count restated and outdated rows per day from ``start_date``, omitting days with none."""
    attributes = F.struct(*UNITS.attributes)
    old_columns = [
        F.col("sk_unit").alias("old_key"),
        attributes.alias("old_attributes"),
    ]
    grouped_facts = facts.filter(f"event_date >= DATE '{start_date}'").groupBy(
        "event_date", "unit_code", *old_columns
    )
    is_restated = attributes != F.col("old_attributes")
    daily_counts = (
        with_unit_version(grouped_facts.count(), versions, FACT_UNIT_COLUMNS)
        .filter(is_restated | ~F.equal_null("sk_unit", "old_key"))
        .groupBy("event_date")
        .agg(F.sum(F.when(is_restated, F.col("count")).otherwise(0)), F.sum("count"))
    )
    return {day: counts for day, *counts in daily_counts.collect()}
