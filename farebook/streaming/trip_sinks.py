"""Streaming sinks for bronze trip records. Records must arrive in load order."""

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farebook.functions.dates import file_date, is_in_dates
from farebook.functions.money import as_money, money_total
from farebook.model import RECORD_ORDER, TRIP_KEY, UNITS
from farebook.operators.days import count_rows_per_day
from farebook.operators.merge import insert_new, find_new_rows, find_new_rows_null_safe
from farebook.operators.temporal import as_known_join
from farebook.operators.trips import first_copies, with_event_date
from farebook.operators.validation import split_required
from farebook.plans.silver import insert_trips
from farebook.session import run_concurrently
from farebook.sources.files import Folder
from farebook.sources.scratch import materialize
from farebook.sources.table import Table
from farebook.streaming.runner import drain

logger = logging.getLogger(__name__)

# Merge a backlog in slices of about this size, so only one slice is reprocessed after a failure.
SLICE_BYTES = 2**38


@dataclass(frozen=True)
class SilverTripSink:
    """Writes the first record of each trip to ``silver`` and null-id records to ``rejects``."""

    silver: Table
    rejects: Table

    def __call__(self, batch: DataFrame, _batch_id: int) -> None:
        self._merge(batch, batch, batch.agg(*_count_aggregates()).collect())

    def catch_up(
        self, bronze: Table, checkpoint_path: str, slice_bytes: int = SLICE_BYTES
    ) -> None:
        """Merge new rows from ``bronze`` in slices, without splitting a load across slices.

        The stream is scanned once, only to collect key counts and load times for each new file.
        Full rows are then read for silver, while rejects are read only from files with null keys.
        Completed slices are skipped on restart.
        """
        file_name_col = F.col("_metadata.file_name")
        load_time_aggs = [
            F.min("ingested_at").alias("first_load"),
            F.max("ingested_at").alias("last_load"),
        ]
        markers_dir = Folder(bronze.spark, f"{checkpoint_path}/slices")
        empty_df = bronze.read().limit(0)
        self.silver.declare(with_event_date(empty_df).schema)
        self.rejects.declare(split_required(empty_df, TRIP_KEY).rejected.schema)

        def merge_batch(batch: DataFrame, _batch_id: int) -> None:
            file_stats = (
                batch.groupBy("file_name", "file_size")
                .agg(*load_time_aggs, *_count_aggregates())
                .collect()
            )
            bronze_df = bronze.read()
            for files in _batch_files_by_load(file_stats, slice_bytes):
                file_names = [file.file_name for file in files]
                marker = hashlib.sha256(" ".join(file_names).encode()).hexdigest()
                if not markers_dir.names(marker):
                    file_has_null_keys = file_name_col.isin(
                        [file.file_name for file in files if file.keyless]
                    )
                    self._merge(
                        bronze_df.filter(file_name_col.isin(file_names)),
                        bronze_df.filter(file_has_null_keys),
                        files,
                    )
                    markers_dir.write_text(marker, "")

        key_stream = bronze.read_stream().select(
            file_name_col, "_metadata.file_size", *TRIP_KEY, *RECORD_ORDER
        )
        drain(key_stream, checkpoint_path, merge_batch)

    def _merge(
        self, df: DataFrame, reject_candidates_df: DataFrame, stats: list[Row]
    ) -> None:
        valid_count = sum(row.keyed for row in stats)
        null_key_count = sum(row.keyless for row in stats)

        def write_trips() -> None:
            insert_trips(df, self.silver, valid_count)

        def write_rejects() -> None:
            rejected_df = split_required(reject_candidates_df, TRIP_KEY).rejected
            if null_key_count:
                is_recent = F.col("record_id") >= min(row.lowest_id for row in stats)
                self.rejects.append(
                    find_new_rows_null_safe(
                        rejected_df, self.rejects, ["record_id"], is_recent
                    )
                )
            else:
                self.rejects.declare(rejected_df.schema)

        run_concurrently(df.sparkSession, write_trips, write_rejects)
        logger.info(
            "%d trip records merged, %d without an id", valid_count, null_key_count
        )


@dataclass(frozen=True)
class LiveFactSink:
    """Appends new trips to ``fact``, enriched from the snapshots known as of their ingestion time.

    The bronze ``snapshots`` table is re-read for every batch to pick up newly arrived rows.
    """

    COLUMNS: ClassVar = (
        "trip_uuid",
        "pickup_datetime",
        "unit_code",
        "fare_value",
        *RECORD_ORDER,
    )

    fact: Table
    snapshots: Table

    def __call__(self, batch: DataFrame, _batch_id: int) -> None:
        new_rows_df = find_new_rows(
            first_copies(batch), self.fact, TRIP_KEY, batch.count(), raw=batch
        )
        trips_df = materialize(
            new_rows_df.select(
                "trip_uuid", "event_date", "unit_code", "fare_value", "ingested_at"
            )
        )
        enriched_df = as_known_join(
            trips_df, self.snapshots.read(), UNITS, "event_date", "ingested_at"
        )
        self.fact.append(
            enriched_df.select(
                *trips_df.columns, "snapshot_date", "cost_center", "unit_name", "region"
            )
        )


@dataclass(frozen=True)
class DailySpendSink:
    """Maintains ``totals`` per day and unit from the deduplicated trips stored in ``counted``.

    Totals for affected days are recomputed rather than incremented, so replaying a batch never
    double-counts, even after a failure between the two writes. Both tables are partitioned by
    day, so all other days are pruned from the aggregation.
    """

    COLUMNS: ClassVar = (
        "trip_uuid",
        "pickup_datetime",
        "unit_code",
        "fare_value",
        *RECORD_ORDER,
    )

    counted: Table
    totals: Table

    def __call__(self, batch: DataFrame, _batch_id: int) -> None:
        counts_by_day = count_rows_per_day(with_event_date(batch), "event_date")
        trips_df = first_copies(batch).select(
            "trip_uuid", "event_date", "unit_code", "fare_value", "ingested_at"
        )
        insert_new(trips_df, self.counted, TRIP_KEY, counts_by_day.total(), raw=batch)
        affected_df = self.counted.read().filter(
            is_in_dates("event_date", counts_by_day)
        )
        totals_df = affected_df.groupBy("event_date", "unit_code").agg(
            F.count("*").alias("trips"),
            money_total(as_money(F.col("fare_value"))).alias("fare_total"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        self.totals.replace_partitions(totals_df, counts_by_day)


@dataclass(frozen=True)
class LoadMonitorSink:
    """Maintains per-load counts of new, duplicate, null-key and late rows in ``metrics``.

    ``first_loads`` records the load in which each trip first appeared. ``file_counts`` stores row
    counts per file and batch, because a load can span several batches. All three tables are
    partitioned by ``load_date``. Apart from one scan of the existing trip ids, a batch reads only
    the partitions for its own load dates.
    """

    COLUMNS: ClassVar = ("trip_uuid", "pickup_datetime", "source_file", "ingested_at")

    first_loads: Table
    file_counts: Table
    metrics: Table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts_df = materialize(
            _compute_file_counts(batch).selectExpr("*", f"{batch_id}L AS batch_id")
        )
        counts_by_day = dict(counts_df.groupBy("load_date").sum("row_count").collect())
        date_filter = is_in_dates("load_date", counts_by_day)

        def write_file_counts() -> None:
            # Overwrite any counts written by a previous attempt at this batch.
            self.file_counts.declare(counts_df.schema)
            previous_df = self.file_counts.read().filter(
                date_filter & (F.col("batch_id") < batch_id)
            )
            self.file_counts.replace_partitions(
                counts_df.unionByName(previous_df), counts_by_day
            )

        def write_first_loads() -> None:
            valid_df = batch.filter("trip_uuid IS NOT NULL")
            first_seen_df = valid_df.groupBy("trip_uuid").agg(
                F.min("ingested_at").alias("ingested_at")
            )
            row_count = sum(counts_by_day.values())
            insert_new(
                _with_load_date(first_seen_df),
                self.first_loads,
                TRIP_KEY,
                row_count,
                raw=batch,
            )

        run_concurrently(batch.sparkSession, write_file_counts, write_first_loads)
        file_counts_df, first_loads_df = (
            table.read().filter(date_filter)
            for table in (self.file_counts, self.first_loads)
        )
        self.metrics.replace_partitions(
            _with_load_date(_compute_load_metrics(file_counts_df, first_loads_df)),
            counts_by_day,
        )


def _count_aggregates() -> list[Column]:
    return [
        F.count("trip_uuid").alias("keyed"),
        F.count_if(F.isnull("trip_uuid")).alias("keyless"),
        F.min("record_id").alias("lowest_id"),
    ]


def _batch_files_by_load(files: list[Row], slice_bytes: int) -> Iterator[list[Row]]:
    """Group files into slices with non-overlapping load time ranges, yielding the oldest first."""
    current_slice = []
    current_bytes = 0
    last_load = None
    for file in sorted(files, key=lambda file: (file.first_load, file.file_name)):
        if (
            current_slice
            and current_bytes + file.file_size > slice_bytes
            and file.first_load > last_load
        ):
            yield current_slice
            current_slice, current_bytes = [], 0
        current_slice.append(file)
        current_bytes += file.file_size
        last_load = max(file.last_load, last_load or file.last_load)
    if current_slice:
        yield current_slice


def _with_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", F.to_date("ingested_at"))


def _compute_file_counts(batch: DataFrame) -> DataFrame:
    is_late = file_date("source_file") > F.col("event_date")
    return _with_load_date(
        with_event_date(batch)
        .groupBy("ingested_at", "source_file", "event_date")
        .agg(F.count("*").alias("rows"), F.count("trip_uuid").alias("keyed"))
        .groupBy("ingested_at", "source_file")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - F.col("keyed")).alias("keyless_rows"),
            F.sum(F.when(is_late, F.col("rows")).otherwise(0)).alias("late_rows"),
        )
    )


def _compute_load_metrics(
    file_counts_df: DataFrame, first_loads_df: DataFrame
) -> DataFrame:
    loads_df = file_counts_df.groupBy("ingested_at").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.sum("keyless_rows").alias("keyless_rows"),
        F.sum("late_rows").alias("late_rows"),
    )
    new_trip_counts_df = first_loads_df.groupBy("ingested_at").agg(
        F.count("*").alias("new_trips")
    )
    return (
        loads_df.join(new_trip_counts_df, "ingested_at", "left")
        .fillna({"new_trips": 0})
        .selectExpr(
            "ingested_at",
            "row_count",
            "file_count",
            "keyless_rows",
            "new_trips",
            "row_count - keyless_rows - new_trips AS repeated_rows",
            "late_rows",
        )
    )
