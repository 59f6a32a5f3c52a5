"""Sinks that maintain a dimension from snapshot rows that may arrive out of order."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.dates import is_in_dates
from farebook.functions.rows import any_null
from farebook.model import RECORD_ORDER, Dimension
from farebook.operators.days import get_distinct_days
from farebook.operators.history import (
    clean_snapshots,
    build_history_with_last_confirmed,
)
from farebook.operators.joins import keyed_join, splittable_join
from farebook.sources.inputs import create_small_dataframe
from farebook.sources.scratch import materialize
from farebook.sources.table import Table

logger = logging.getLogger(__name__)

KEY_BUCKETS = 32

_MERGE_LOG = (
    "run_no int, snapshot_date date, read_rows bigint, rejected_rows bigint, inserted_rows bigint, "
    "replaced_rows bigint, changed_rows bigint, stored_rows bigint"
)


@dataclass(frozen=True)
class HistorySink:
    """Maintains SCD Type 2 history in ``versions`` from all snapshot rows received so far.

    ``accepted`` accumulates each batch's latest valid row per key and date, because a late or
    corrected row can split, shift or merge versions of any age. Only keys with such rows are
    rebuilt from it; the batch's other keys are updated incrementally from their existing versions.
    Replaying a batch only appends exact duplicates, which do not affect the history.

    Both tables are partitioned by ``key_bucket``, and a batch reads only the buckets for its keys.
    The bucket count must not change for the lifetime of the tables.
    """

    dimension: Dimension
    accepted: Table
    versions: Table
    buckets: int = KEY_BUCKETS

    def __call__(self, batch: DataFrame, _batch_id: int) -> None:
        dimension = self.dimension
        keys = self.dimension.keys
        bucket_col = {
            "key_bucket": F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")
        }
        raw_df = batch.select(*dimension.grain, *dimension.attributes, *RECORD_ORDER)
        incoming_df = materialize(
            clean_snapshots(raw_df, dimension).withColumns(bucket_col)
        )
        self.accepted.append(incoming_df)
        if not self.versions.exists():
            self.versions.replace(
                build_history_with_last_confirmed(incoming_df, dimension).withColumns(
                    bucket_col
                )
            )
            return
        affected_buckets = [
            value for (value,) in incoming_df.select("key_bucket").distinct().collect()
        ]
        bucket_filter = F.col("key_bucket").isin(affected_buckets)
        existing_df = self.versions.read().filter(bucket_filter)
        snapshots_df = self._evidence(
            incoming_df, existing_df, self.accepted.read().filter(bucket_filter)
        )
        unchanged_df = keyed_join(
            existing_df, incoming_df.select(*keys), keys, "left_anti"
        )
        rebuilt_df = build_history_with_last_confirmed(
            snapshots_df, dimension
        ).withColumns(bucket_col)
        self.versions.replace_partitions(
            rebuilt_df.unionByName(unchanged_df), affected_buckets
        )

    def _evidence(
        self, incoming_df: DataFrame, existing_df: DataFrame, accepted_df: DataFrame
    ) -> DataFrame:
        """Return a reduced set of clean snapshots that reproduces the incoming keys' full history.

        For keys without late or corrected rows, each existing version is represented by just its
        first and last snapshots.
        """
        dimension = self.dimension
        keys = self.dimension.keys
        columns = [*dimension.grain, *dimension.attributes]
        current_df = existing_df.filter("is_current").select(*keys, "last_confirmed")
        is_late = F.col("snapshot_date") <= F.col("last_confirmed")
        late_keys_df = materialize(
            keyed_join(current_df, incoming_df, keys, "left_semi", is_late)
        )
        reprocess_df = splittable_join(accepted_df, late_keys_df, keys, "left_semi")

        boundary_dates = F.explode(
            F.array_distinct(F.array("valid_from", "last_confirmed"))
        )
        matched_df = keyed_join(
            existing_df, incoming_df.select(*keys), keys, "left_semi"
        )
        boundaries_df = matched_df.withColumn("snapshot_date", boundary_dates).select(
            columns
        )
        incremental_df = keyed_join(
            boundaries_df.union(incoming_df.select(columns)),
            late_keys_df,
            keys,
            "left_anti",
        )
        return incremental_df.union(
            clean_snapshots(reprocess_df, dimension).select(columns)
        )


@dataclass(frozen=True)
class SnapshotMergeSink:
    """Incrementally upserts the latest valid row for each key and date into ``silver``.

    ``silver`` is partitioned by ``snapshot_date``, and only dates with newer rows are rewritten.
    ``log`` records merge metrics per date and is partitioned by ``run_no``, which defaults to
    ``batch_id + 1``. It is written first and only once per run, so replays change neither table.
    """

    dimension: Dimension
    silver: Table
    log: Table
    run_no: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        dimension = self.dimension
        grain = list(self.dimension.grain)
        raw_df = materialize(batch.select(*grain, *dimension.attributes, *RECORD_ORDER))
        self.silver.declare(raw_df.schema)
        self.log.declare(_MERGE_LOG)
        by_day = raw_df.groupBy("snapshot_date")
        input_counts = by_day.agg(
            F.count("*"), F.count_if(any_null(dimension.required))
        ).collect()
        logger.info(
            "%s: %d new rows discarded",
            dimension.source,
            sum(row[2] for row in input_counts),
        )

        row_struct = F.struct(
            *RECORD_ORDER, F.struct(*dimension.attributes).alias("state")
        )
        existing_df = self.silver.read().filter(
            is_in_dates("snapshot_date", (row[0] for row in input_counts))
        )
        latest_df = clean_snapshots(raw_df, dimension).select(
            *grain, row_struct.alias("new")
        )
        joined_df = materialize(
            latest_df.join(
                existing_df.select(*grain, row_struct.alias("old")), grain, "full"
            )
        )
        self._log_once(self.run_no or batch_id + 1, input_counts, joined_df)

        affected_days = get_distinct_days(
            joined_df.filter("old IS NULL OR new > old"), "snapshot_date"
        )
        merged_df = joined_df.filter(
            is_in_dates("snapshot_date", affected_days)
        ).select(*grain, F.greatest("old", "new").alias("row"))
        columns = [*grain, "row.state.*", *(f"row.{name}" for name in RECORD_ORDER)]
        self.silver.replace_partitions(merged_df.select(columns), affected_days)

    def _log_once(self, run_no: int, input_counts: list, joined_df: DataFrame) -> None:
        if not self.log.read().filter(F.col("run_no") == run_no).isEmpty():
            return
        conditions = (
            "old IS NULL",
            "old IS NOT NULL AND new IS NOT NULL",
            "old.state != new.state",
        )
        count_exprs = [
            *(F.count_if(F.expr(condition)) for condition in conditions),
            F.count("*"),
        ]
        merge_counts = {
            day: counts
            for day, *counts in joined_df.groupBy("snapshot_date")
            .agg(*count_exprs)
            .collect()
        }
        entries = [
            (run_no, *row, *merge_counts.get(row[0], [0] * len(count_exprs)))
            for row in input_counts
        ]
        self.log.replace_partitions(
            create_small_dataframe(self.log.spark, entries, _MERGE_LOG), [run_no]
        )
