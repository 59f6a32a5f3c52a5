"""Replay an existing bronze table through a streaming sink to simulate incremental loads."""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.dates import period_conditions
from farebook.session import run_concurrently
from farebook.sources.scratch import scratch_path
from farebook.sources.table import Table
from farebook.streaming.runner import BatchSink, drain


def replay_loads(
    bronze_df: DataFrame,
    sink: BatchSink,
    runs: int = 2,
    alongside: Sequence[tuple[DataFrame, Table]] = (),
) -> None:
    """Backfill a sink with one run per period from ``replay_periods``, sharing one checkpoint."""
    checkpoint_path = scratch_path(bronze_df.sparkSession, "progress")
    for replay_table in replay_periods(
        bronze_df, compute_even_cutoffs(bronze_df, runs), alongside
    ):
        drain(replay_table.read_stream(), checkpoint_path, sink)


def compute_even_cutoffs(bronze_df: DataFrame, runs: int = 2) -> list[date]:
    """Return the cutoffs that split the ingestion time range into ``runs`` equal periods."""
    start, end = bronze_df.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    return (
        [start + (end - start) / runs * run for run in range(1, runs)] if start else []
    )


def replay_periods(
    bronze_df: DataFrame,
    cutoffs: Sequence[date],
    alongside: Sequence[tuple[DataFrame, Table]] = (),
) -> Iterator[Table]:
    """Append each period's rows to a scratch table, yielding the table after every append.

    ``alongside`` holds (source, target) pairs for other bronze data that the sink reads, which is
    replayed over the same periods.
    """
    spark = bronze_df.sparkSession
    replay_table = Table.scratch(spark, "feed")
    feeds = [*alongside, (bronze_df, replay_table)]
    for in_period in period_conditions("ingested_at", cutoffs):
        run_concurrently(
            spark, *(partial(table.append, df.filter(in_period)) for df, table in feeds)
        )
        yield replay_table
