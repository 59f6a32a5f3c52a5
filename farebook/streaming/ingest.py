"""Ingest CSV files from the landing zone into bronze exactly once, with schema evolution."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebook.functions.dates import utc_now
from farebook.model import to_ddl
from farebook.operators.csv_audits import infer_types
from farebook.operators.joins import splittable_join
from farebook.sources.csv_files import (
    LINE_ORDER,
    RESCUED_VALUES,
    CsvColumn,
    CsvFiles,
    FileBatchStats,
    bound_fields,
    stored_columns,
)
from farebook.sources.landing import Landing
from farebook.sources.scratch import materialize
from farebook.sources.table import Table
from farebook.streaming.runner import drain

_LINEAGE = {
    "arrived_at": "timestamp_ntz",
    "source_file": "string",
    "line_no": "bigint",
    "ingested_at": "timestamp_ntz",
    "record_id": "bigint",
    "rescued_line": "string",
    "rescued_values": RESCUED_VALUES,
}

# Columns added by the bronze and silver layers. CSV columns cannot use these names.
_RESERVED = (*_LINEAGE, "event_date", "missing_columns")


@dataclass(frozen=True)
class Inference:
    """Infers the narrowest type for a new column from the first batch that contains it.

    ``text_columns`` hold codes and always remain strings. Columns with zero-padded values also
    remain strings unless ``keep_zeros`` is False.
    """

    text_columns: Collection[str] = ()
    keep_zeros: bool = True

    def types_of(self, files: CsvFiles) -> dict[str, str]:
        """Return the inferred type of each column, excluding those that must remain strings."""
        return {
            column.column_name: column.inferred_type
            for column in infer_types(files, ragged_lines=True).collect()
            if column.column_name not in self.text_columns
            and not (self.keep_zeros and column.zero_padded)
        }


def ingest_csv(
    landing: Landing,
    bronze: Table,
    progress: str,
    declared_types: Mapping[str, str],
    inference: Inference | None = None,
) -> None:
    """Append the rows of all unprocessed files to ``bronze`` with lineage columns, then stop.

    ``declared_types`` sets the types of known columns. Any other header becomes a new column that
    is null in existing rows. New columns are strings unless ``inference`` selects another type.
    A column's type never changes once it is stored.
    """
    declared_columns = [
        CsvColumn.for_header(header, dtype, _RESERVED)
        for header, dtype in declared_types.items()
    ]
    landing.create()
    bronze.declare(
        StructType(
            [*bound_fields(declared_columns), *StructType.fromDDL(to_ddl(_LINEAGE))]
        )
    )

    def ingest_batch(batch: DataFrame, _batch_id: int) -> None:
        files = landing.files_of(batch)
        columns = stored_columns(bronze.schema)
        stats = files.extent()
        new_headers = sorted(set(stats.names) - {column.header for column in columns})
        inferred_types = inference.types_of(files) if new_headers and inference else {}
        for header in new_headers:
            dtype = declared_types.get(header) or inferred_types.get(header, "string")
            column = CsvColumn.for_header(header, dtype, _RESERVED)
            columns.append(replace(column, is_inferred=header not in declared_types))
        if stats.lines:
            _append_idempotently(files, stats, columns, declared_types, bronze)

    drain(landing.stream_lines(), progress, ingest_batch)


def _append_idempotently(
    files: CsvFiles,
    stats: FileBatchStats,
    columns: list[CsvColumn],
    declared_headers: Collection[str],
    bronze: Table,
) -> None:
    """Append a batch of files, skipping lines already written by a previous attempt.

    Each attempt saves high-water marks for record id and arrival time before writing. Bronze is
    therefore only checked for files that arrived at or before the mark, which happens after a
    failure, a lost checkpoint or a backdated file.
    """
    last_id, last_arrival = _get_high_water_marks(bronze)
    df = files.bind(columns, last_id + 1, declared_headers).withColumn(
        "ingested_at", utc_now()
    )
    if stats.first_arrival <= last_arrival:
        df = splittable_join(df, _stored_lines(files, bronze), LINE_ORDER, "left_anti")
    bronze.leave_note(
        {
            "last_record_id": last_id + stats.lines,
            "last_arrival": max(last_arrival, stats.last_arrival).isoformat(),
        }
    )
    bronze.append(df)


def _get_high_water_marks(bronze: Table) -> tuple[int, datetime]:
    """Return upper bounds on the record ids and arrival times stored in ``bronze``."""
    state = bronze.note()
    if "last_arrival" in state:
        return state["last_record_id"], datetime.fromisoformat(state["last_arrival"])
    last_id, last_arrival = (
        bronze.read().agg(F.max("record_id"), F.max("arrived_at")).first()
    )
    return last_id or 0, last_arrival or datetime.min


def _stored_lines(files: CsvFiles, bronze: Table) -> DataFrame:
    """Return the keys of the lines from ``files`` that are already in ``bronze``.

    Filtering on the file name range lets Parquet skip other loads. An arrival time range would
    not, because Spark does not push down predicates on ``timestamp_ntz`` columns.
    """
    join_keys = ["arrived_at", "source_file"]
    name_range = files.stretches.agg(F.min("source_file"), F.max("source_file")).first()
    existing_df = (
        bronze.read()
        .select(*LINE_ORDER)
        .filter(F.col("source_file").between(*name_range))
    )
    return materialize(
        splittable_join(
            existing_df, files.stretches.select(join_keys), join_keys, "left_semi"
        )
    )
