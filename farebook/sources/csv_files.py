"""Parse CSV files with varying headers, represented as one row per line.

Spark's CSV reader maps fields by position, so a reordered header silently swaps values. This module
joins each line to its own file's header instead, without collecting any file into a single task.
"""

import hashlib
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from farebook.functions.parsing import (
    STRICT_PATTERNS,
    matches_strict_format,
    parse,
    split_fields,
)
from farebook.functions.text import is_blank
from farebook.operators.joins import splittable_join
from farebook.sources.scratch import materialize

# Columns that uniquely identify a line and sort lines in arrival order.
LINE_ORDER = ("arrived_at", "source_file", "line_no")

RESCUED_VALUES = "array<struct<column_name: string, text: string>>"

_HEADER_TAG, _INFERRED_TAG = "header", "inferred"


@dataclass(frozen=True)
class CsvColumn:
    """Mapping from a CSV header name to a target column name and Spark type.

    If ``is_inferred`` is set, values must match the format that the type was inferred from.
    """

    header: str
    name: str
    kind: str
    is_inferred: bool = False

    @property
    def tags(self) -> dict:
        """Column metadata used to recover this mapping from a stored schema."""
        return {_HEADER_TAG: self.header, _INFERRED_TAG: self.is_inferred}

    def value_of(self, text: Column) -> Column:
        """Parse a raw field as this column's type, returning null if it is empty or invalid."""
        if self.is_inferred and self.kind in STRICT_PATTERNS:
            return F.when(
                matches_strict_format(text, self.kind), text.try_cast(self.kind)
            )
        return parse(text, self.kind)

    @classmethod
    def for_header(
        cls, header: str, data_type: str, reserved: Collection[str] = ()
    ) -> "CsvColumn":
        """Create a column from a sanitized header name, adding a hash suffix if it could collide.

        Unlike Spark column names, headers are case-sensitive and may contain any character.
        """
        name = re.sub("[^a-z0-9_]", "_", header.lower())
        if name != header or name in reserved or not name[0].isalpha():
            name = f"{name}_{hashlib.sha256(header.encode()).hexdigest()[:12]}"
        return cls(header, name, data_type)


def bound_fields(columns: Sequence[CsvColumn]) -> list[StructField]:
    """Return the fields ``CsvFiles.bind`` produces for these columns, with header metadata."""
    return [
        StructField(column.name, DataType.fromDDL(column.kind), True, column.tags)
        for column in columns
    ]


def stored_columns(schema: StructType) -> list[CsvColumn]:
    """Recover the CSV columns produced by ``CsvFiles.bind`` from a table's schema metadata."""
    return [
        CsvColumn(
            tags[_HEADER_TAG],
            field.name,
            field.dataType.simpleString(),
            tags[_INFERRED_TAG],
        )
        for field in schema
        if _HEADER_TAG in (tags := field.metadata)
    ]


class FileBatchStats(NamedTuple):
    """Line count (including blank lines), arrival time range and header names of a file batch."""

    lines: int
    first_arrival: datetime | None
    last_arrival: datetime | None
    names: list[str]


@dataclass(frozen=True)
class CsvFiles:
    """Raw CSV lines and a small metadata table describing their line ranges.

    Attributes:
        lines: ``stretch``, ``position`` and ``line_text``.
        stretches: One row per contiguous line range of a file, keyed by ``stretch``. Contains
            ``source_file``, ``arrived_at``, the file's ``header`` array and ``header_line_no``,
            ``line_shift`` (the offset from position to line number), the range's ``first_line``
            and ``last_line``, and ``lines_before`` (the count of preceding lines in all files).
    """

    lines: DataFrame
    stretches: DataFrame

    @classmethod
    def numbered(cls, lines: DataFrame, line_ranges: DataFrame) -> "CsvFiles":
        """Add ``lines_before`` and materialize the line ranges, at most one per file block."""
        arrival_order = Window.orderBy(
            "arrived_at", "source_file", "first_line", "stretch"
        )
        lines_before = (
            F.sum(_line_range_length()).over(arrival_order) - _line_range_length()
        )
        return cls(
            lines, materialize(line_ranges.withColumn("lines_before", lines_before))
        )

    @classmethod
    def from_archive(cls, archive: DataFrame) -> "CsvFiles":
        """Build from rows of ``source_file``, ``line_no``, ``line_text`` and ``arrived_at``.

        The first non-blank line of each file is its header.
        """
        non_blank_line_no = F.when(~is_blank("line_text"), F.col("line_no"))
        files = archive.groupBy("source_file").agg(
            F.min("arrived_at").alias("arrived_at"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.min(non_blank_line_no).alias("header_line_no"),
            F.min_by("line_text", non_blank_line_no).alias("header"),
        )
        line_ranges = files.dropna(subset="header").withColumns(
            {
                "stretch": F.col("source_file"),
                "header": split_fields(F.col("header")),
                "line_shift": F.lit(0),
            }
        )
        lines = archive.selectExpr(
            "source_file AS stretch", "line_no AS position", "line_text"
        )
        return cls.numbered(lines, line_ranges)

    def header_names(self) -> DataFrame:
        """Return the distinct non-empty names across all headers, as ``column_name``."""
        names = self.stretches.select(F.explode("header").alias("column_name"))
        return names.filter(F.col("column_name") != "").distinct()

    def records(self, field_names: Sequence[str] = ()) -> DataFrame:
        """Return one row per data line, with its lineage, ``line_text``, ``header`` and ``fields``.

        Use ``requested_field(i)`` to get the field for ``field_names[i]``. ``width`` is the number
        of header fields. Field indices and width are computed per header rather than per line.
        """
        field_indices = F.transform(
            F.lit(list(field_names)).cast("array<string>"),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        layouts = self.stretches.withColumns(
            {"slots": field_indices, "width": F.size("header")}
        )
        non_blank_lines = self.lines.filter(~is_blank("line_text"))
        return (
            splittable_join(non_blank_lines, layouts, ["stretch"], "inner")
            .withColumn("line_no", F.col("position") + F.col("line_shift"))
            .filter(F.col("line_no") > F.col("header_line_no"))
            .withColumn("fields", split_fields(F.col("line_text")))
        )

    def by_position(
        self, fields: Mapping[str, str], first_record_id: int = 1
    ) -> DataFrame:
        """Like ``bind``, but apply the declared schema by position, ignoring header names."""
        values = [
            parse(F.get("fields", index), data_type).alias(name)
            for index, (name, data_type) in enumerate(fields.items())
        ]
        return self.records().select(_record_id(first_record_id), *values, *LINE_ORDER)

    def extent(self) -> FileBatchStats:
        """Compute batch statistics from the line range metadata, without rereading the files."""
        line_count = F.coalesce(F.sum(_line_range_length()), F.lit(0))
        names = F.array_remove(F.array_distinct(F.flatten(F.collect_set("header"))), "")
        stats = self.stretches.agg(
            line_count, F.min("arrived_at"), F.max("arrived_at"), names
        )
        return FileBatchStats(*stats.first())

    def bind(
        self,
        columns: Sequence[CsvColumn],
        first_record_id: int = 1,
        expected: Collection[str] = (),
    ) -> DataFrame:
        """Parse each data line into a typed row with ``record_id`` and the ``LINE_ORDER`` columns.

        Fields are matched by exact header name, using the first occurrence of a duplicate name.
        Missing, empty and unparseable fields become null, and extra fields are ignored. Unparseable
        fields are listed in ``rescued_values``. The raw line is kept in ``rescued_line`` if it has
        an unparseable field, its field count differs from its header's, or its header contains
        none of the ``expected`` names.

        Record ids increase in ``LINE_ORDER``, and every line counted by ``extent`` consumes one.
        Assigning them requires sorting only the line ranges, not the lines.
        """
        values = {}
        rescued = []
        has_parse_error = F.lit(False)
        for index, column in enumerate(columns):
            text = requested_field(index)
            values[f"value_{index}"] = column.value_of(text)
            if column.kind != "string":
                is_invalid = F.isnull(f"value_{index}") & (text != "")
                has_parse_error |= is_invalid
                rescued.append(
                    F.when(
                        is_invalid, F.struct(F.lit(column.header), text.alias("text"))
                    )
                )
        is_unknown_header = (
            ~F.arrays_overlap("header", F.lit([*expected]))
            if expected
            else F.lit(False)
        )
        flagged = CsvFiles(
            self.lines, self.stretches.withColumn("is_foreign", is_unknown_header)
        )
        is_malformed = (
            has_parse_error | (F.size("fields") != F.col("width")) | F.col("is_foreign")
        )
        rescued_values = F.array_compact(F.array(*rescued).cast(RESCUED_VALUES))
        aliased = (
            F.col(key).alias(col.name, metadata=col.tags)
            for key, col in zip(values, columns)
        )
        return (
            flagged.records([column.header for column in columns])
            .withColumns(values)
            .select(
                _record_id(first_record_id),
                *aliased,
                *LINE_ORDER,
                F.when(is_malformed, F.col("line_text")).alias("rescued_line"),
                F.when(has_parse_error, rescued_values).alias("rescued_values"),
            )
        )


def requested_field(index: int) -> Column:
    """Return the raw field requested at ``index`` in ``CsvFiles.records``, or null if missing."""
    return F.expr(f"get(fields, slots[{index}])")


def _record_id(first_record_id: int) -> Column:
    return F.expr(f"{first_record_id} + lines_before + line_no - first_line").alias(
        "record_id"
    )


def _line_range_length() -> Column:
    return F.col("last_line") - F.col("first_line") + 1
