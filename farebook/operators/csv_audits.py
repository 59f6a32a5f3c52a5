"""Pre-load CSV audits: header drift, malformed lines and type inference."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.functions.parsing import (
    STRICT_PATTERNS,
    matches_strict_format,
    is_zero_padded,
    narrowest_type,
)
from farebook.functions.rows import concat_matching_labels
from farebook.sources.csv_files import CsvFiles, requested_field


def header_drift(files: CsvFiles, expected_cols: Sequence[str]) -> DataFrame:
    """Report each file's added, missing and reordered columns relative to ``expected_cols``."""
    headers = (
        files.stretches.dropna(subset="header")
        .select("source_file", "header")
        .distinct()
    )
    line_counts = (
        files.records().groupBy("source_file").agg(F.count("*").alias("data_lines"))
    )
    actual = F.array_remove(F.array_distinct("header"), "")
    expected = F.lit(list(expected_cols))
    return headers.join(line_counts, "source_file", "left").select(
        "source_file",
        F.array_join(F.array_except(actual, expected), ",").alias("added_columns"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
    )


def malformed_lines(files: CsvFiles, column_types: Mapping[str, str]) -> DataFrame:
    """Return data lines that do not match their header's field count or ``column_types``.

    ``reason`` is 'too_few_fields', 'too_many_fields' or 'bad_value'. For 'bad_value',
    ``bad_columns`` lists the invalid columns alphabetically. Empty fields are valid for any type.
    """
    typed_cols = sorted(
        name for name, data_type in column_types.items() if data_type in STRICT_PATTERNS
    )
    type_mismatches = {
        name: (requested_field(index) != "")
        & ~matches_strict_format(requested_field(index), column_types[name])
        for index, name in enumerate(typed_cols)
    }
    checked_df = files.records(typed_cols).withColumns(
        {
            "surplus": F.size("fields") - F.col("width"),
            "unfit": concat_matching_labels(type_mismatches),
        }
    )
    field_count_diff = F.col("surplus")
    error = F.struct(
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .otherwise("bad_value")
        .alias("reason"),
        F.when(field_count_diff == 0, F.col("unfit")).alias("bad_columns"),
    )
    # Avoid a filter: predicate pushdown would re-evaluate the line split for every column.
    errors = F.when((field_count_diff != 0) | (F.col("unfit") != ""), F.array(error))
    return checked_df.select("source_file", "line_no", "line_text", F.inline(errors))


def infer_types(files: CsvFiles, ragged_lines: bool = False) -> DataFrame:
    """Infer the narrowest Spark type that can hold all values of each column.

    Lines whose field count differs from their header's are included only if ``ragged_lines`` is
    set. Returns ``column_name``, ``value_count``, ``inferred_type`` and ``zero_padded``, the number
    of values that would lose leading zeros in a numeric cast.
    """
    # Null out repeated header names so that their values are excluded below.
    deduplicated_header = F.transform(
        "header",
        lambda name, index: F.when(F.array_position("header", name) == index + 1, name),
    )
    normalized_files = CsvFiles(
        files.lines, files.stretches.withColumn("header", deduplicated_header)
    )
    include_line = F.lit(ragged_lines) | (F.size("fields") == F.col("width"))
    name_value_pairs = F.when(include_line, F.arrays_zip("header", "fields"))
    value = F.col("value")
    observed_types = F.sort_array(F.collect_set("kind"))
    common_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(observed_types == F.lit(["double", "int"]), "double")
        .otherwise("string")
    )
    column_stats = (
        normalized_files.records()
        .select(F.inline(name_value_pairs).alias("column_name", "value"))
        .filter(value != "")
        .groupBy("column_name", narrowest_type(value).alias("kind"))
        .agg(
            F.count("*").alias("values"),
            F.count_if(is_zero_padded(value)).alias("padded"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("values").alias("value_count"),
            F.sum("padded").alias("zero_padded"),
            common_type.alias("inferred_type"),
        )
    )
    return (
        files.header_names()
        .join(column_stats, "column_name", "left")
        .fillna({"value_count": 0, "zero_padded": 0, "inferred_type": "string"})
    )
