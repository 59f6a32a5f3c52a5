"""Generic data quality audits. Each returns its findings as a DataFrame."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from farebook.functions.dates import is_after_day_cutoff, file_date
from farebook.functions.rows import any_null, row_hash
from farebook.functions.text import normalize_code
from farebook.operators.days import build_calendar
from farebook.operators.joins import splittable_join
from farebook.operators.sieve import KeySieve, is_large
from farebook.sources.scratch import materialize


def find_missing_days(
    df: DataFrame, date_col: str, start: date, end: date
) -> DataFrame:
    """Return the dates from ``start`` to ``end``, inclusive, that are missing from ``date_col``."""
    return build_calendar(df.sparkSession, start, end, date_col).subtract(
        df.select(date_col).distinct()
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``, ignoring keys containing nulls."""
    counts = df.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("copies"))
    return counts.filter("copies > 1")


def repeated_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full rows for the keys reported by ``find_duplicate_keys``.

    The keys are materialized first, which avoids shuffling the input when there are few of them.
    """
    duplicate_keys = materialize(find_duplicate_keys(df, keys).select(*keys))
    return splittable_join(df, duplicate_keys, keys, "left_semi")


def check_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary comparing the row count with the exact distinct key count."""
    has_null_key = any_null(keys)
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.count_if(has_null_key).alias("null_key_rows"),
        F.count_distinct(*keys).alias("distinct_keys"),
    )
    return counts.selectExpr(
        "*",
        "row_count - null_key_rows - distinct_keys AS surplus_rows",
        "row_count = distinct_keys AS is_unique",
    )


def find_file_date_mismatches(
    df: DataFrame, path_col: str, timestamp_col: str
) -> DataFrame:
    """Return rows whose event date differs from the date in their file name.

    Adds ``file_date``, ``event_date``, ``lag_days`` and ``drift_kind``: 'day_cut' for events after
    the daily cutoff that land in the next day's file, otherwise 'late' or 'early'.
    """
    lag_days = F.col("lag_days")
    drift_kind = (
        F.when((lag_days == 1) & is_after_day_cutoff(timestamp_col), "day_cut")
        .when(lag_days > 0, "late")
        .otherwise("early")
    )
    return (
        df.withColumns(
            {"file_date": file_date(path_col), "event_date": F.to_date(timestamp_col)}
        )
        .withColumn("lag_days", F.datediff("file_date", "event_date"))
        .filter(lag_days != 0)
        .withColumn("drift_kind", drift_kind)
    )


def count_row_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return one row with both row counts and the size of the multiset difference each way.

    Full rows are compared with null-safe equality, using one shuffle for both directions. Large
    inputs are prefiltered on a 64-bit hash of all columns, so only rows whose hash counts differ
    are shuffled in full.
    """
    combined = first.withColumn("_is_first", F.lit(True)).unionByName(
        second.withColumn("_is_first", F.lit(False))
    )
    first_count = first.count()
    second_count = second.count()
    # The hash does not capture null positions within nested values.
    is_flat = all(isinstance(field.dataType, AtomicType) for field in combined.schema)
    if is_flat and is_large(max(first_count, second_count)):
        combined = combined.withColumn("_row", row_hash(first.columns))
        count_diffs = combined.groupBy("_row").agg(
            F.expr("sum(if(_is_first, 1, -1)) AS _surplus")
        )
        combined = KeySieve.of_keys(
            count_diffs.filter("_surplus != 0"), ["_row"]
        ).caught(combined)
    counts = combined.groupBy(*first.columns).agg(
        F.count_if("_is_first").alias("_first"),
        F.count_if(~F.col("_is_first")).alias("_second"),
    )
    return counts.selectExpr(
        f"{first_count}L AS rows_first",
        f"{second_count}L AS rows_second",
        "coalesce(sum(greatest(_first - _second, 0)), 0) AS only_first",
        "coalesce(sum(greatest(_second - _first, 0)), 0) AS only_second",
    )


def check_expectations(
    findings: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reconcile actual audit findings with the expected findings.

    Returns one row per key on either side. ``outcome`` is 'confirmed', 'unexpected' or 'not_found',
    and ``reports`` is the number of rows in ``expected`` with that key.
    """
    actual_keys = findings.select(*keys, F.lit(True).alias("found")).distinct()
    expected_counts = expected.groupBy(*keys).agg(F.count("*").alias("reports"))
    outcome = (
        F.when(F.isnull("found"), "not_found")
        .when(F.isnull("reports"), "unexpected")
        .otherwise("confirmed")
    )
    return actual_keys.join(expected_counts, list(keys), "full").select(
        *keys,
        outcome.alias("outcome"),
        F.coalesce("reports", F.lit(0)).alias("reports"),
    )


def with_code_repairs(
    unmatched: DataFrame, reference: DataFrame, code_col: str
) -> DataFrame:
    """Look up unmatched codes in ``reference``, ignoring leading zeros and surrounding spaces.

    Adds the match count as ``candidates``, and ``repaired_code`` if there is exactly one match.
    """
    normalized_code = normalize_code(code_col).alias("_bare")
    lookup = reference.groupBy(normalized_code).agg(
        F.count_distinct(code_col).alias("candidates"),
        F.min(code_col).alias("repaired_code"),
    )
    return splittable_join(
        unmatched.select("*", normalized_code), lookup, ["_bare"]
    ).selectExpr(
        *unmatched.columns,
        "coalesce(candidates, 0) AS candidates",
        "if(candidates = 1, repaired_code, NULL) AS repaired_code",
    )
