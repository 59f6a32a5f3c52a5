"""Calendars and daily aggregates. Output size scales with the date range, not the row count."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.rows import checksum
from farebook.sources.inputs import create_small_dataframe

DailyChecksums = dict[str, str]


def build_calendar(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Build one row per day from ``start_date`` to ``end_date`` inclusive, in ``date_col``."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_col)
    )


def get_distinct_days(df: DataFrame, date_col: str) -> list[date | None]:
    """Return the distinct values of a date column in ascending order, nulls last."""
    days = [day for (day,) in df.select(date_col).distinct().collect()]
    return sorted(days, key=lambda day: (day is None, day))


def count_rows_per_day(df: DataFrame, date_col: str) -> Counter[date | None]:
    """Count the rows for each value of a date column."""
    return Counter(dict(df.groupBy(date_col).count().collect()))


def pair_with_next_day(df: DataFrame, date_col: str) -> DataFrame:
    """Return each distinct non-null date with the next date in the data as ``next_day``."""
    days = [day for day in get_distinct_days(df, date_col) if day]
    day_pairs = list(zip(days, [*days[1:], None]))
    return create_small_dataframe(
        df.sparkSession, day_pairs, f"{date_col} date, next_day date"
    )


def compute_day_checksums(df: DataFrame, date_col: str) -> DailyChecksums:
    """Compute a checksum of the rows for each non-null date, as a JSON-serializable dict."""
    checksums_df = (
        df.filter(F.col(date_col) <= date.max)
        .groupBy(date_col)
        .agg(checksum(df.columns))
    )
    return {day.isoformat(): str(value) for day, value in checksums_df.collect()}


def find_first_changed_day(
    previous: DailyChecksums | None, current: DailyChecksums
) -> date | None:
    """Return the earliest date on which two ``compute_day_checksums`` results differ, if any.

    Returns ``date.min`` if ``previous`` is None, since any day may have changed.
    """
    if previous is None:
        return date.min
    mismatches = previous.items() ^ current.items()
    return min((date.fromisoformat(day) for day, _ in mismatches), default=None)
