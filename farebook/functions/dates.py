"""Column expressions for event dates, file dates and ingestion times.

Timestamps are timezone-naive (``timestamp_ntz``), so nothing here depends on the session time zone.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trips at or after this minute of the day can miss the daily export and arrive in the next file.
DAY_CUTOFF_MINUTE = 23 * 60 + 45

# Some earlier dates shift during Parquet predicate pushdown, so the filter matches no rows.
_GREGORIAN_START = date(1582, 10, 15)


def file_date(path: Column | str) -> Column:
    """Extract the date from a path ending in ``YYYY_MM_DD.csv``; null if missing or invalid."""
    suffix = F.right(path, F.lit(len("YYYY_MM_DD.csv")))
    date_str = F.regexp_extract(
        suffix, r"\A((?!0000)[0-9]{4}_[0-9]{2}_[0-9]{2})\.csv\z", 1
    )
    return F.replace(date_str, F.lit("_"), F.lit("-")).try_cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def is_after_day_cutoff(timestamp: Column | str) -> Column:
    """Check whether a timestamp is at or after the daily export cutoff and may arrive a day late."""
    return F.hour(timestamp) * 60 + F.minute(timestamp) >= DAY_CUTOFF_MINUTE


def as_timestamp_ntz(value: date) -> Column:
    """Convert a datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current time as a literal, in UTC to avoid daylight saving shifts."""
    return as_timestamp_ntz(datetime.now(timezone.utc).replace(tzinfo=None))


def before(column: str, cutoff: date) -> Column:
    """Check whether a date or timestamp column is before ``cutoff`` (midnight if it is a date)."""
    return F.col(column) < as_timestamp_ntz(cutoff)


def period_conditions(column: str, cutoffs: Sequence[date]) -> list[Column]:
    """Build predicates for the disjoint, exhaustive time ranges split at ascending ``cutoffs``."""
    lower_bounds = [F.lit(True), *(~before(column, cutoff) for cutoff in cutoffs)]
    upper_bounds = [*(before(column, cutoff) for cutoff in cutoffs), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def is_in_dates(column: str, dates: Iterable[date | None]) -> Column:
    """Check whether a date column is in ``dates``, where ``None`` matches null."""
    date_set = set(dates)
    non_null_dates = date_set - {None}
    if not non_null_dates:
        condition = F.lit(False)
    elif min(non_null_dates) < _GREGORIAN_START:
        condition = F.array_contains(date_array(non_null_dates), F.col(column))
    else:
        condition = F.expr(f"`{column}` IN ({_date_literals(non_null_dates)})")
    return condition | F.isnull(column) if None in date_set else condition


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal of ``dates`` in ascending order."""
    return F.expr(f"array({_date_literals(dates)})").cast("array<date>")


def _date_literals(dates: Iterable[date]) -> str:
    """Format dates as SQL literals, which take one JVM call instead of several per ``lit``."""
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
