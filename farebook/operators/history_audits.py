"""Audits for SCD2 dimensions and their source snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.rows import content_hash, matching_labels
from farebook.functions.text import normalize_text
from farebook.model import Dimension
from farebook.operators.audits import check_expectations
from farebook.operators.days import pair_with_next_day
from farebook.operators.history import get_latest_snapshots
from farebook.operators.joins import splittable_join
from farebook.operators.ordering import with_lag_and_lead
from farebook.operators.temporal import (
    Lookup,
    count_covering_versions,
    point_in_time_join,
)
from farebook.operators.validation import split_required
from farebook.sources.scratch import materialize


def audit_history(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per stored version and ``problem``, with the surrogate and business keys.

    A corrupt dimension can have any number of versions per key, so this avoids processing all of a
    key's versions in a single task.
    """
    keys = dimension.keys
    complete_df, incomplete_df = split_required(history_df, [*keys, "valid_from"])
    current_counts = complete_df.groupBy(*keys).agg(
        F.count_if("is_current").alias("current_rows")
    )
    versions = with_lag_and_lead(
        complete_df.withColumn("state", F.struct(*dimension.attributes)),
        keys,
        order=["valid_from", dimension.surrogate_key],
        columns=["valid_from", "state"],
    )
    valid_to = F.col("valid_to")
    next_valid_from = F.col("next.valid_from")
    checks = {
        "inverted": valid_to < F.col("valid_from"),
        "overlap": next_valid_from.isNotNull()
        & (valid_to.isNull() | (valid_to >= next_valid_from)),
        "gap": F.datediff(next_valid_from, valid_to) > 1,
        "redundant": F.col("state") == F.col("previous.state"),
        "wrong_flag": ~F.col("is_current").eqNullSafe(valid_to.isNull()),
        "multiple_current": F.col("is_current") & (F.col("current_rows") > 1),
        "no_current": next_valid_from.isNull() & (F.col("current_rows") == 0),
        "stale_hash": ~F.col("content_hash").eqNullSafe(
            content_hash(dimension.attributes)
        ),
    }
    violations = splittable_join(versions, current_counts, keys).select(
        dimension.surrogate_key,
        F.explode(matching_labels(checks)).alias("problem"),
        *keys
    )
    return violations.unionByName(
        incomplete_df.select(
            dimension.surrogate_key, F.lit("incomplete").alias("problem"), *keys
        )
    )


def count_versions(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the stored versions, current versions and distinct states for each key."""
    return history_df.groupBy(*dimension.keys).agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_versions"),
        F.count_distinct(F.struct(*dimension.attributes)).alias("distinct_states"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
    )


def find_unmatched_snapshots(
    snapshots: DataFrame, history_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return clean snapshots that are not covered by a stored version with the same attributes.

    ``problem`` is 'no_version' if ``covering_versions`` is 0, otherwise 'different_attributes'.
    """
    match_cols = [*dimension.keys, *dimension.attributes]
    snapshot_states = snapshots.select(*match_cols, "snapshot_date")
    unmatched_df = count_covering_versions(
        snapshot_states, history_df, match_cols, "snapshot_date", "equal"
    ).filter("equal = 0")
    coverage_df = count_covering_versions(
        unmatched_df.select(*dimension.grain),
        history_df,
        dimension.keys,
        "snapshot_date",
        "covering_versions",
    )
    has_no_version = F.col("covering_versions") == 0
    return coverage_df.withColumn(
        "problem",
        F.when(has_no_version, "no_version").otherwise("different_attributes"),
    )


def detect_attribute_changes(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per attribute that differs from the key's previous clean snapshot.

    ``is_cosmetic`` flags changes that only affect case, leading or trailing spaces, or Unicode
    normalization. ``is_reversal`` flags changes that revert to an earlier value for the key.
    """
    key_window = Window.partitionBy(*dimension.keys).orderBy("snapshot_date")

    def build_change_struct(attribute: str) -> Column:
        value = F.col(attribute).cast("string")
        return F.struct(
            F.lit(attribute).alias("attribute_name"),
            F.lag("snapshot_date").over(key_window).alias("previous_date"),
            F.lag(value).over(key_window).alias("old_value"),
            value.alias("new_value"),
        )

    # Keep initial values for now, because a later change can revert to them.
    changes = (
        snapshots.withColumn(
            "steps", F.array(*map(build_change_struct, dimension.attributes))
        )
        .select(*dimension.grain, F.inline("steps"))
        .filter("previous_date IS NULL OR NOT old_value <=> new_value")
    )
    value_window = Window.partitionBy(*dimension.keys, "attribute_name", "new_value")
    first_seen_date = F.min("snapshot_date").over(value_window)
    return (
        changes.withColumn("is_reversal", first_seen_date < F.col("snapshot_date"))
        .dropna(subset="previous_date")
        .withColumn(
            "is_cosmetic",
            normalize_text("old_value").eqNullSafe(normalize_text("new_value")),
        )
        .select(*changes.columns, "is_cosmetic", "is_reversal")
    )


def check_planned_changes(
    snapshots: DataFrame, planned_changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Reconcile planned changes with those ``detect_attribute_changes`` finds in clean snapshots.

    ``planned_changes`` has the keys, ``effective_date``, ``attribute_name`` and ``new_value``. A
    planned change matches if it occurs in the key's first snapshot on or after that date. Returns
    the output of ``check_expectations``, with the snapshot date as ``change_date`` where available.
    """
    change_cols = [*dimension.keys, "attribute_name", "new_value"]
    # Use a struct as the join key so that changes with a null new value still match.
    change_key = F.struct(*change_cols).alias("change")
    actual_df = materialize(
        detect_attribute_changes(snapshots, dimension).select(
            change_key,
            F.col("snapshot_date").alias("change_date"),
            F.date_add("previous_date", 1).alias("valid_from"),
            F.col("snapshot_date").alias("valid_to"),
        )
    )
    planned_df = planned_changes.select(change_key, "effective_date")
    expected_df = point_in_time_join(
        planned_df, "effective_date", Lookup(actual_df, ["change"], ["change_date"])
    ).withColumn("change_date", F.coalesce("change_date", "effective_date"))
    outcomes = check_expectations(actual_df, expected_df, ["change", "change_date"])
    return outcomes.select("change.*", "change_date", "outcome", "reports")


def compute_churn(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Count ``listed``, ``added``, ``changed``, ``unchanged`` and ``removed`` keys per snapshot.

    Each snapshot is compared with ``previous_date``, the preceding snapshot date across all keys.
    """
    key_window = Window.partitionBy(*dimension.keys).orderBy("snapshot_date")
    state = F.struct(*dimension.attributes)
    transitions = snapshots.select(
        "snapshot_date",
        F.lag("snapshot_date").over(key_window).alias("seen_on"),
        (state == F.lag(state).over(key_window)).alias("same"),
    )
    cohorts = transitions.groupBy("snapshot_date", "seen_on").agg(
        F.count("*").alias("size"), F.count_if("same").alias("same")
    )
    daily_counts = cohorts.groupBy("snapshot_date").agg(
        F.sum("size").alias("listed"),
        F.max(F.struct("seen_on", "size", "same")).alias("latest"),
    )
    # An unpartitioned window is safe here because there is only one row per date.
    date_window = Window.orderBy("snapshot_date")
    return (
        daily_counts.withColumns(
            {
                "previous_date": F.lag("snapshot_date").over(date_window),
                "listed_before": F.lag("listed", default=0).over(date_window),
            }
        )
        .selectExpr(
            "*",
            "if(latest.seen_on = previous_date, latest.size, 0) AS stayed",
            "if(latest.seen_on = previous_date, latest.same, 0) AS unchanged",
        )
        .selectExpr(
            "snapshot_date",
            "previous_date",
            "listed",
            "listed - stayed AS added",
            "stayed - unchanged AS changed",
            "unchanged",
            "listed_before - stayed AS removed",
        )
    )


def find_removed_keys(raw_snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the last clean snapshot of each key that is missing from the latest snapshot.

    ``missing_since`` is the first snapshot date, across all keys, after the key was last seen.
    """
    valid_df = split_required(raw_snapshots, dimension.required).valid
    latest_snapshots = get_latest_snapshots(raw_snapshots, dimension)
    superseded_dates = pair_with_next_day(valid_df, "snapshot_date").dropna()
    removed_df = splittable_join(
        latest_snapshots, superseded_dates, ["snapshot_date"], "inner"
    )
    return removed_df.withColumnRenamed("next_day", "missing_since")
