"""Point-in-time joins that match each fact to the dimension version valid on its date."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.dates import date_array
from farebook.model import Dimension
from farebook.operators.days import get_distinct_days
from farebook.operators.dedup import keep_latest
from farebook.operators.history import collapse_runs
from farebook.operators.joins import keyed_join, splittable_join
from farebook.operators.validation import split_required
from farebook.sources.scratch import materialize

# At this many versions per key, comparing every fact with every version becomes too slow.
HOT_KEY_MIN_VERSIONS = 200


@dataclass(frozen=True)
class Lookup:
    """Dimension ``versions``, their join ``keys``, the ``columns`` to add and an output prefix."""

    versions: DataFrame
    keys: Sequence[str]
    columns: Sequence[str]
    prefix: str = ""


def covers(day: Column, start: str = "valid_from", end: str = "valid_to") -> Column:
    """Return whether a date is within an inclusive interval. A null end means open-ended."""
    return day.between(F.col(start), F.coalesce(end, F.lit(date.max)))


def point_in_time_join(
    facts: DataFrame, at: str, *lookups: Lookup, hot_keys: bool = True
) -> DataFrame:
    """Add each lookup's columns from the version valid on the date in column ``at``.

    Lookups are applied in order, so a later one can join on a column added by an earlier one.
    Unmatched facts get nulls. Overlapping versions duplicate facts; use
    ``count_covering_versions`` to measure the fan-out beforehand.

    Pass ``hot_keys=False`` for facts already aggregated by key and day. They are not skewed, so
    the join can share its shuffles with upstream and downstream operators.
    """
    join_fn = splittable_join if hot_keys else keyed_join
    for lookup in lookups:
        versions_df = lookup.versions.select(
            *lookup.keys,
            *(F.col(name).alias(lookup.prefix + name) for name in lookup.columns),
            F.col("valid_from").alias("_start"),
            F.col("valid_to").alias("_end"),
        )
        is_valid = covers(F.col(at), "_start", "_end")
        facts = join_fn(facts, versions_df, lookup.keys, condition=is_valid).drop(
            "_start", "_end"
        )
    return facts


def find_hot_keys(
    versions: DataFrame, keys: Sequence[str], crowded_from: int = HOT_KEY_MIN_VERSIONS
) -> DataFrame:
    """Return the keys that have at least ``crowded_from`` versions."""
    version_counts_df = versions.groupBy(*keys).agg(F.count("*").alias("_crowd"))
    return version_counts_df.filter(F.col("_crowd") >= crowded_from).dropna()


def stored_versions_join(
    facts: DataFrame, at: str, lookup: Lookup, crowded_from: int = HOT_KEY_MIN_VERSIONS
) -> DataFrame:
    """Run ``point_in_time_join`` against a stored dimension with any number of versions per key.

    The plain join compares each fact with every version of its key. For hot keys, which have at
    least ``crowded_from`` versions, each version is exploded over the fact dates it covers and
    equi-joined on the date, so the cost scales with the output size.
    """
    keys = list(lookup.keys)
    hot_keys_df = materialize(find_hot_keys(lookup.versions, keys, crowded_from))
    if hot_keys_df.isEmpty():
        return point_in_time_join(facts, at, lookup)

    is_hot_key = F.isnotnull("_crowd")
    sentinel_day = F.lit(date.max)
    covered_days = _covered_days(day for day in get_distinct_days(facts, at) if day)
    versions_df = splittable_join(lookup.versions, hot_keys_df, keys).withColumn(
        "_day",
        F.explode(F.when(is_hot_key, covered_days).otherwise(F.array(sentinel_day))),
    )
    dated_facts_df = splittable_join(facts, hot_keys_df, keys).withColumn(
        "_day", F.when(is_hot_key, F.col(at)).otherwise(sentinel_day)
    )
    daily_lookup = replace(lookup, versions=versions_df, keys=[*keys, "_day"])
    return point_in_time_join(dated_facts_df, at, daily_lookup).drop("_crowd", "_day")


def as_known_join(
    facts: DataFrame, snapshots: DataFrame, dimension: Dimension, at: str, known_at: str
) -> DataFrame:
    """Run a bitemporal join: add the snapshot effective on date ``at``, as known at ``known_at``.

    Only valid snapshot records with ``ingested_at <= known_at`` are visible to a fact. Of those
    dated on or before ``at``, the latest record for the latest date supplies ``snapshot_date`` and
    the attributes. The date is resolved once per distinct key, day and time, then its revision.
    """
    valid_df = split_required(snapshots, dimension.required).valid
    point_cols = [*dimension.keys, at, known_at]
    dates_df = _resolve_known_dates(
        facts.select(point_cols).dropna().distinct(), valid_df, dimension, at, known_at
    )
    ingestion_window = Window.partitionBy(*dimension.grain).orderBy("ingested_at")
    attributes = F.struct(*dimension.attributes)
    # Drop unchanged redeliveries so that facts are only compared with actual revisions.
    revisions_df = (
        keep_latest(valid_df, [*dimension.grain, "ingested_at"], ["record_id"])
        .withColumn(
            "_repeated", attributes.eqNullSafe(F.lag(attributes).over(ingestion_window))
        )
        .filter("NOT _repeated")
        .select(
            *dimension.grain,
            *dimension.attributes,
            F.col("ingested_at").alias("_since"),
            F.lead("ingested_at").over(ingestion_window).alias("_until"),
        )
    )
    is_superseded = F.coalesce(F.col("_until") <= F.col(known_at), F.lit(False))
    is_effective = (F.col("_since") <= F.col(known_at)) & ~is_superseded
    matched_df = splittable_join(
        dates_df, revisions_df, dimension.grain, "inner", is_effective
    )
    return splittable_join(facts, matched_df.drop("_since", "_until"), point_cols)


def count_covering_versions(
    points: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    output_col: str,
) -> DataFrame:
    """Add the number of versions valid at each point. ``points`` must be unique by keys and date.

    Uses a running sum of net version starts and ends per key and day instead of a range join, so
    the cost does not depend on how many versions overlap.
    """
    running_window = Window.partitionBy(*keys).orderBy(at)
    return (
        points.unionByName(
            _version_count_deltas(versions, keys, at), allowMissingColumns=True
        )
        .withColumn(
            output_col, F.coalesce(F.sum("_step").over(running_window), F.lit(0))
        )
        .filter("_step IS NULL")
        .drop("_step")
    )


def sum_covered_points(
    points: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    by: Sequence[str],
) -> DataFrame:
    """Sum the points in each version's validity interval, grouped by the version columns ``by``.

    All columns of ``points`` other than the keys and date are measures. The totals match those of
    a point-in-time join, including overlaps, but need no range join: each version gets its key's
    total from its start date onward, minus the total after its end date.
    """
    grain = [*keys, at]
    measure_cols = [name for name in points.columns if name not in grain]
    deltas_df = materialize(_version_count_deltas(versions, keys, at, by))
    reverse_window = Window.partitionBy(*keys).orderBy(F.desc(at))
    suffix_sums_df = (
        points.dropna(subset=grain)
        .unionByName(deltas_df.select(grain), allowMissingColumns=True)
        .groupBy(grain)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measure_cols))
        .withColumns({name: F.sum(name).over(reverse_window) for name in measure_cols})
    )
    return (
        splittable_join(deltas_df, suffix_sums_df, grain)
        .groupBy(*by)
        .agg(
            *(F.sum(F.col("_step") * F.col(name)).alias(name) for name in measure_cols)
        )
    )


def versions_on(
    versions: DataFrame, days: Iterable[date], output_col: str
) -> DataFrame:
    """Explode each version over the ``days`` on which it is valid, stored in ``output_col``."""
    return versions.withColumn(output_col, F.explode(_covered_days(days)))


def overlay_histories(
    child_df: DataFrame, keys: Sequence[str], lookup: Lookup
) -> DataFrame:
    """Merge an SCD Type 2 history with that of the parent it references into a gapless timeline.

    ``child_df`` holds versions by ``keys``, with the lookup's keys as foreign keys. A new output
    version starts whenever those or the looked-up columns change. Both histories must be free of
    gaps and overlaps, like those produced by ``build_history``.
    """
    parent_df = lookup.versions.select(
        *lookup.keys,
        F.struct(*lookup.columns).alias("_found"),
        F.col("valid_from").alias("_start"),
        F.col("valid_to").alias("_end"),
        F.min("valid_from")
        .over(Window.partitionBy(*lookup.keys))
        .alias("_first_start"),
    )
    is_overlapping = covers(F.col("_start")) | covers(
        F.col("valid_from"), "_start", "_end"
    )
    overlap_segment = F.struct(
        F.greatest("valid_from", "_start").alias("valid_from"), "_found"
    )
    # A child can reference its parent before the parent's first version starts.
    unmatched_segment = F.when(
        (F.col("_start") == F.col("_first_start"))
        & (F.col("_start") > F.col("valid_from")),
        F.struct("valid_from", F.lit(None).alias("_found")),
    )
    segments_df = (
        splittable_join(child_df, parent_df, lookup.keys, condition=is_overlapping)
        .select(
            *keys, *lookup.keys, F.inline(F.array(overlap_segment, unmatched_segment))
        )
        .dropna(subset="valid_from")
    )
    parent_cols = {
        lookup.prefix + name: F.col("_found")[name] for name in lookup.columns
    }
    return collapse_runs(
        segments_df.withColumns(parent_cols).drop("_found"),
        keys,
        [*lookup.keys, *parent_cols],
    )


def _resolve_known_dates(
    points: DataFrame, valid_df: DataFrame, dimension: Dimension, at: str, known_at: str
) -> DataFrame:
    """Add the latest ``snapshot_date`` on or before ``at`` that was ingested by ``known_at``.

    Points without one are dropped. Two running maxima resolve a point: the latest date up to
    ``at``, if already ingested, or the latest ingested date, if not after ``at``. The fallback
    range join is only needed when snapshots arrived out of order. The windows hold at most one
    row per key, day and load.
    """
    keys = dimension.keys
    as_of_date = F.col(at)
    known_time = F.col(known_at)
    dates_df = valid_df.groupBy(*dimension.grain).agg(
        F.min("ingested_at").alias("since")
    )
    arrival_expr = "struct(snapshot_date, since) AS _offer"
    arrivals_df = dates_df.selectExpr(
        *keys, f"snapshot_date AS {at}", f"since AS {known_at}", arrival_expr
    )
    resolved_date = F.when(
        F.col("_due.since") <= known_time, F.col("_due.snapshot_date")
    ).when(
        F.col("_arrived.snapshot_date") <= as_of_date, F.col("_arrived.snapshot_date")
    )
    first_pass_df = materialize(
        points.unionByName(arrivals_df, allowMissingColumns=True)
        .withColumn("_due", F.max("_offer").over(Window.partitionBy(*keys).orderBy(at)))
        .withColumn(
            "_arrived",
            F.max("_offer").over(Window.partitionBy(*keys).orderBy(known_at)),
        )
        .filter("_offer IS NULL AND _due IS NOT NULL AND _arrived IS NOT NULL")
        .select(*points.columns, resolved_date.alias("snapshot_date"))
    )
    unresolved_df = first_pass_df.filter("snapshot_date IS NULL").drop("snapshot_date")
    is_eligible = (F.col("snapshot_date") <= as_of_date) & (
        F.col("since") <= known_time
    )
    fallback_df = (
        splittable_join(unresolved_df, dates_df, keys, "inner", is_eligible)
        .groupBy(*points.columns)
        .agg(F.max("snapshot_date").alias("snapshot_date"))
    )
    return first_pass_df.filter("snapshot_date IS NOT NULL").union(fallback_df)


def _version_count_deltas(
    versions: DataFrame, keys: Sequence[str], at: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the net change in the number of valid versions per key and day, as ``_step``."""
    valid_df = versions.dropna(subset=[*keys, "valid_from"]).filter(
        "valid_to IS NULL OR valid_to >= valid_from"
    )
    return (
        valid_df.selectExpr(
            *keys, *by, "stack(2, valid_from, 1, valid_to + 1, -1) AS (_day, _step)"
        )
        .dropna(subset="_day")
        .groupBy(*keys, *by, F.col("_day").alias(at))
        .agg(F.sum("_step").alias("_step"))
    )


def _covered_days(days: Iterable[date]) -> Column:
    return F.filter(date_array(days), lambda day: covers(day))
