"""Type 2 slowly changing dimensions (SCD2), built from a series of full snapshots.

A version is valid from ``valid_from`` to ``valid_to`` inclusive; a null ``valid_to`` is open-ended.
Any number of snapshots can be applied in one pass. Window functions here run on rows that are
already unique by key and date, so each window partition has at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.rows import any_null, content_hash
from farebook.model import RECORD_ORDER, Dimension
from farebook.operators.days import pair_with_next_day
from farebook.operators.dedup import keep_latest
from farebook.operators.joins import splittable_join
from farebook.operators.validation import Split, split_required


def clean_snapshots(raw_snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest valid record for each key and snapshot date.

    Validation runs before deduplication so that a newer invalid row never replaces a valid one.
    """
    valid_df = split_required(raw_snapshots, dimension.required).valid
    return keep_latest(valid_df, dimension.grain, RECORD_ORDER)


def get_latest_snapshots(raw_snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest clean snapshot for each key."""
    valid_df = split_required(raw_snapshots, dimension.required).valid
    return keep_latest(valid_df, dimension.keys, ["snapshot_date", *RECORD_ORDER])


def collapse_runs(
    states: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Merge consecutive states with equal attributes into versions, using null-safe equality.

    ``states`` has one row per key and ``valid_from``. The first row of each run is kept with all
    its columns, plus ``valid_to`` and ``is_current``.
    """
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    state = F.struct(*attributes)
    return (
        states.withColumn("_repeated", state.eqNullSafe(F.lag(state).over(key_window)))
        .filter("NOT _repeated")
        .drop("_repeated")
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(key_window), 1))
        .withColumn("is_current", F.isnull("valid_to"))
    )


def build_history(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD2 history from clean snapshots. Keys missing from a snapshot are not expired."""
    versions = collapse_runs(
        _snapshots_to_states(snapshots, dimension), dimension.keys, dimension.attributes
    )
    return _with_hash(versions, dimension).select(*version_columns(dimension))


def version_columns(dimension: Dimension) -> list[str]:
    """Return the column names of a version, excluding the surrogate key."""
    metadata_cols = ["content_hash", "valid_from", "valid_to", "is_current"]
    return [*dimension.keys, *dimension.attributes, *metadata_cols]


def version_key(dimension: Dimension) -> Column:
    """Return the hex SHA-256 of the business key and start date, which is stable across rebuilds."""
    business_key = F.concat_ws("||", *dimension.keys)
    return F.sha2(F.concat(business_key, F.col("valid_from").cast("string")), 256)


def build_history_with_last_confirmed(
    snapshots: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build SCD2 history from clean snapshots, with each version's ``last_confirmed`` date."""
    key_window = Window.partitionBy(*dimension.keys).orderBy("valid_from")
    states = _snapshots_to_states(snapshots, dimension).withColumns(
        {
            "_seen_before": F.lag("valid_from").over(key_window),
            "_seen_last": F.max("valid_from").over(Window.partitionBy(*dimension.keys)),
        }
    )
    last_confirmed = F.coalesce(F.lead("_seen_before").over(key_window), "_seen_last")
    return collapse_runs(states, dimension.keys, dimension.attributes).select(
        *dimension.keys,
        "valid_from",
        "valid_to",
        "is_current",
        *dimension.attributes,
        last_confirmed.alias("last_confirmed"),
    )


def build_history_with_closures(
    raw_snapshots: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build SCD2 history, expiring a version when its key is missing from a snapshot.

    A key that reappears starts a new version. An invalid row contributes no attributes but still
    marks its key as present. ``end_reason`` is 'changed', 'removed' or null.
    """
    flagged_df = raw_snapshots.dropna(subset=dimension.grain).withColumn(
        "_valid", ~any_null(dimension.required)
    )
    snapshot_dates = pair_with_next_day(flagged_df.filter("_valid"), "snapshot_date")
    snapshots = splittable_join(
        keep_latest(flagged_df, dimension.grain, ["_valid", *RECORD_ORDER]),
        snapshot_dates,
        ["snapshot_date"],
        "inner",
    )
    descending_window = Window.partitionBy(*dimension.keys).orderBy(
        F.desc("snapshot_date")
    )
    in_next_snapshot = (
        F.lag("snapshot_date").over(descending_window).eqNullSafe(F.col("next_day"))
    )
    states = (
        snapshots.withColumn("_absent_on", F.when(~in_next_snapshot, F.col("next_day")))
        .withColumn(
            "_listed_until", F.date_sub(F.min("_absent_on").over(descending_window), 1)
        )
        .filter("_valid")
        .withColumnRenamed("snapshot_date", "valid_from")
    )
    versions = collapse_runs(
        states, dimension.keys, [*dimension.attributes, "_listed_until"]
    )
    end_date = F.least("valid_to", "_listed_until")
    end_reason = F.when(end_date == F.col("_listed_until"), "removed").when(
        end_date.isNotNull(), "changed"
    )
    return versions.select(
        *dimension.keys,
        "valid_from",
        end_date.alias("valid_to"),
        *dimension.attributes,
        end_reason.alias("end_reason"),
    )


def join_current_version(
    snapshots: DataFrame, history_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add each key's current stored version as the struct ``current``, or null if there is none.

    Its fields are ``key``, ``valid_from``, ``content_hash`` and ``state``, a struct of the
    attributes. If multiple rows are flagged as current, the highest surrogate key is used.
    """
    current_struct = F.struct(
        F.col(dimension.surrogate_key).alias("key"),
        "valid_from",
        "content_hash",
        F.struct(*dimension.attributes).alias("state"),
    )
    current_versions = keep_latest(
        history_df.filter("is_current"), dimension.keys, [dimension.surrogate_key]
    )
    lookup_df = current_versions.select(
        *dimension.keys, current_struct.alias("current")
    )
    return snapshots.join(lookup_df, list(dimension.keys), "left")


def classify_changes(
    snapshot: DataFrame, history_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify snapshot rows as 'new', 'changed' or 'unchanged' using the stored content hashes.

    ``attributes_differ`` compares the values directly, to catch changes that the hashes miss.
    """
    has_current_version = F.isnotnull("current")
    change_kind = (
        F.when(~has_current_version, "new")
        .when(F.col("content_hash") != F.col("current.content_hash"), "changed")
        .otherwise("unchanged")
    )
    attributes_differ = F.when(
        has_current_version, F.struct(*dimension.attributes) != F.col("current.state")
    )
    return _with_hash(
        join_current_version(snapshot, history_df, dimension), dimension
    ).select(
        *dimension.grain,
        "content_hash",
        F.col("current.key").alias("current_sk"),
        change_kind.alias("change_kind"),
        attributes_differ.alias("attributes_differ"),
    )


def build_new_versions(
    history_df: DataFrame, snapshots: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build the versions that clean snapshots add after each key's current stored version.

    Snapshots dated on or before that version's start are ignored, which makes replays idempotent.
    On a key's first new version, ``replaces`` is the surrogate key of the version to expire.
    """
    key_window = Window.partitionBy(*dimension.keys).orderBy("valid_from")
    newer_states = join_current_version(
        _snapshots_to_states(snapshots, dimension), history_df, dimension
    ).filter("current.valid_from IS NULL OR valid_from > current.valid_from")
    is_first = F.row_number().over(key_window) == 1
    matches_current = F.struct(*dimension.attributes).eqNullSafe(F.col("current.state"))
    versions = (
        collapse_runs(newer_states, dimension.keys, dimension.attributes)
        .withColumn("_continues", is_first & matches_current)
        .filter("NOT _continues")
        .withColumn("replaces", F.when(is_first, F.col("current.key")))
    )
    return _with_hash(versions, dimension).select(
        *version_columns(dimension), "replaces"
    )


def expire_versions(
    history_df: DataFrame, new_versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return all stored rows, expiring those superseded by the output of ``build_new_versions``.

    An expired version ends on the day before its replacement starts.
    """
    end_dates = new_versions.dropna(subset="replaces").select(
        F.col("replaces").alias(dimension.surrogate_key),
        F.date_sub("valid_from", 1).alias("_end"),
    )
    expiry_updates = {
        "valid_to": F.coalesce("_end", "valid_to"),
        "is_current": F.isnull("_end") & F.col("is_current"),
    }
    joined_df = history_df.join(end_dates, dimension.surrogate_key, "left")
    return joined_df.withColumns(expiry_updates).select(*history_df.columns)


def compare_histories(
    history_df: DataFrame, expected_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Diff two histories, returning one row per key and ``valid_from`` where they differ.

    ``change_kind`` is 'added', 'removed' or 'altered'. The structs ``old`` and ``new`` hold each
    side's remaining version columns, and the surrogate key comes from ``history_df``.
    """
    join_keys = [*dimension.keys, "valid_from"]
    content = F.struct(
        *(name for name in version_columns(dimension) if name not in join_keys)
    )
    old_df = history_df.select(
        *join_keys, dimension.surrogate_key, content.alias("old")
    )
    new_df = expected_df.select(*join_keys, content.alias("new"))
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("altered")
    )
    return (
        old_df.join(new_df, join_keys, "full")
        .filter(~F.equal_null("old", "new"))
        .withColumn("change_kind", change_kind)
    )


def repair_history(history_df: DataFrame, dimension: Dimension) -> Split:
    """Repair corrupt history into contiguous versions per key, preserving surrogate keys.

    Retained rows are flagged ``repaired`` if their end date, current flag or hash changed. Rows
    with a null key or start date, duplicates and redundant versions are rejected unchanged.
    """
    dedup_keys = [*dimension.keys, "valid_from"]
    derived_fields = F.struct("content_hash", "valid_to", "is_current")
    deduplicated_df = keep_latest(
        history_df.dropna(subset=dedup_keys), dedup_keys, [dimension.surrogate_key]
    )
    versions = collapse_runs(
        deduplicated_df.withColumn("_old", derived_fields),
        dimension.keys,
        dimension.attributes,
    )
    valid_df = _with_hash(versions, dimension).select(
        *history_df.columns, (derived_fields != F.col("_old")).alias("repaired")
    )
    rejected_df = history_df.join(valid_df, dimension.surrogate_key, "left_anti")
    return Split(valid_df, rejected_df)


def _snapshots_to_states(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    valid_from = F.col("snapshot_date").alias("valid_from")
    return snapshots.select(*dimension.keys, *dimension.attributes, valid_from)


def _with_hash(df: DataFrame, dimension: Dimension) -> DataFrame:
    return df.withColumn("content_hash", content_hash(dimension.attributes))
