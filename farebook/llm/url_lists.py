"""Match captures against URL blocklists and allowlists as of their fetch time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.operators.joins import splittable_join
from farebook.operators.ordering import with_lag_and_lead
from farebook.sources.scratch import materialize

# Sentinel end time for open-ended entries, in microseconds. Later than any real timestamp.
_MAX_TIMESTAMP_MICROS = (1 << 63) - 1

# Time is bucketed at several scales. Bucket width grows by this many bits at each scale.
_SCALE_BITS = 3


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log of list entries into validity intervals.

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``listed_at`` and ``expires_at``. A
    pattern is a domain, which also matches its subdomains, with optional leading path segments. A
    ``block`` or ``allow`` action is valid from ``listed_at`` until it expires or is superseded by a
    newer entry for the same list and pattern; ``remove`` only closes the previous interval. Ties on
    ``listed_at`` are broken by action (``block``, ``allow``, then ``remove``), then by latest
    expiry. Entries without a pattern, a timestamp or a known action are ignored. A null list name
    is treated as a separate list.

    The result has ``list_name``, the normalised ``pattern``, ``action``, ``valid_from`` and the
    exclusive ``valid_until``, which is null for open-ended intervals.
    """
    action = F.lower(F.trim("action"))
    precedence = F.array_position(F.lit(["remove", "allow", "block"]), action)
    host, segments = _parse_url(F.col("pattern"))
    deduplicated = (
        entries.filter((precedence > 0) & (host != "") & F.isnotnull("listed_at"))
        .groupBy(
            "list_name",
            F.concat_ws("/", host, segments).alias("pattern"),
            _to_micros("listed_at").alias("since"),
        )
        .agg(
            F.max(
                F.struct(
                    precedence.alias("precedence"),
                    F.coalesce(
                        _to_micros("expires_at"), F.lit(_MAX_TIMESTAMP_MICROS)
                    ).alias("expiry"),
                    action.alias("action"),
                )
            ).alias("winner")
        )
    )
    interval_end = F.least("winner.expiry", "next.since")
    return (
        with_lag_and_lead(deduplicated, ["list_name", "pattern"], ["since"], ["since"])
        .filter((F.col("winner.action") != "remove") & (interval_end > F.col("since")))
        .select(
            "list_name",
            "pattern",
            "winner.action",
            F.timestamp_micros("since").alias("valid_from"),
            F.timestamp_micros(
                F.nullif(interval_end, F.lit(_MAX_TIMESTAMP_MICROS))
            ).alias("valid_until"),
        )
    )


def match_captures_to_lists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to the best-matching list entry for its ``url`` as of ``fetched_at``.

    Active entries are ranked by longest host, then longest path, then ``block`` over ``allow``,
    then list name descending. The added columns ``blocked``, ``list_name``, ``pattern``,
    ``action``, ``valid_from`` and ``valid_until`` replace existing columns with those names. All
    rows are preserved, and rows without a matching entry, a URL or a timestamp are not blocked.
    Empty lists therefore block nothing, and duplicate captures get the same result.

    Each distinct URL and timestamp pair is evaluated once. All joins are equi-joins that can split
    skewed keys.
    """
    buckets = materialize(_bucket_intervals(intervals))
    dot_count = F.regexp_count(F.substring_index("pattern", "/", 1), F.lit(r"\."))
    slash_count = F.regexp_count("pattern", F.lit("/"))
    max_labels, max_depth = buckets.agg(
        F.max(dot_count + 1), F.max(slash_count)
    ).first()
    scales = buckets.groupBy("pattern").agg(F.collect_set("scale").alias("scales"))

    wrapped = captures.select(
        F.struct("*").alias("row"), "url", _to_micros("fetched_at").alias("at")
    )
    lookups = (
        wrapped.select("url", "at")
        .dropna()
        .distinct()
        .withColumns(dict(zip(("host", "segments"), _parse_url(F.col("url")))))
        .withColumn(
            "pattern", F.explode(_candidate_patterns(max_labels or 1, max_depth or 0))
        )
    )
    probes = (
        splittable_join(lookups, scales, ["pattern"], "inner")
        .select("url", "at", "pattern", F.explode("scales").alias("scale"))
        .withColumn("cell", F.expr("shiftright(at, scale)"))
    )
    is_active = F.expr("since <= at AND at < until")
    entry_cols = ["list_name", "pattern", "action", "valid_from", "valid_until"]
    ranked_entry = F.struct(
        F.length(F.substring_index("pattern", "/", 1)).alias("host_length"),
        F.length("pattern").alias("length"),
        (F.col("action") == "block").alias("blocked"),
        *entry_cols,
    )
    best_matches = (
        splittable_join(
            probes, buckets, ["pattern", "scale", "cell"], "inner", is_active
        )
        .groupBy("url", "at")
        .agg(F.max(ranked_entry).alias("verdict"))
    )
    input_cols = [
        name
        for name in captures.columns
        if name.lower() not in ("blocked", *entry_cols)
    ]
    return splittable_join(wrapped, materialize(best_matches), ["url", "at"]).select(
        *(F.col("row")[name].alias(name) for name in input_cols),
        F.coalesce("verdict.blocked", F.lit(False)).alias("blocked"),
        *(f"verdict.{name}" for name in entry_cols),
    )


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the one or two time buckets it overlaps, sized to its duration.

    Intervals for the same list and pattern never overlap, so each bucket holds only a few of them,
    no matter how often the pattern was added and removed.
    """
    duration = F.col("until").cast("double") - F.col("since").cast("double")
    bits = F.ceil(F.log2(F.greatest(duration, F.lit(1.0))) / _SCALE_BITS) * _SCALE_BITS
    bucket_ids = F.expr(
        "sequence(shiftright(since, scale), shiftright(until - 1, scale))"
    )
    return (
        intervals.select("list_name", "pattern", "action", "valid_from", "valid_until")
        .withColumn("since", _to_micros("valid_from"))
        .withColumn(
            "until", F.coalesce(_to_micros("valid_until"), F.lit(_MAX_TIMESTAMP_MICROS))
        )
        .filter("since < until")
        .withColumn("scale", F.least(bits, F.lit(63)).cast("int"))
        .withColumn("cell", F.explode(bucket_ids))
    )


def _candidate_patterns(max_labels: int, max_depth: int) -> Column:
    """Generate all patterns matching ``host`` and ``segments``, up to the given size limits."""
    host, segments = F.col("host"), F.col("segments")
    label_count = F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(max_labels))
    suffixes = F.transform(
        F.sequence(F.lit(1), label_count),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    # IP addresses have no parent domains, so they must match exactly.
    domains = F.when(host.rlike(r"^[0-9.]+$"), F.array(host)).otherwise(suffixes)
    depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_depth)))
    return F.flatten(
        F.transform(
            domains,
            lambda domain: F.transform(
                depths,
                lambda depth: F.concat_ws("/", domain, F.slice(segments, 1, depth)),
            ),
        )
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Extract the lowercase host and path segments; drop scheme, user, port, query and fragment."""
    regex = (
        r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#\s]*)([^?#\s]*)"
    )
    host = F.regexp_replace(
        F.regexp_extract(url, regex, 1), r"^\*?\.|\.?(:[0-9]*)?$", ""
    )
    return F.lower(host), F.array_remove(
        F.split(F.regexp_extract(url, regex, 2), "/"), ""
    )


def _to_micros(timestamp_col: str) -> Column:
    return F.unix_micros(F.col(timestamp_col).cast("timestamp"))
