"""Cluster rows by time proximity without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.operators.joins import splittable_join
from farebook.sources.scratch import materialize

# Time buckets (slots) per block. Blocks let multiple tasks process a single key in parallel.
SLOTS_PER_BLOCK = 5_000


def cluster_by_proximity(
    df: DataFrame, id_col: str, key: str, time_cols: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Cluster rows that share a ``key`` and are close in time on any of ``time_cols``.

    Two rows are linked if they differ by at most ``max_gap_seconds`` in any time column, and each
    cluster is a connected component of those links. Returns ``id_col`` and ``key`` for rows in
    clusters of two or more, with ``cluster_size`` and ``cluster_id`` (the cluster's minimum ID).
    Null keys and timestamps never create links.

    Rows are sessionized on each time column, and a row in multiple sessions connects them. The
    graph therefore has sessions as nodes and is much smaller than the input.
    """
    if max_gap_seconds < 1:
        raise ValueError("max_gap_seconds must be at least 1")
    keyed_df = materialize(df.dropna(subset=key).select(id_col, key, *time_cols))
    sessionized_df = keyed_df
    for axis, time_col in enumerate(time_cols):
        sessionized_df = splittable_join(
            sessionized_df.withColumn("slot", _time_bucket(time_col, max_gap_seconds)),
            _sessionize(keyed_df, key, time_col, axis, max_gap_seconds),
            [key, "slot"],
        )
    session_ids = F.flatten(
        F.array_compact(F.array(*(f"bursts_{axis}" for axis in range(len(time_cols)))))
    )
    linked_df = materialize(
        sessionized_df.select(id_col, key, session_ids.alias("bursts")).filter(
            "size(bursts) > 0"
        )
    ).withColumn("node", F.get("bursts", 0))
    components = connected_components(
        linked_df.select("node", F.explode("bursts").alias("other"))
    )
    members = splittable_join(linked_df, components, ["node"]).select(
        id_col, key, F.coalesce("component", "node").alias("component")
    )
    clusters = members.groupBy("component").agg(
        F.min(id_col).alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return splittable_join(members, clusters, ["component"]).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from an edge list with columns ``node`` and ``other``.

    Maps each ``node`` to its ``component``, identified by its minimum node. The minimum nodes
    themselves are omitted. The large-star and small-star steps are from Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). They never increase the edge count, and in practice
    converge in a logarithmic number of iterations even on long chains.
    """
    canonical_edges = edges.filter("node != other").select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    canonical_edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(_small_star(_large_star(canonical_edges)))
    return canonical_edges.toDF("node", "component")


def _time_bucket(time_col: str, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing a wall-clock timestamp."""
    second_of_day = (
        f"hour({time_col}) * 3600 + minute({time_col}) * 60 + second({time_col})"
    )
    return F.expr(
        f"floor((unix_date(date({time_col})) * 86400L + {second_of_day}) / {seconds})"
    )


def _sessionize(
    df: DataFrame, key: str, time_col: str, axis: int, seconds: int
) -> DataFrame:
    """Assign session IDs to each key's time buckets, excluding single-row sessions.

    All rows in a bucket are linked, so only its minimum and maximum timestamps matter, and they can
    only link to the two adjacent buckets. Sessions end at block boundaries. If the chain continues,
    the block's last bucket is also assigned to the first session of the next block.
    """

    def block_id(offset: int) -> Column:
        return F.floor((F.col("slot") + offset) / SLOTS_PER_BLOCK)

    def session_id(start: Column) -> Column:
        return F.struct(
            F.col(key).alias("key"), F.lit(axis).alias("axis"), start.alias("start")
        )

    # Replicate boundary buckets to the adjacent block so they can be compared with their neighbours.
    buckets = (
        df.dropna(subset=time_col)
        .groupBy(key, _time_bucket(time_col, seconds).alias("slot"))
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("size"),
        )
        .withColumn(
            "block", F.explode(F.array_distinct(F.array(*map(block_id, (-1, 0, 1)))))
        )
    )
    block_window = Window.partitionBy(key, "block").orderBy("slot")
    max_gap = F.expr(f"INTERVAL {seconds} SECONDS")
    links_to_previous = F.col("first") <= F.lag("last").over(block_window) + max_gap
    links_to_next = F.lead("first").over(block_window) <= F.col("last") + max_gap
    is_session_start = ~F.col("follows") | (block_id(-1) != F.col("block"))
    current_session = session_id(
        F.max(F.when(is_session_start, F.col("slot"))).over(block_window)
    )
    next_session = F.when(
        F.col("followed") & (block_id(1) != F.col("block")),
        session_id(F.col("slot") + 1),
    )
    return (
        buckets.withColumns(
            {
                "follows": F.coalesce(links_to_previous, F.lit(False)),
                "followed": links_to_next,
            }
        )
        .filter(
            (F.col("block") == block_id(0)) & F.expr("size > 1 OR follows OR followed")
        )
        .select(
            key,
            "slot",
            F.array_compact(F.array(current_session, next_session)).alias(
                f"bursts_{axis}"
            ),
        )
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return splittable_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        splittable_join(edges, _min_neighbours(edges), ["high"])
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND degree > 1").isEmpty()
