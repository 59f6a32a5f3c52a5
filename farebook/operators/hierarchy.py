"""Roll up totals over hierarchies of any depth, including those with cycles.

A full transitive closure would need O(nodes * depth) rows. Pointer jumping keeps one row per node
instead: in each iteration, a node propagates its partial total to the ancestor it points to and
then doubles the pointer's distance, so the number of iterations is logarithmic in the depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.operators.joins import splittable_join
from farebook.operators.ordering import BLOCK_ROWS
from farebook.sources.scratch import materialize

_RESULT_COLUMNS = ("node", "depth", "own", "total", "loop")


def compute_subtree_totals(
    edges: DataFrame, amounts: DataFrame | None = None
) -> DataFrame:
    """Sum the amounts of each node and all its descendants.

    ``edges`` has one row per node, with a non-null ``node`` and its ``parent``. ``amounts`` has a
    non-null ``node`` and numeric columns. A node only needs to appear in one of these places.

    Returns one row per node with ``depth``, the maximum shortest-path distance from any descendant,
    and the structs ``own`` and ``total``. Each struct holds the amounts and a ``nodes`` count.
    The total includes the node itself and counts every node once, even in a cycle. ``loop`` is the
    cycle's minimum node for nodes on a cycle, and null otherwise.
    """
    if amounts is None:
        amounts = edges.select("node").limit(0)
    measures = [name for name in amounts.columns if name != "node"]
    fields = ["nodes", *measures]
    state = materialize(_initial_state(edges, amounts, measures))
    jump_distance = 1
    while True:
        state = materialize(_jump_pointers(state, jump_distance, fields))
        jump_distance *= 2
        cycle_node_count = _count_cycle_nodes_if_converged(state, jump_distance)
        if cycle_node_count is not None:
            break
    state = state.withColumn("loop", F.lit(None).cast(state.schema["node"].dataType))
    return (
        _resolve_cycles(state, fields)
        if cycle_node_count
        else state.select(*_RESULT_COLUMNS)
    )


def _initial_state(
    edges: DataFrame, amounts: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Build one row per node, with its own amounts as the total and a pointer to its parent.

    ``lowest`` tracks the minimum node on the ancestor path and the distance to it. For nodes on a
    cycle, it converges to the cycle's ID and the node's position in the cycle.
    """
    parents = edges.select(F.col("parent").alias("node")).dropna(subset="node")
    combined_df = edges.unionByName(parents, allowMissingColumns=True).unionByName(
        amounts, allowMissingColumns=True
    )
    own_totals = F.struct(
        F.lit(1).cast("bigint").alias("nodes"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures),
    )
    nodes = combined_df.groupBy("node").agg(
        F.max("parent").alias("parent"), own_totals.alias("own")
    )
    return nodes.selectExpr(
        "*",
        "parent AS ancestor",
        "own AS total",
        "0L AS depth",
        "struct(node, 0L AS steps) AS lowest",
    )


def _jump_pointers(
    state: DataFrame, jump_distance: int, fields: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the distance that each node covers.

    On input, each total covers the descendants fewer than ``jump_distance`` hops away.
    """
    ancestors = state.selectExpr(
        "node AS ancestor",
        "ancestor AS next_ancestor",
        f"struct(lowest.node, lowest.steps + {jump_distance} AS steps) AS lowest_above",
    )
    descendant_totals = _aggregate_descendants(state, "ancestor", jump_distance, fields)
    return splittable_join(
        state.join(descendant_totals, "node", "left"), ancestors, ["ancestor"]
    ).select(
        "node",
        "parent",
        "own",
        F.col("next_ancestor").alias("ancestor"),
        _add_structs("total", "gathered", fields).alias("total"),
        F.greatest("depth", "gathered_depth").alias("depth"),
        F.least("lowest", "lowest_above").alias("lowest"),
        F.isnotnull("gathered").alias("was_pointed_at"),
        (F.col("lowest_above") < F.col("lowest")).alias("found_lower"),
    )


def _count_cycle_nodes_if_converged(state: DataFrame, jump_distance: int) -> int | None:
    """Return the number of nodes on cycles, or None if another iteration is needed.

    The set of pointer targets shrinks as the jump distance grows, until only cycle nodes remain.
    These agree on their cycle's minimum node once they have traversed the whole cycle.
    """
    target_count, next_target_count, unconverged_count = state.agg(
        F.count_distinct("ancestor"),
        F.count_distinct(F.when(F.col("was_pointed_at"), F.col("ancestor"))),
        F.count_if(F.col("was_pointed_at") & F.col("found_lower")),
    ).first()
    converged = target_count == next_target_count and (
        target_count <= jump_distance or unconverged_count == 0
    )
    return target_count if converged else None


def _resolve_cycles(state: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Recompute totals and depths for cycle nodes, which pointer jumping overcounts.

    Each cycle node's total covers the whole cycle and all subtrees attached to it.
    """
    cycle_flags = (
        state.selectExpr("ancestor AS node", "true AS on_loop").dropna().distinct()
    )
    flagged_df = state.join(cycle_flags, "node", "left")
    non_cycle_nodes = flagged_df.filter("on_loop IS NULL")
    cycle_nodes = materialize(
        flagged_df.filter("on_loop")
        .join(
            _aggregate_descendants(non_cycle_nodes, "parent", 1, fields), "node", "left"
        )
        .select(
            "node",
            "own",
            _add_structs("own", "gathered", fields).alias("total"),
            F.col("lowest.node").alias("loop"),
            F.col("lowest.steps").alias("place"),
            F.expr(f"lowest.steps div {BLOCK_ROWS}").alias("block"),
            F.expr("lowest.steps + coalesce(gathered_depth, 0)").alias("farthest"),
        )
    )
    cycle_window = Window.partitionBy("loop")
    preceding_frame = (Window.unboundedPreceding, -1)
    block_stats = (
        cycle_nodes.groupBy("loop", "block")
        .agg(
            F.count("*").alias("length"),
            F.max("farthest").alias("farthest"),
            _sum_struct_fields("total", fields).alias("total"),
        )
        .select(
            "loop",
            "block",
            F.sum("length").over(cycle_window).alias("length"),
            F.max("farthest").over(cycle_window).alias("farthest_of_all"),
            F.max("farthest")
            .over(cycle_window.orderBy("block").rowsBetween(*preceding_frame))
            .alias("ahead"),
            F.struct(
                *(
                    F.sum(f"total.{name}").over(cycle_window).alias(name)
                    for name in fields
                )
            ).alias("total"),
        )
    )
    # Paths that enter the cycle at a lower position must wrap around it to reach this node.
    preceding_window = (
        Window.partitionBy("loop", "block")
        .orderBy("place")
        .rowsBetween(*preceding_frame)
    )
    max_preceding_distance = F.greatest(
        "ahead", F.max("farthest").over(preceding_window)
    )
    depth = F.greatest(
        "farthest_of_all", max_preceding_distance + F.col("length")
    ) - F.col("place")
    resolved_df = splittable_join(
        cycle_nodes.drop("total"), block_stats, ["loop", "block"]
    )
    return (
        resolved_df.withColumn("depth", depth)
        .select(*_RESULT_COLUMNS)
        .union(non_cycle_nodes.select(*_RESULT_COLUMNS))
    )


def _aggregate_descendants(
    state: DataFrame, pointer_col: str, distance: int, fields: Sequence[str]
) -> DataFrame:
    """Aggregate totals and depths by the ancestor in ``pointer_col``, ``distance`` hops up."""
    return (
        state.filter(F.isnotnull(pointer_col))
        .groupBy(F.col(pointer_col).alias("node"))
        .agg(
            _sum_struct_fields("total", fields).alias("gathered"),
            (F.max("depth") + distance).alias("gathered_depth"),
        )
    )


def _sum_struct_fields(struct_col: str, fields: Sequence[str]) -> Column:
    return F.struct(*(F.sum(f"{struct_col}.{name}").alias(name) for name in fields))


def _add_structs(
    struct_col: str, nullable_struct_col: str, fields: Sequence[str]
) -> Column:
    sum_exprs = (
        f"{struct_col}.{name} + coalesce({nullable_struct_col}.{name}, 0) AS {name}"
        for name in fields
    )
    return F.expr(f"struct({', '.join(sum_exprs)})")
