"""Test hierarchy and clustering operators against brute-force traversals of small graphs."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random
from unittest import mock

import pytest

from farebook.operators import clusters, hierarchy
from farebook.operators.clusters import connected_components, cluster_by_proximity
from farebook.operators.hierarchy import compute_subtree_totals
from tests.support import assert_same_rows


def make_random_parent_map():
    """Return a parent map of disjoint graphs in which each node has a random parent or None."""
    choice = Random(1).choice
    groups = [range(start, start + 15) for start in range(0, 600, 15)]
    return {node: choice([*group, None]) for group in groups for node in group}


def make_cycle_with_tails():
    rng = Random(2)
    cycle = rng.sample(range(37), 37)
    tails = {node: rng.randrange(max(0, node - 40), node) for node in range(37, 120)}
    return dict(zip(cycle, cycle[1:] + cycle[:1])) | tails


HIERARCHIES = {
    "random graphs": make_random_parent_map(),
    "ring with tails": make_cycle_with_tails(),
    "ring of eight": {node: (node + 1) % 8 for node in range(8)},
    "unlisted parent of all": dict.fromkeys(range(100), 100),
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_subtree_totals_match_brute_force_traversal(frame, shape, monkeypatch):
    monkeypatch.setattr(hierarchy, "BLOCK_ROWS", 5)
    parents = HIERARCHIES[shape]
    subtrees = defaultdict(dict)
    for start in (parents.keys() | parents.values()) - {None}:
        node, depth = start, 0
        while node is not None and start not in subtrees[node]:
            subtrees[node][start] = depth
            node, depth = parents.get(node), depth + 1

    totals_df = compute_subtree_totals(
        frame("node int, parent int", *parents.items()),
        frame("node int, amount int", *((node, node) for node in subtrees)),
    )
    assert_same_rows(
        totals_df.select("node", "depth", "total.nodes", "total.amount"),
        [
            (node, max(tree.values()), len(tree), sum(tree))
            for node, tree in subtrees.items()
        ],
    )


def test_deep_hierarchy_converges_in_logarithmic_iterations(spark):
    edges_df = spark.range(1, 1000).selectExpr("id AS node", "id - 1 AS parent")
    with mock.patch.object(
        hierarchy, "materialize", wraps=hierarchy.materialize
    ) as spy:
        root = compute_subtree_totals(edges_df).filter("node = 0").first()
    assert (root.depth, root.total.nodes, root.loop) == (999, 1000, None)
    assert spy.call_count <= 11


def test_connected_components_converges_quickly_on_long_random_chains(frame):
    nodes = Random(3).sample(range(1000), 1000)
    chains = [nodes[:700], nodes[700:998], nodes[998:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    with mock.patch.object(clusters, "materialize", wraps=clusters.materialize) as spy:
        components_df = connected_components(frame("node int, other int", *edges))
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(components_df, expected)
    assert spy.call_count <= 12


def test_clustering_is_transitive_across_time_columns(frame):
    def at_hour(hour, seconds=0):
        return datetime(2024, 3, 10) + timedelta(hours=hour, seconds=seconds)

    chained = [
        (n, "rider", at_hour(n // 2, n % 2 * 120), at_hour((n + 1) // 2))
        for n in range(12)
    ]
    isolated = [
        (20, "rider", at_hour(0, 240.000001), None),
        (21, "other rider", at_hour(0), at_hour(0)),
        (22, None, at_hour(0), at_hour(0)),
        (23, None, at_hour(0), at_hour(0)),
        (24, "rider", None, None),
    ]
    df = frame(
        "id int, rider string, start timestamp_ntz, end timestamp_ntz",
        *chained,
        *isolated,
    )
    assert_same_rows(
        cluster_by_proximity(df, "id", "rider", ["start", "end"], 120),
        [(trip_id, "rider", 0, 12) for trip_id in range(12)],
    )


@pytest.mark.parametrize("slots_per_block", [1, 3, clusters.SLOTS_PER_BLOCK])
def test_clusters_match_pairwise_comparison_for_any_block_size(frame, slots_per_block):
    rng, max_gap = Random(5), timedelta(seconds=120)

    def random_timestamp():
        near_epoch = datetime(1970, 1, 1) + timedelta(
            seconds=rng.randint(-300, 300) * 30
        )
        return near_epoch if rng.random() < 0.7 else None

    trips = [
        (i, rng.choice("ab"), random_timestamp(), random_timestamp())
        for i in range(160)
    ]
    members = {i: {i} for i, *_ in trips}
    for (trip_id, rider, *times), (other_id, other_rider, *other_times) in combinations(
        trips, 2
    ):
        within_gap = any(
            a and b and abs(a - b) <= max_gap for a, b in zip(times, other_times)
        )
        if within_gap and rider == other_rider:
            merged = members[trip_id] | members[other_id]
            members.update(dict.fromkeys(merged, merged))
    expected = [(n, rider, min(members[n]), len(members[n])) for n, rider, *_ in trips]

    df = frame("id int, rider string, start timestamp_ntz, end timestamp_ntz", *trips)
    with mock.patch.object(clusters, "SLOTS_PER_BLOCK", slots_per_block):
        actual = cluster_by_proximity(
            df, "id", "rider", ["start", "end"], max_gap.seconds
        )
    assert_same_rows(actual, [row for row in expected if row[-1] > 1])


def test_identical_timestamps_do_not_cause_pairwise_join(spark):
    df = spark.range(200_000).selectExpr(
        "id", "'E1' AS rider", "TIMESTAMP_NTZ '2024' AS start"
    )
    actual = cluster_by_proximity(df, "id", "rider", ["start"], 120)
    assert_same_rows(
        actual.groupBy("cluster_id", "cluster_size").count(), [(0, 200_000, 200_000)]
    )
