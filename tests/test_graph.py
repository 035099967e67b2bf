"""Tests comparing graph traversals with a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from lakeintake.operators import graph, joins, reach
from tests.building import collect_sorted, table


def random_edges(seed, nodes=40, edges=55):
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)]


def all_pairs_distances(edges):
    """Return the shortest hop count for every reachable (origin, node) pair."""
    children = defaultdict(set)
    distances = {}
    for src, dst in edges:
        children[src].add(dst)
    for origin in {node for edge in edges for node in edge}:
        frontier = {origin}
        hops = 0
        while frontier:
            distances.update({(origin, node): hops for node in frontier})
            frontier = {
                dst
                for src in frontier
                for dst in children[src]
                if (origin, dst) not in distances
            }
            hops += 1
    return distances


def edge_table(spark, edges):
    return table(spark, "src bigint, dst bigint", edges)


def collect_hop_counts(spark, edges):
    edges_df = edge_table(spark, edges)
    hops_df = graph.shortest_hops(
        edges_df, graph.nodes(edges_df).selectExpr("node AS origin", "node")
    )
    return {(origin, node): hops for origin, node, hops in hops_df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_hops(spark, seed):
    assert collect_hop_counts(spark, random_edges(seed)) == all_pairs_distances(
        random_edges(seed)
    )


@pytest.mark.parametrize("busy_degree", [0, 3])
def test_shortest_hops_when_path_doubling_is_too_expensive(
    spark, monkeypatch, busy_degree
):
    monkeypatch.setattr(graph, "BUSY_DEGREE", busy_degree)
    monkeypatch.setattr(graph, "MAX_FINDINGS", 4)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 2)
    assert collect_hop_counts(spark, random_edges(3)) == all_pairs_distances(
        random_edges(3)
    )


def test_reachable_nodes_are_deduplicated(spark):
    edges = random_edges(1)
    start_nodes = [0, 0, 5, 99]
    reachable_df = graph.find_reachable_nodes(
        edge_table(spark, edges),
        table(spark, "node bigint", [(node,) for node in start_nodes]),
    )
    expected = {
        *start_nodes,
        *(node for origin, node in all_pairs_distances(edges) if origin in start_nodes),
    }
    assert len(expected) > len(start_nodes) and collect_sorted(reachable_df) == [
        (node,) for node in sorted(expected)
    ]


def test_shortest_hops_fully_traverses_long_chain(spark):
    chain_df = edge_table(spark, [(node, node + 1) for node in range(1000)])
    hops_df = graph.shortest_hops(
        chain_df, table(spark, "origin bigint, node bigint", [(0, 0)])
    )
    assert collect_sorted(hops_df, "node", "hops") == [
        (node, node) for node in range(1001)
    ]


def test_chain_with_disconnected_hub_converges_quickly_and_materializes_only_new_rows(
    spark, monkeypatch
):
    row_counts = []

    def spy_materialize(df, materialize=graph.materialize_counted):
        materialized_df, count = materialize(df)
        row_counts.extend([count] * ("hops" in df.columns))
        return materialized_df, count

    monkeypatch.setattr(graph, "materialize_counted", spy_materialize)
    hub_edges = [
        edge for node in range(1000, 2500) for edge in ((node, -1), (-1, -node))
    ]
    edges_df = edge_table(spark, [(node, node + 1) for node in range(32)] + hub_edges)
    hops_df = graph.shortest_hops(
        edges_df, table(spark, "origin bigint, node bigint", [(0, 0)])
    )
    assert row_counts == [1, 2, 4, 8, 16, 2, 0] and hops_df.count() == 33


def test_start_nodes_are_reachable_without_edges(spark):
    hops_df = graph.shortest_hops(
        edge_table(spark, []),
        table(spark, "origin bigint, node bigint", [(1, 2), (1, 2)]),
    )
    assert collect_sorted(hops_df) == [(1, 2, 0)]


@pytest.mark.parametrize(
    "edges",
    [random_edges(4, edges=42), [(n, n + 1) for n in range(7)] + [(0, 7), (9, 9)]],
)
def test_longest_paths(spark, edges):
    nodes = {node for edge in edges for node in edge}
    expected = {}
    for _ in nodes:
        for node in nodes:
            parents = [src for src, dst in edges if dst == node != src]
            if all(parent in expected for parent in parents):
                expected[node] = max(
                    (expected[parent] + 1 for parent in parents), default=0
                )
    assert dict(graph.compute_longest_paths(edge_table(spark, edges)).collect()) == {
        node: expected.get(node) for node in nodes
    }


@pytest.mark.parametrize("landmarks", [1, graph.LANDMARKS])
def test_find_cycles_returns_strongly_connected_components(
    spark, monkeypatch, landmarks
):
    monkeypatch.setattr(graph, "LANDMARKS", landmarks)
    edges = random_edges(5) + [
        (0, 50),
        (50, 51),
        (51, 50),
        (51, 52),
        (52, 53),
        (53, 52),
        (60, 60),
    ]
    distances = all_pairs_distances(edges)
    components = {
        a: {b for start, b in distances if start == a and (b, a) in distances}
        for a, _ in distances
    }
    expected = sorted(
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert collect_sorted(graph.find_cycles(edge_table(spark, edges))) == expected


def test_connected_components_of_chain_star_and_random_graphs(spark):
    edges = (
        random_edges(6, edges=30)
        + [(n, n + 1) for n in range(100, 300)]
        + [(400, n) for n in range(401, 600)]
    )
    edges = [(src, dst) for src, dst in edges if src != dst]
    expected = defaultdict(set)
    actual = defaultdict(set)
    for origin, node in all_pairs_distances(edges + [(dst, src) for src, dst in edges]):
        expected[origin].add(node)
    for node, component in graph.connected_components(
        edge_table(spark, edges)
    ).collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


@pytest.mark.parametrize("min_hub_pairs", [1, reach.MIN_HUB_PAIRS])
def test_reachability_counts_are_exact_with_and_without_hubs(
    spark, monkeypatch, min_hub_pairs
):
    monkeypatch.setattr(reach, "MIN_HUB_PAIRS", min_hub_pairs)
    edges = sorted(set(random_edges(7, edges=65)))
    expected = all_pairs_distances(edges)
    edges_df = edge_table(spark, edges)
    nodes = sorted({origin for origin, _ in expected})
    paths = reach.find_shortest_paths(edges_df, graph.nodes(edges_df))

    descendant_hops = {
        node: [hops for (origin, _), hops in expected.items() if origin == node]
        for node in nodes
    }
    assert collect_sorted(reach.descendants(paths)) == [
        (node, len(hops), max(hops)) for node, hops in descendant_hops.items()
    ]
    ancestors_by_node = {
        node: [origin for origin, dst in expected if dst == node] for node in nodes
    }
    weights_df = graph.nodes(edges_df).selectExpr(
        "node AS origin", "node AS weight", "node AS mark"
    )
    assert collect_sorted(reach.ancestors(paths, weights_df)) == [
        (node, sum(ancestors), min(ancestors), 0)
        for node, ancestors in ancestors_by_node.items()
    ]


def test_pairs_through_single_hub_are_not_enumerated(spark):
    edges_df = edge_table(
        spark,
        [(node, 0) for node in range(1, 501)] + [(0, -node) for node in range(1, 501)],
    )
    paths = reach.find_shortest_paths(edges_df, graph.nodes(edges_df))
    assert paths.listed.count() < 2_000
    assert collect_sorted(reach.descendants(paths).where("origin = 1")) == [(1, 502, 2)]


def test_pairs_through_multiple_hubs_are_not_enumerated(spark):
    spokes = [(hub, 1000 * hub + index) for hub in range(1, 21) for index in range(150)]
    edges_df = edge_table(
        spark, [edge for hub, spoke in spokes for edge in ((spoke, hub), (hub, -spoke))]
    )
    paths = reach.find_shortest_paths(edges_df, graph.nodes(edges_df))
    assert paths.listed.count() == 20 * (301 + 150)
    assert collect_sorted(reach.descendants(paths).where("origin = 20007")) == [
        (20007, 152, 2)
    ]
