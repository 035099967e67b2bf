"""Test reachability counts over contracted chains against a reference breadth-first search."""

import random
from itertools import count, islice, pairwise

import pytest

from lakeintake.operators import chains, ordering, reach, sweeps
from tests.building import collect_sorted, table
from tests.test_graph import all_pairs_distances, edge_table, random_edges


def random_chained_edges(seed):
    """Return random edges subdivided into chains, plus two cycles, an isolated chain, self-loops and duplicates."""
    rng = random.Random(seed)
    new_node_ids = count(100)
    walks = [
        [src, *islice(new_node_ids, rng.randrange(5)), dst]
        for src, dst in random_edges(seed, nodes=14, edges=20)
    ]
    walks += [
        [*range(50, 57), 50],
        [60, 61, 60],
        range(70, 76),
        [72, 72],
        [73, 74],
        [80, 80],
    ]
    return [edge for walk in walks for edge in pairwise(walk)]


@pytest.mark.parametrize(
    ("seed", "min_hub_pairs", "share", "sweeping"),
    [
        (1, reach.MIN_HUB_PAIRS, 1, False),
        (2, 2, 1, False),
        (3, 4, 0.2, False),
        (1, reach.MIN_HUB_PAIRS, 0.6, True),
    ],
)
def test_reachability_counts_match_bfs_with_cycles_and_hubs(
    spark, monkeypatch, seed, min_hub_pairs, share, sweeping
):
    if sweeping:
        monkeypatch.setattr(reach, "MAX_LISTED_PAIRS", 0)
        monkeypatch.setattr(reach, "MAX_PAIRS_PER_EDGE", 0)
        monkeypatch.setattr(sweeps, "MIN_EDGES", 5)
        monkeypatch.setattr(sweeps, "ORIGINS_PER_TASK", 2)
    monkeypatch.setattr(reach, "MIN_HUB_PAIRS", min_hub_pairs)
    monkeypatch.setattr(ordering, "BLOCK_BITS", 1)
    edges = random_chained_edges(seed)
    rng = random.Random(seed)
    nodes = sorted({node for edge in edges for node in edge})
    origins = {
        node: (rng.randrange(1, 9), rng.randrange(999))
        for node in nodes
        if rng.random() < share
    }
    descendant_hops, ancestor_rows = {}, {}
    for (origin, node), hops in all_pairs_distances(edges).items():
        if origin in origins:
            descendant_hops.setdefault(origin, []).append(hops)
            ancestor_rows.setdefault(node, []).append((*origins[origin], hops))

    weighted_origins = table(
        spark,
        "origin bigint, weight bigint, mark bigint",
        [(n, *attrs) for n, attrs in origins.items()],
    )
    counter = chains.ContractedGraph.of(edge_table(spark, edges), weighted_origins)

    assert sweeping == (
        counter.reach.swept is not None and not counter.reach.swept.isEmpty()
    )
    assert (
        0
        < counter.ways_back.count()
        < counter.members.select("head").distinct().count()
    )
    assert collect_sorted(counter.descendants()) == sorted(
        (node, len(hops), max(hops)) for node, hops in descendant_hops.items()
    )
    columns = {node: zip(*rows) for node, rows in ancestor_rows.items()}
    expected = sorted(
        (node, sum(weights), min(marks), min(hops))
        for node, (weights, marks, hops) in columns.items()
    )
    assert collect_sorted(counter.ancestors()) == expected


def test_long_chain_does_not_materialize_transitive_closure(spark):
    size = 10_000
    edges = spark.range(size - 1).selectExpr("id AS src", "id + 1 AS dst")
    counter = chains.build_reach_counter(
        edges,
        spark.range(size).selectExpr("id AS origin", "1L AS weight", "-id AS mark"),
    )
    assert counter.reach.paths.listed.count() == 3
    assert collect_sorted(counter.descendants()) == [
        (node, size - node, size - node - 1) for node in range(size)
    ]
    assert collect_sorted(counter.ancestors()) == [
        (node, node + 1, -node, 0) for node in range(size)
    ]
