"""Tests for bitset-based reachability counts, checked against all-pairs shortest path distances."""

import math
import random
from itertools import product

import pyarrow as pa
import pytest

from lakeintake.operators import bit_search, chains, reach
from tests.building import collect_sorted

ORIGINS_SCHEMA = pa.schema(
    dict.fromkeys(["origin", "weight", "mark", "lead", "goal"], pa.int64())
)


def compute_all_pairs_distances(nodes, edges):
    distances = {
        (start, end): 0 if start == end else math.inf
        for start, end in product(nodes, repeat=2)
    }
    for src, dst, length in edges:
        distances[src, dst] = min(distances[src, dst], length)
    for via, start, end in product(nodes, repeat=3):
        distances[start, end] = min(
            distances[start, end], distances[start, via] + distances[via, end]
        )
    return {
        pair: distance for pair, distance in distances.items() if distance < math.inf
    }


@pytest.mark.parametrize(
    ("n_edges", "share"), [(1, 1), (60, 0), (90, 0.3), (110, 1), (300, 1)]
)
@pytest.mark.parametrize("max_words", [1, bit_search.MAX_WORDS])
def test_summaries_are_exact_with_weighted_edges_node_sizes_offsets_and_targets(
    monkeypatch, n_edges, share, max_words
):
    monkeypatch.setattr(bit_search, "MAX_WORDS", max_words)
    rng = random.Random(n_edges)
    edges = [
        (rng.randrange(80), rng.randrange(80), rng.choice([1, 1, 2, 500]))
        for _ in range(n_edges)
    ]
    sizes = {src: 1 for src, _, _ in edges} | {
        dst: rng.randrange(1, 5) for _, dst, _ in edges
    }
    origins = [
        (
            node,
            rng.randrange(9),
            rng.choice([None, *range(20)]),
            rng.randrange(4),
            rng.choice([None, *sizes]),
        )
        for node in sizes
        if rng.random() < share
    ]
    distances = compute_all_pairs_distances(sizes, edges)
    targets = {origin[0]: origin[-1] for origin in origins}
    expected = {}
    for node in sizes:
        ancestors = [
            (*attrs, offset + distances[src, node])
            for src, *attrs, offset, _ in origins
            if (src, node) in distances
        ]
        descendants = {
            end: distances[node, end] for end in sizes if (node, end) in distances
        }
        descendant_stats = (
            (
                sum(map(sizes.get, descendants)),
                max(descendants.values()),
                descendants.get(targets[node]),
            )
            if node in targets
            else [None] * 3
        )
        if ancestors:
            weights, marks, path_lengths = zip(*ancestors)
            expected[node] = (
                *descendant_stats,
                sum(weights),
                min({*marks} - {None}, default=None),
                min(path_lengths),
            )

    actual = bit_search.summarize(
        pa.Table.from_pylist(
            [
                {"src": a, "dst": b, "length": length, "size": sizes[b]}
                for a, b, length in edges
            ]
        ),
        pa.Table.from_pylist(
            [dict(zip(ORIGINS_SCHEMA.names, origin)) for origin in origins],
            ORIGINS_SCHEMA,
        ),
    )
    assert {
        row.pop("node"): tuple(row.values()) for row in actual.to_pylist()
    } == expected


def test_deep_branching_graph_does_not_materialize_transitive_closure(
    spark, monkeypatch
):
    monkeypatch.setattr(reach, "MAX_LISTED_PAIRS", 0)
    monkeypatch.setattr(reach, "MAX_PAIRS_PER_EDGE", 2)
    # Both nodes in each layer link to both nodes in the next: 18 million reachable pairs, with no hubs or chains.
    n_layers = 3000
    dst_expr = "explode(array(id div 2 * 2 + 2, id div 2 * 2 + 3)) AS dst"
    edges_df = (
        spark.range(2 * n_layers - 2)
        .selectExpr("id", dst_expr)
        .selectExpr("string(id) AS src", "string(dst)")
    )
    origins_df = spark.range(2 * n_layers + 1).selectExpr(
        "string(id) AS origin", "1L AS weight", "int(-id) AS mark"
    )

    counter = chains.build_reach_counter(edges_df, origins_df)

    isolated_node = str(2 * n_layers)
    assert collect_sorted(counter.paths.listed, "origin", "node") == [
        (isolated_node, isolated_node)
    ]
    expected_descendants = [
        (str(node), 2 * (n_layers - node // 2) - 1, n_layers - node // 2 - 1)
        for node in range(2 * n_layers)
    ]
    assert collect_sorted(counter.descendants()) == sorted(
        [*expected_descendants, (isolated_node, 1, 0)]
    )
    expected_ancestors = [
        (str(node), node // 2 * 2 + 1, -node, 0) for node in range(2 * n_layers)
    ]
    assert collect_sorted(counter.ancestors()) == sorted(
        [*expected_ancestors, (isolated_node, 1, -2 * n_layers, 0)]
    )
