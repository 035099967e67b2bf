import math

import numpy as np
import pytest

from lakeintake.llm.embedding_dedup import (
    find_candidate_pairs,
    group_near_vectors,
    assign_sequences_to_tiles,
)
from lakeintake.llm.grid_join import (
    Grid,
    find_roots,
    normalize_vectors,
    union_components,
)
from tests.llm.samples import to_multiset, reference_components, with_clashing_columns


def brute_force(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, adjacency[row].sum(), components[row], components[row] == row)
        for row in range(len(unit_vectors))
    ]


@pytest.mark.parametrize(
    ("size", "element", "sequence_bytes"), [(6, "double", 1500), (64, "float", 2**21)]
)
def test_clusters_and_duplicates_match_brute_force(
    spark, size, element, sequence_bytes
):
    rng = np.random.default_rng(size)
    centroids = rng.normal(size=(300, size))
    perturbed = centroids[rng.zipf(1.5, 900) % 300] + rng.normal(
        scale=0.23, size=(900, size)
    )
    vectors = (
        np.concatenate([perturbed, centroids, centroids[:3].repeat(40, axis=0)])
        .astype(np.float32)
        .astype(np.float64)
    )
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), f"vec_id long, embedding array<{element}>"
    )
    assert to_multiset(
        group_near_vectors(df, sequence_bytes=sequence_bytes).collect()
    ) == to_multiset(brute_force(vectors))


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, 100))
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-300, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(5, [1.0, 0.0, 0.0]), (6, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    df = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
        "vector",
        "kept",
    )
    expected = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
    ]
    expected += [
        (5, 1, 5, True),
        (6, 1, 5, False),
        (None, 0, None, True),
        *[(n, 0, n, True) for n in range(100, 112)],
    ]
    assert to_multiset(group_near_vectors(df).collect()) == to_multiset(expected)


def test_empty_input(spark):
    assert group_near_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<float>")
    ).isEmpty()


def test_prunes_sequence_pairs_with_distant_bounding_boxes(spark):
    boxes = spark.range(1500).selectExpr(
        "id AS number", "array(double(id), 0d) AS low", "array(id + 0.5d, 1d) AS high"
    )
    expected = [(a, b) for a in range(1500) for b in (a, a + 1) if b < 1500]
    assert to_multiset(find_candidate_pairs(boxes, 1500, 0.6).collect()) == to_multiset(
        expected
    )


def test_grid_finds_each_edge_once():
    grid = Grid(np.eye(3), 0.99)
    vectors = normalize_vectors(np.random.default_rng(1).normal(size=(3000, 3)))
    vectors = vectors[np.lexsort(grid.cells(vectors).T[::-1])]
    edges = [
        sorted(pair)
        for block in grid.links(vectors, [(slice(0, 3000), slice(0, 3000))])
        for pair in zip(*block)
    ]
    assert (
        sorted(edges) == np.argwhere(np.triu(vectors @ vectors.T >= 0.99, 1)).tolist()
    )


@pytest.mark.parametrize("n_axes", [1, 16, 64])
def test_pairs_near_threshold_are_compared_in_double_precision(n_axes):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.normal(size=(500, 64)))
    orthogonal = rng.normal(size=(500, 64))
    orthogonal = normalize_vectors(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = 0.95 + np.tile([1e-12, -1e-12], 250)[:, None]
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    blocks = Grid(np.eye(64)[:, :n_axes], 0.95).links(
        vectors, [(slice(0, 500), slice(500, 1000))]
    )
    assert sorted(sorted(pair) for block in blocks for pair in zip(*block)) == [
        [n, n + 500] for n in range(0, 500, 2)
    ]


def test_tile_fetches_each_sequence_once_and_preserves_all_pairs(spark):
    pairs = [(a, b) for a in range(48) for b in range(a, 48)]
    assignments = assign_sequences_to_tiles(
        spark.createDataFrame(pairs, "a long, b long"), 16
    ).collect()
    assert (
        sorted((row.number, partner) for row in assignments for partner in row.partners)
        == pairs
    )
    assert len(assignments) == 3 * 48


def test_incremental_union_find_matches_reference_components():
    rng = np.random.default_rng(2)
    chain = rng.permutation(1000)
    edges = rng.permutation(
        [*zip(chain, chain[1:]), *rng.integers(1000, 3000, (1000, 2))]
    )
    parents = np.arange(3000)
    for block in np.array_split(edges, 7):
        union_components(parents, *block.T)
    expected = reference_components(range(3000), edges.tolist())
    assert find_roots(parents, np.arange(3000)).tolist() == [
        expected[node] for node in range(3000)
    ]
