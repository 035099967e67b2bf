import random
from itertools import combinations

import numpy as np
import pytest

from lakeintake.llm.components import connected_components
from lakeintake.llm.group_links import find_spanning_links
from lakeintake.llm.minhash_dedup import (
    MinHash,
    drop_near_copies,
    group_near_duplicates,
)
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_edge_case_corpus,
    to_multiset,
    reference_components,
    edited,
    generate_text,
    with_clashing_columns,
)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows):
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ],
        2,
    )
    edges = [(a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 75 * len(x | y)]
    components = reference_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def test_edge_case_rows_match_brute_force(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(make_edge_case_corpus(), DOCS_SCHEMA),
        "component_id",
        "kept",
        "group",
    )
    assert to_multiset(group_near_duplicates(docs).collect()) == to_multiset(
        brute_force(make_edge_case_corpus())
    )


@pytest.mark.parametrize("block_size", [2048, 6])
def test_many_texts_near_threshold_match_brute_force(spark, block_size):
    rows = [(n, edited(generate_text(1, 125), n, 2 + n % 4)) for n in range(90)]
    words = generate_text(2, 400).split()
    rows += [(1000 - n, " ".join(words[10 * n : 10 * n + 90])) for n in range(30)]
    expected = brute_force(rows)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 80
    actual = group_near_duplicates(
        spark.createDataFrame(rows, DOCS_SCHEMA), MinHash(block_size=block_size)
    )
    assert to_multiset(actual.collect()) == to_multiset(expected)


@pytest.mark.parametrize("pages", [2000, 20_000])
def test_comparison_count_is_linear_for_pages_sharing_a_template(spark, pages):
    n_comparisons = spark.sparkContext.accumulator(0)

    class CountingMinHash(MinHash):
        def compare_sets(self, payloads):
            are_similar = super().compare_sets(payloads)
            return lambda query, candidates: n_comparisons.add(
                len(candidates)
            ) or are_similar(query, candidates)

    # Any two pages have a Jaccard similarity of 0.66, and every 50th page has a near-duplicate.
    template = generate_text(1, 84)
    rows = [
        (n, template + "".join(f" own{n}x{i}" for i in range(21))) for n in range(pages)
    ]
    rows += [(pages + n, f"{text} more") for n, text in rows[::50]]
    groups = group_near_duplicates(
        spark.createDataFrame(rows, DOCS_SCHEMA), CountingMinHash(block_size=40)
    ).collect()
    assert {row.doc_id: row.component_id for row in groups} == {
        doc_id: doc_id % pages for doc_id, _ in rows
    }
    assert 0 < n_comparisons.value < 2 * 40 * len(rows)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    at_threshold = generate_text(1, 104).split()
    below_threshold = generate_text(2, 105).split()
    long_text = generate_text(3, 150_000)
    texts = [
        *map(
            " ".join,
            [at_threshold, at_threshold[:79], below_threshold, below_threshold[:79]],
        ),
        long_text,
        edited(long_text, 1, 99),
        f"{long_text} {generate_text(4, 60_000)}",
    ]
    result = (
        group_near_duplicates(
            spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result] == [0, 0, 2, 3, 4, 4, 6]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 60)
    rows = [
        (1, text),
        (1, text),
        (2, edited(text, 1, 1)),
        (3, generate_text(2, 60)),
        (4, None),
        (5, None),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "kept", "_copy_id"
    )
    deduplicated = drop_near_copies(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3, 4, 5]


def test_empty_input(spark):
    assert group_near_duplicates(spark.createDataFrame([], DOCS_SCHEMA)).isEmpty()


def test_large_group_of_similar_members_yields_about_one_edge_per_member(spark):
    members = spark.range(3000).selectExpr(
        "0L AS group",
        "id",
        "binary(string(id)) AS payload",
        "id AS centrality",
        "0.01d AS weight",
        "30L AS blocks",
    )
    edges = find_spanning_links(
        members,
        lambda payloads: lambda query, candidates: np.ones(len(candidates), bool),
    ).collect()
    assert len(edges) <= 3000
    assert set(reference_components(range(3000), edges).values()) == {0}


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(400, 600)],
        (700, 700),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, *edges[:9], (None, 3)], "a long, b long")
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert to_multiset(actual.collect()) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )
