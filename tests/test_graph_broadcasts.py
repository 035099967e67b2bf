"""Tests that tables that scale with the graph are not broadcast, even when they are small on disk."""

import pytest

from lakeintake.operators import graph, impact
from tests.building import make_catalog, collect_sorted, table


def test_large_traversal_broadcasts_only_small_frontiers(
    spark, monkeypatch, broadcast_sizes
):
    monkeypatch.setattr(graph, "MAX_ROWS_SENT_PER_PASS", 20)
    edges = [(node, node + 1) for node in range(5)] + [
        (node, -node) for node in range(100, 200)
    ]
    path_lengths_df = graph.compute_longest_paths(
        table(spark, "src bigint, dst bigint", edges)
    )
    assert 0 < max(broadcast_sizes()) <= 20
    expected = {node: node for node in range(6)} | {
        endpoint: int(endpoint < 0) for edge in edges[5:] for endpoint in edge
    }
    assert collect_sorted(path_lengths_df) == sorted(expected.items())


def test_long_chain_with_disconnected_cycle_converges_in_few_iterations(
    spark, monkeypatch
):
    iteration_flags = []

    def spy_materialize(df, materialize=graph.materialize_counted):
        iteration_flags.append("hops" in df.columns)
        assert sum(iteration_flags) <= 16
        return materialize(df)

    monkeypatch.setattr(graph, "materialize_counted", spy_materialize)
    edges = [(node, node + 1) for node in range(30)] + [
        (100, 101),
        (101, 100),
        (101, 102),
    ]
    path_lengths_df = graph.compute_longest_paths(
        table(spark, "src bigint, dst bigint", edges)
    )
    assert dict(path_lengths_df.collect()) == {
        node: node for node in range(31)
    } | dict.fromkeys([100, 101, 102])


@pytest.fixture
def paired_fields(spark):
    """Return a catalog of 1,000 fields in which each of the first 100 has one copy."""
    fields = [
        {"nid": nid, "entity_nid": nid // 100, "sname": f"f{nid}", "field_position": 1}
        for nid in range(1000)
    ]
    return make_catalog(
        spark,
        cat_fields=fields,
        field_relations=[(nid, nid + 100, "copy") for nid in range(100)],
    )


def test_find_broken_fields_does_not_broadcast_all_fields(
    spark, paired_fields, broadcast_sizes
):
    broken_df = impact.find_broken_fields(
        paired_fields, table(spark, "nid bigint", [(7,)])
    )
    assert collect_sorted(broken_df) == [(7, 7, 0, 0), (7, 107, 1, 1)]
    assert max(broadcast_sizes(), default=0) <= 100


def test_find_field_origins_does_not_broadcast_all_fields_or_edges(
    paired_fields, monkeypatch, broadcast_sizes
):
    monkeypatch.setattr(graph, "MAX_ROWS_SENT_PER_PASS", 20)
    assert collect_sorted(impact.find_field_origins(paired_fields)) == [
        (nid + 100, nid, 1, 0, f"f{nid}") for nid in range(100)
    ]
    assert max(broadcast_sizes(), default=0) <= 20


def test_find_copy_groups_does_not_broadcast_all_fields(paired_fields, broadcast_sizes):
    groups_df = impact.find_copy_groups(paired_fields)
    assert collect_sorted(groups_df, "field_nid", "group_nid", "group_size") == [
        (nid, nid % 100, 2) for nid in range(200)
    ]
    assert max(broadcast_sizes(), default=0) <= 200
