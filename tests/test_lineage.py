import pytest

from lakeintake.operators import impact, lineage
from lakeintake.plans import reports
from tests.building import make_catalog, collect_sorted, table

# Edge n links field n to field 100 + n. Each field belongs to its own entity, with the name given here.
EDGES = {
    1: ("a", "b", "copy"),
    2: ("b", "c", "upper"),
    3: ("C", "d", "sum"),
    4: ("d", "c", " "),
    5: ("b", "x", ""),
    6: ("b", "y", None),
    7: ("x", "z", "copy"),
    8: ("B", "w", "copy"),
    9: ("a", "s", "copy"),
    10: ("r", "A", "cast"),
}


@pytest.fixture
def catalog(spark):
    entity_names = {
        nid: edge[i]
        for edge_id, edge in EDGES.items()
        for i, nid in enumerate((edge_id, 100 + edge_id))
    }
    relations = [(edge_id, 100 + edge_id, edge[2]) for edge_id, edge in EDGES.items()]
    return make_catalog(
        spark,
        cat_sources=[(1, "src")],
        cat_entities=[(nid, 1, name) for nid, name in entity_names.items()]
        + [(500, 9, "sourceless")],
        cat_fields=[(nid, nid, "f") for nid in [*entity_names, 500]],
        field_relations=relations * 2 + [(2, 999, "dangling"), (2, 500, "copy")],
    )


def test_edges_require_calculation_and_resolvable_endpoints(catalog):
    assert collect_sorted(lineage.edges(catalog), "parent_field_key") == [
        (n,) for n in (1, 2, 3, 4, 7, 8, 9, 10)
    ]


def test_seed_match_is_case_sensitive_but_later_hops_are_not(catalog):
    downstream_df = lineage.trace_downstream(catalog, ["b", "unknown"])
    assert collect_sorted(downstream_df, "seed_name", "parent_field_key", "hops") == [
        ("b", 2, 1),
        ("b", 3, 2),
        ("b", 4, 3),
    ]


def test_cycle_through_seed_does_not_duplicate_edges(catalog):
    assert collect_sorted(
        lineage.trace_downstream(catalog, "d"), "parent_field_key", "hops"
    ) == [(3, 2), (4, 1)]


def test_trace_upstream_accepts_seed_dataframe(spark, catalog):
    seeds_df = table(spark, "name string", [("b",), ("b",), (None,)])
    assert collect_sorted(
        lineage.trace_upstream(catalog, seeds_df), "parent_field_key", "hops"
    ) == [(1, 1), (10, 2)]


def test_lineage_report_is_sorted_and_excludes_siblings(catalog, tmp_path):
    report_df = reports.write_lineage_report(catalog, "b", str(tmp_path / "report"))
    assert [row.parent_field_key for row in report_df.collect()] == [1, 2, 3, 4, 10]


def test_cycles_block_table_refresh(catalog):
    assert collect_sorted(impact.find_table_cycles(catalog)) == [
        ("C", "C", 2),
        ("D", "C", 2),
    ]
    waves = dict(
        collect_sorted(impact.compute_refresh_waves(catalog), "entity_name", "wave")
    )
    assert waves == {
        "R": 0,
        "A": 1,
        "B": 2,
        "S": 2,
        "W": 3,
        "C": None,
        "D": None,
        "X": 0,
        "Z": 1,
    }


def test_failed_entities_with_same_name_are_counted_separately(spark, catalog):
    failures_df = table(
        spark,
        "entity_nid bigint, load_time bigint",
        [(2, 20), (8, 10), (4, 30), (106, 5), (999, 1)],
    )
    assert collect_sorted(impact.find_stale_tables(catalog, failures_df)) == [
        ("B", 2, 0, 10),
        ("C", 3, 1, 10),
        ("D", 3, 0, 10),
        ("W", 2, 1, 10),
        ("Y", 1, 0, 5),
    ]
