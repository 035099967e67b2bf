"""Test reports on small inputs with hand-computed expected results. All names and addresses are synthetic."""

import pytest

from lakeintake.jobs import get_all_jobs
from lakeintake.operators import ledger, roles
from lakeintake.plans import catalog_updates
from lakeintake.schemas import SCHEMAS
from tests.building import (
    DELIVERY_KEY,
    populate_catalog,
    make_landed_lines,
    layout,
    collect_sorted,
    make_property_rows,
    table,
)


@pytest.fixture
def report(spark, lake):
    """Return a function that populates the lake's tables, runs a job and returns its sorted output rows."""

    def run(job_name, **tables):
        populate_catalog(lake, **tables)
        return collect_sorted(get_all_jobs()[job_name](spark, lake.root))

    return run


def test_grant_permissions_is_idempotent_and_order_independent(spark, lake):
    populate_catalog(lake, cat_roles=[("idle", 5)])
    grants = [
        ("analyst", 128),
        ("analyst", 256),
        ("analyst", 512),
        ("analyst", 128),
        ("idle", 4),
        ("unknown", 1),
    ]
    analyst_df = table(spark, "cat_roles", [("analyst", 200705)])

    def apply_grants(rows):
        grants_df = table(spark, "role_name string, granted_mask bigint", rows)
        return collect_sorted(
            catalog_updates.grant_permissions(lake, grants_df, analyst_df)
        )

    assert apply_grants(grants) == [
        ("analyst", 200705, 201601, True),
        ("idle", 5, 5, False),
    ]
    assert apply_grants(grants[::-1]) == [
        ("analyst", 201601, 201601, False),
        ("idle", 5, 5, False),
    ]


def test_decodes_bitmasks_into_permissions(spark):
    masks = [("analyst", 200705), ("none", 0), ("high", 2**40 + 2**29)]
    assert collect_sorted(roles.decode(table(spark, SCHEMAS["cat_roles"], masks))) == [
        ("analyst", 0, "VIEW_DISCOVERY"),
        ("analyst", 12, "VIEW_PUBLISH"),
        ("analyst", 16, "VIEW_REPORTS"),
        ("analyst", 17, "ACCESS_OPERATIONAL_REPORTS"),
        ("high", 29, "OVERWRITE_DATA_PARTITION"),
    ]


def test_entity_origins(report):
    origin_props = {
        "original.name": "orders",
        "src.file.glob": 'SELECT (SELECT 1 FROM x.y) FROM "sales".orders',
        "dock.location": "/lake/dock/shop/orders",
    }
    connection_row = (
        1,
        "source",
        "connection.string",
        "jdbc:sqlserver://db.example:1433;database=shop;encrypt=true",
    )
    property_rows = [
        connection_row,
        *make_property_rows(1, origin_props),
        *make_property_rows(2, {"src.file.glob": "from a.b", "dock.location": "/a/b"}),
    ]
    entities = [
        (1, 1, "a", "EXTERNAL"),
        (2, 2, "b", "EXTERNAL"),
        (3, 1, "a", "INTERNAL"),
    ]
    assert report(
        "entity_origins", cat_entities=entities, cat_properties=property_rows
    ) == [
        (
            1,
            "orders",
            '"sales"',
            '"sales".orders',
            "db.example",
            "shop",
            "shop",
            "orders",
        ),
        (2, *[None] * 7),
    ]


CATALOG_WITH_DANGLING_REFS = {
    "cat_sources": [(1, "used"), (2, "empty")],
    "cat_entities": [(1, 1, "a"), (2, 1, "fieldless"), (3, 9, "orphan")],
    "cat_fields": [
        (1, 1, "f", "N", "text"),
        (2, 1, "g", " ", "\t"),
        (3, 1, "h"),
        (4, 1, "i", "N"),
        (5, 8, "j", "N"),
    ],
    "field_relations": [(1, 2), (1, 2), (1, 77), (2, 77)],
    "cat_properties": [(3, "source", "p"), (3, "entity", "p")],
}


def test_metadata_coverage(report):
    assert report("metadata_coverage", **CATALOG_WITH_DANGLING_REFS) == [
        (1, "used", 2, 4, 2, 2, 1, 2, 0.25),
        (2, "empty", 0, 0, 0, 0, 0, 0, None),
    ]


def test_catalog_dangling_nids(report):
    assert report("catalog_dangling_nids", **CATALOG_WITH_DANGLING_REFS) == [
        ("cat_entities", "source_nid", "cat_sources", 9, 1),
        ("cat_fields", "entity_nid", "cat_entities", 8, 1),
        ("cat_properties", "owner_nid", "cat_sources", 3, 1),
        ("field_relations", "child_field_nid", "cat_fields", 77, 2),
    ]


def test_reconcile_trailers(report):
    files = {
        "a": ["r", "", "TRAILER|1"],
        "b": ["TRAILER|1", "r", "TRAILER|3"],
        "c": ["r", "TRAILER|0"],
        "d": ["r"],
    }
    lines = [
        row
        for name, texts in files.items()
        for row in make_landed_lines("h", *texts, name=f"{name}.csv")
    ]
    assert [row[2:] for row in report("reconcile_trailers", landed_lines=lines)] == [
        ("a.csv", 1, 1, 0, "match"),
        ("b.csv", 3, 1, -2, "short"),
        ("c.csv", 0, 1, 1, "over"),
        ("d.csv", None, 1, None, "unknown"),
    ]


def test_distinct_partitions(spark, tmp_path):
    months_df = table(spark, "month string", zip(["202401", "202401", "202413", None]))
    months_df.write.parquet(f"{tmp_path}/solicitations.parquet")
    assert collect_sorted(
        get_all_jobs()["distinct_partitions"](spark, str(tmp_path), {"YYYYMM": "month"})
    ) == [
        ("YYYYMM", None, None, 1),
        ("YYYYMM", "202401", DELIVERY_KEY, 2),
        ("YYYYMM", "202413", None, 1),
    ]


def order(order_id, status, version=0, **columns):
    defaults = {"load_type": "DATA", "source_nid": 1, "load_time": 0}
    return {
        "order_id": order_id,
        "order_version": version,
        "load_status": status,
        **defaults,
        **columns,
    }


def test_failed_load_log_errors(report):
    orders = [
        order(1, "FAILED", delivery_id="d"),
        order(2, "FAILED"),
        order(3, "FAILED", delivery_id="d"),
    ]
    orders.append(order(3, "FINISHED", 1, delivery_id="d"))
    texts = [
        "t ERROR delivery=[d] delivery=[e]",
        "t WARN delivery=[d]",
        "t ERROR delivery=[d2]",
        "t ERROR delivery=[d",
    ]
    paths = ["/b/catalina.out", "/a/catalina.out", "/a/catalina.out", "/a/gc.log"]
    lines = [
        (path, line_number, text)
        for path in paths
        for line_number, text in enumerate(texts, start=5)
    ]
    assert report("failed_load_log_errors", work_orders=orders, log_lines=lines) == [
        (1, "d", 2, 2, "/a/catalina.out", 5),
        (2, None, 0, 0, None, None),
    ]


def test_load_health_report(report):
    orders = [
        order(1, "RUNNING"),
        order(
            1, "FINISHED", 1, record_count=30, bad_count=3, start_time=0, end_time=10
        ),
        order(2, "FINISHED", record_count=10, ugly_count=1, start_time=0, end_time=15),
        order(3, "FINISHED", start_time=9, end_time=1),
        order(4, "FINISHED", info_message="a task FAILED", record_count=99),
        order(5, "FAILED", info_message=ledger.HEADER_MISMATCH_MESSAGE),
        order(6, "RUNNING", load_time=-1),
        order(7, "FINISHED", load_type="PREPARE"),
    ]
    assert report("load_health_report", work_orders=orders * 2) == [
        (1, "196912", 1, 0, 0, 0, 0, 0, None, None),
        (1, "197001", 5, 1, 1, 3, 40, 4, 0.1, 12.5),
    ]


def test_profile_top_values(report):
    lines = make_landed_lines("h", "b,", '" b",', "a,", "B,", "incomplete")
    assert report(
        "profile_top_values",
        cat_fields=layout(1, x="INTEGER", y=None),
        landed_lines=lines,
    ) == [
        (101, 1, "b", 2, 0.5),
        (101, 2, "B", 1, 0.25),
        (101, 3, "a", 1, 0.25),
    ]


def test_glossary_term_collisions(report):
    definitions = [
        (1, "Net Pay", "b\r\nc"),
        (2, "NetPay", "b c"),
        (2, "NetPay", "a"),
        (9, "NetPay", "orphan"),
    ]
    definitions += [
        (1, "Tie", "z"),
        (1, "Tie", ""),
        (1, "Agreed", "x"),
        (2, "Agreed", "x"),
        (2, "Agreed", None),
    ]
    fields = [
        (nid, entity_nid, "f", *metadata)
        for nid, (entity_nid, *metadata) in enumerate(definitions)
    ]
    assert report(
        "glossary_term_collisions",
        cat_entities=[(1, 1, "a"), (2, 1, "b")],
        cat_fields=fields,
    ) == [
        ("NetPay", 3, 2, 2, 2, "b c"),
        ("Tie", 2, 1, 1, 2, ""),
    ]


# Table tn contains only field n. Lineage: 1 -> 2 <-> 3 -> 4, plus a disconnected cycle 5 <-> 6.
GRAPH_CATALOG = {
    "cat_sources": [(1, "s"), (2, "unscanned")],
    "cat_entities": [(nid, 1 if nid < 4 else 2, f"t{nid}") for nid in range(1, 7)],
    "cat_fields": [
        (nid, nid, "f", name)
        for nid, name in enumerate(["A", "a", None, "A", None, None], start=1)
    ],
    "field_relations": [
        (1, 2, "copy"),
        (1, 2, "copy"),
        (2, 3, "sum"),
        (3, 2, "copy"),
        (3, 4, "sum"),
        (4, 4, "sum"),
    ]
    + [(5, 6, None), (6, 5, ""), (4, 99, "copy")],
}


def test_field_origin_trace(report):
    assert report("field_origin_trace", **GRAPH_CATALOG) == [
        (2, 1, 1, 1, "f"),
        (3, 1, 2, 1, "f"),
        (4, 1, 3, 1, "f"),
    ]


def test_dropped_column_impact(report):
    def scan(scan_id, **columns):
        tables = [
            {"entity_name": name, "discovered_fields": [{"field_name": f}]}
            for name, f in columns.items()
        ]
        return scan_id, "db", 1, tables

    scans = [scan(1, t1="gone"), scan(2, t1="f", t2="f", t3="F")]
    impacted_fields = report(
        "dropped_column_impact", **GRAPH_CATALOG, discovered_schemas=scans
    )
    assert impacted_fields == [(3, 2, 2, 1), (3, 3, 3, 0), (3, 4, 4, 1)]


def test_linked_field_conflicts(report):
    expected = [(nid, 1, 3, 2, 1, False) for nid in (1, 2, 3)] + [
        (nid, 5, 2, 0, 2, True) for nid in (5, 6)
    ]
    assert report("linked_field_conflicts", **GRAPH_CATALOG) == expected


def test_lineage_impact_counts(report):
    expected = [
        ("T1", 1, 3, 0, 3),
        ("T2", 1, 2, 2, 2),
        ("T3", 2, 2, 2, 1),
        ("T4", 0, 0, 3, 0),
    ]
    assert report("lineage_impact_counts", **GRAPH_CATALOG) == expected
