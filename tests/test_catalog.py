import json

import pytest

from lakeintake.operators import catalog, discovery, properties
from lakeintake.plans import catalog_updates, reports, views
from lakeintake.plans.catalog_updates import RegistrationConfig
from tests.building import (
    make_catalog,
    populate_catalog,
    layout,
    collect_sorted,
    make_property_rows,
    table,
)


def make_scan(scan_id, source_nid, *tables, schema="sales"):
    """Build a schema scan row. Each table is given as its name followed by its column names."""
    entities = [
        entry
        and {
            "entity_name": entry[0],
            "discovered_fields": [{"field_name": name} for name in entry[1:]] or None,
        }
        for entry in tables
    ]
    return scan_id, schema, source_nid, entities


def test_register_schemas_assigns_unused_nids_and_preserves_existing_rows(spark, lake):
    populate_catalog(
        lake,
        cat_sources=[(4, "sales")],
        cat_entities=[(2, 9, "orphan")],
        cat_fields=layout(7, dangling=None),
    )
    latest_scan = make_scan(
        2,
        None,
        ["t", "a", None, "b", "a"],
        None,
        ["t", "ignored"],
        ["bare"],
        ["skip", "c"],
        [None, "d"],
    )
    scans = table(
        spark,
        "discovered_schemas",
        [make_scan(1, None, ["old"]), latest_scan, make_scan(3, None, schema="empty")],
    )
    catalog_updates.register_schemas(
        lake,
        scans,
        RegistrationConfig(base_dir="/data", group="audit"),
        exclude=["skip"],
    )
    stored = lake.catalog()
    assert collect_sorted(stored.sources, "nid", "base_dir") == [
        (4, None),
        (10, "/data"),
        (11, "/data"),
    ]
    assert collect_sorted(stored.entities, "sname", "group_names") == [
        ("bare", ["audit"]),
        ("orphan", None),
        ("t", ["audit"]),
    ]
    assert collect_sorted(stored.entities, "nid") == [(2,), (8,), (9,)]
    assert collect_sorted(stored.fields, "nid", "sname", "field_position") == [
        (701, "dangling", 1),
        (702, "a", 1),
        (703, "b", 2),
    ]
    assert ("/data/dock/sales/t",) in collect_sorted(stored.properties, "prop_value")


def test_register_new_tables_is_idempotent(spark, lake):
    sources = populate_catalog(
        lake,
        cat_sources=[(1, "crm")],
        cat_entities=[(1, 1, "known"), (2, 2, "elsewhere")],
    ).sources
    scans = [
        make_scan(1, 1, ["dropped"]),
        make_scan(2, 1, ["known"], ["Known", "a"], ["elsewhere"]),
        make_scan(3, 99, ["sourceless"]),
    ]
    scans = table(spark, "discovered_schemas", scans)
    added = catalog_updates.register_new_tables(lake, scans, sources)
    assert collect_sorted(added, "entity_name", "field_names") == [
        ("Known", ["a"]),
        ("elsewhere", []),
    ]
    assert catalog_updates.register_new_tables(lake, scans, sources).isEmpty()
    assert lake.catalog().entities.count() == 4


def test_detects_schema_drift_against_latest_scan(spark):
    existing_catalog = make_catalog(
        spark,
        cat_entities=[(1, 1, "t"), (2, 1, "gone"), (3, 2, "unscanned")],
        cat_fields=layout(1, same=None, retyped="DATE", dropped=None)
        + layout(2, lost=None)
        + layout(3, safe=None),
    )
    scans = table(
        spark,
        "discovered_schemas",
        [make_scan(1, 1, ["gone"]), make_scan(2, 1, ["t", "added", "retyped", "same"])],
    )
    assert collect_sorted(
        discovery.diff_scanned_schemas(existing_catalog, scans),
        "change_kind",
        "field_name",
    ) == [
        ("column_added", "added"),
        ("column_dropped", "dropped"),
        ("table_dropped", ""),
        ("type_changed", "retyped"),
    ]
    assert collect_sorted(
        discovery.find_dropped_fields(existing_catalog, scans), "sname"
    ) == [("dropped",), ("lost",)]


def test_apply_ingest_connection_is_idempotent_and_scoped_to_selected_sources(lake):
    query_props = {
        "src.file.glob": "SELECT (SELECT 1 FROM x.y) FROM sales.t",
        "original.name": "t",
        "conn.name": None,
    }
    before = populate_catalog(
        lake,
        cat_sources=[(1, "db"), (2, "files")],
        cat_entities=[(1, 1, "t"), (2, 2, "other")],
        cat_properties=make_property_rows(1, query_props)
        + make_property_rows(2, query_props)
        + [(1, "source", "conn.name", "own")],
    )
    selected_sources = catalog.filter_by_names(before.sources, ["db"])
    applied = collect_sorted(
        catalog_updates.apply_ingest_connection(lake, selected_sources, "bulk"),
        "prop_name",
        "prop_value",
        "action",
    )
    assert applied[:2] == [
        ("conn.name", "bulk", "updated"),
        ("conn.sqoop.table.name", "sales.t", "inserted"),
    ]
    assert set(
        collect_sorted(
            catalog_updates.apply_ingest_connection(lake, selected_sources, "bulk"),
            "action",
        )
    ) == {("unchanged",)}
    unaffected_filter = "NOT (owner_nid = 1 AND prop_scope = 'entity')"
    assert collect_sorted(
        lake.catalog().properties.where(unaffected_filter)
    ) == collect_sorted(before.properties.where(unaffected_filter))


def test_sets_only_configured_import_options(spark, lake):
    populate_catalog(lake, cat_fields=layout(1, id=None, other=None))
    options = properties.ImportOptions(
        incremental_mode="append", last_value=0, append=True
    )
    applied = catalog_updates.apply_import_options(
        lake, table(spark, "entity_nid bigint", [(1,)]), options
    )
    expected = [
        ("sqoop.append", ""),
        ("sqoop.check-column", "id"),
        ("sqoop.incremental", "append"),
        ("sqoop.last-value", "0"),
    ]
    assert collect_sorted(applied, "prop_name", "prop_value") == expected
    assert (
        collect_sorted(lake.catalog().properties, "prop_name", "prop_value") == expected
    )


def test_rename_sources_skips_name_collisions(lake):
    names = ["T.a", "T.b", "bT.", "T.c", "c", "T.", "TT..d", "Txe"]
    populate_catalog(
        lake,
        cat_sources=[(nid, name, "FILE_SOURCE") for nid, name in enumerate(names)]
        + [(8, "a", "INTERNAL"), (9, "T.f")],
    )
    catalog_updates.rename_sources(lake, "T.")
    stored_names = [
        name for _, name in collect_sorted(lake.catalog().sources, "nid", "sname")
    ]
    assert stored_names == [
        "a",
        "T.b",
        "bT.",
        "T.c",
        "c",
        "T.",
        "T.d",
        "Txe",
        "a",
        "T.f",
    ]


def test_failed_commit_leaves_tables_unchanged(spark, lake):
    populate_catalog(lake, cat_sources=[(1, "kept")])
    failing_df = spark.range(1).selectExpr("bigint(raise_error('disk full')) AS nid")
    with pytest.raises(Exception, match="disk full"):
        lake.commit(
            cat_sources=table(spark, "cat_sources", []), cat_entities=failing_df
        )
    assert collect_sorted(
        populate_catalog(lake, cat_entities=[(1, 1, "later")]).sources, "sname"
    ) == [("kept",)]


def test_lookup_reports_unknown_and_ambiguous_names(spark):
    entities = [
        (1, 1, "one", "EXTERNAL"),
        (2, 1, "one", "INTERNAL"),
        (3, 1, "two", "EXTERNAL"),
        (4, 1, "two", "EXTERNAL"),
    ]
    existing_catalog = make_catalog(
        spark, cat_sources=[(1, "s")], cat_entities=entities
    )
    requests = table(
        spark,
        "source_name string, entity_name string",
        [("s", n) for n in ("one", "one", "two", "One", None)],
    )
    actual = collect_sorted(
        catalog.resolve_names(existing_catalog, requests),
        "entity_name",
        "match_count",
        "entity_nid",
    )
    assert actual == [("One", 0, None), ("one", 1, 1), ("two", 2, None)]


def test_glossary_documents_are_valid_json(spark, tmp_path):
    fields = [
        (1, 1, "shipped", " Ship Date", 'Day\r\n"sent" \\'),
        (2, 1, "blank", "  ", "x"),
        (3, 1, "bare", "Bare", None),
    ]
    reports.write_glossary(
        make_catalog(spark, cat_entities=[(1, 1, "orders ")], cat_fields=fields),
        "terms",
        str(tmp_path / "terms"),
    )
    assert [
        json.loads(line)
        for path in tmp_path.glob("terms/*.json")
        for line in path.read_text().splitlines()
    ] == [
        {
            "name": "ShipDate",
            "short_description": 'orders.shipped - Day "sent" \\',
            "_type": "term",
            "status": "ACCEPTED",
            "parent_category": "terms",
        }
    ]


def test_view_reflects_appended_rows_and_is_registered_once(spark, lake, tmp_path):
    inputs = {"people": str(tmp_path / "people")}
    query = "SELECT id, name AS my_name FROM people -- {all}"
    table(spark, "id int, name string", [(1, ""), (2, " ")]).write.parquet(
        inputs["people"]
    )
    for _ in range(2):
        views.create_view(lake, inputs, "scratchpad", "v_people", query)
    table(spark, "id int, name string", [(3, "late")]).write.parquet(
        inputs["people"], mode="append"
    )
    assert collect_sorted(spark.table("scratchpad.v_people")) == [
        (1, None),
        (2, " "),
        (3, "late"),
    ]
    stored = lake.catalog()
    assert collect_sorted(stored.named_entities(), "source_name", "entity_name") == [
        ("scratchpad", "v_people")
    ]
    assert collect_sorted(stored.properties, "prop_value") == [
        (query,),
        (json.dumps(inputs),),
    ]
    with pytest.raises(views.InvalidView, match="another definition"):
        views.create_view(
            lake, inputs, "scratchpad", "v_people", "SELECT id FROM people"
        )


@pytest.mark.parametrize(
    "query",
    [
        "SELECT nothing FROM people",
        "DROP TABLE people",
        "SELECT id, id FROM people",
        "",
    ],
)
def test_invalid_view_is_not_persisted(spark, lake, tmp_path, query):
    spark.range(1).write.parquet(str(tmp_path / "people"))
    with pytest.raises(views.InvalidView):
        views.create_view(
            lake, {"people": str(tmp_path / "people")}, "refused", "v", query
        )
    assert not spark.catalog.databaseExists("refused")
    assert lake.catalog().sources.isEmpty()
