"""Test loads and imports configured through the catalog, and reports on the resulting lake."""

from datetime import datetime

import pytest

from lakeintake.jobs.ledger import latest_load_status
from lakeintake.jobs.metadata import glossary_export
from lakeintake.operators import ledger, properties
from lakeintake.plans import catalog_updates, configured_imports, dock_loads, reports
from lakeintake.plans.switches import AS_CONFIGURED
from lakeintake.sources.table_folder import TableFolder
from tests.building import (
    populate_catalog,
    make_landed_lines,
    layout,
    collect_sorted,
    make_property_rows,
    table,
)

NEW_YEAR = datetime(2025, 1, 1)


def test_applies_per_entity_rules_and_flags(spark, known_lake):
    lake = known_lake
    strict_props = {
        "record.field.delimiter": ";",
        "header.line.count": "2",
        "trailer.line.count": "1",
        "default.field.trim.right": "false",
        "default.field.nullif.pattern": "N/A",
        "default.field.max.legal.char.length": "4",
        "enable.profiling": "true",
    }
    lenient_props = {
        "enable.validation": "false",
        "enable.archiving": "false",
        "enable.distribution": "false",
    }
    property_rows = (
        make_property_rows(1, strict_props)
        + make_property_rows(2, lenient_props)
        + make_property_rows(3, {"header.validation.pattern": "id,name"})
    )
    populate_catalog(
        lake,
        cat_properties=[*property_rows, (1, "source", "enable.profiling", "false")],
    )
    rows = (
        make_landed_lines(
            "title", "id;name", "1; a ", "N/A;b,c", "3;too long", "4", "5;end"
        )
        + make_landed_lines("a.csv|4|2024-01-01 00:00:00", name="list.mf")
        + make_landed_lines("left out", name="b.csv")
        + make_landed_lines("id,name", "unchecked", entity=2)
        + make_landed_lines("name,id", "1,a", entity=3)
    )
    dock_loads.load_deliveries(lake, table(spark, "landed_lines", rows), AS_CONFIGURED)

    orders = ledger.get_current_orders(lake.ledger())
    assert collect_sorted(
        orders,
        "entity_nid",
        "load_status",
        "expected_count",
        "good_count",
        "chaff_count",
    ) == [
        (1, "FINISHED", 4, 2, 4),
        (2, "FINISHED", None, 1, 1),
        (3, "FAILED_SCHEMA_CHANGE", None, 0, 0),
    ]
    assert collect_sorted(lake.records(), "field_values") == [
        ([None, "b,c"],),
        (["1", "a "],),
        (["unchecked"],),
    ]
    rejected = dock_loads.read_side_output(lake, "quarantine")
    assert collect_sorted(rejected, "reason", "unfit_fields") == [
        ("field_count", []),
        ("too_long", ["name"]),
    ]
    side_outputs = [
        dock_loads.read_side_output(lake, kind) for kind in ("archive", "profiles")
    ]
    for output in (*side_outputs, spark.table(AS_CONFIGURED.table)):
        assert set(collect_sorted(output, "entity_nid")) == {(1,)}


def test_record_rules_apply_or_fail_load_and_rejected_redelivery_clears_output(
    spark, known_lake
):
    def load(*deliveries):
        dock_loads.load_deliveries(
            known_lake, table(spark, "landed_lines", sum(deliveries, [])), AS_CONFIGURED
        )
        return collect_sorted(
            ledger.get_current_orders(known_lake.ledger()),
            "entity_nid",
            "good_count",
            "info_message",
        )

    rules = {
        "record.max.byte.count": "7",
        "record.validation.regex": "[1-8].*",
        "header.validation.pattern": "h",
    }
    property_rows = make_property_rows(1, rules) + make_property_rows(
        2, {"record.min.byte.count": "few"}
    )
    populate_catalog(
        known_lake,
        cat_properties=[
            *property_rows,
            (1, "source", "record.field.delimiter", r"\001"),
        ],
    )
    orders = load(
        make_landed_lines("h", "1\x01a,b", "2\x01too long", "9\x01c"),
        make_landed_lines("h", "1\x01a", entity=2),
    )
    assert orders == [
        (1, 1, None),
        (2, 0, "The setting record.min.byte.count cannot be few"),
    ]
    assert collect_sorted(known_lake.records(), "field_values") == [(["1", "a,b"],)]
    assert collect_sorted(
        dock_loads.read_side_output(known_lake, "quarantine"), "reason"
    ) == [("pattern",), ("size",)]
    assert load(make_landed_lines("other", "1\x01a"))[0] == (
        1,
        0,
        ledger.HEADER_MISMATCH_MESSAGE,
    )
    assert (
        known_lake.records().isEmpty()
        and dock_loads.read_side_output(known_lake, "quarantine").isEmpty()
    )


@pytest.fixture
def exports(spark, tmp_path):
    rows = [(1, "202401", "a\nb"), (2, "202402", ""), (None, "none", None)]
    table(spark, "id bigint, month string, note string", rows).write.parquet(
        f"{tmp_path}/exports/offers.parquet"
    )
    return TableFolder(f"{tmp_path}/exports")


def test_import_uses_stored_options_and_recovers_from_uncommitted_watermark(
    spark, lake, exports, monkeypatch
):
    queries = [
        (nid, "entity", properties.SOURCE_QUERY, "SELECT id, note FROM offers")
        for nid in (1, 2)
    ]
    populate_catalog(lake, cat_fields=layout(1, ID="INTEGER"), cat_properties=queries)
    entities = table(spark, "entity_nid bigint", [(1,), (2,)])
    import_dir = lake.path("imports")
    incremental_options = properties.ImportOptions(
        "PARQUET", 1, "append", 0, None, {"ID": "String"}, drop_delimiters=True
    )
    catalog_updates.apply_import_options(
        lake, entities.where("entity_nid = 1"), incremental_options
    )
    full_load_options = properties.ImportOptions(field_terminator=r"\001")
    catalog_updates.apply_import_options(
        lake, entities.where("entity_nid = 2"), full_load_options
    )

    with monkeypatch.context() as patch:
        patch.setattr(configured_imports, "set_properties", lambda *_: None)
        configured_imports.import_as_configured(lake, exports, entities, import_dir)
    assert collect_sorted(
        configured_imports.read_imported_rows(lake, 1, import_dir)
    ) == [("1", "ab"), ("2", "")]
    configured_imports.import_as_configured(lake, exports, entities, import_dir)
    new_offers = table(
        spark, "id bigint, month string, note string", [(10, "202403", "new")]
    )
    new_offers.write.parquet(f"{exports.path}/offers.parquet", mode="append")
    with pytest.raises(ExceptionGroup, match="imports failed"):
        configured_imports.import_as_configured(
            lake, exports, spark.range(3).toDF("entity_nid"), import_dir
        )

    assert collect_sorted(
        configured_imports.read_imported_rows(lake, 1, import_dir)
    ) == [("1", "ab"), ("10", "new"), ("2", "")]
    assert collect_sorted(
        configured_imports.read_imported_rows(lake, 2, import_dir), "id"
    ) == [(None,), (1,), (2,), (10,)]
    watermarks = properties.pivot_properties(
        lake.catalog().properties, "entity", mark=properties.LAST_VALUE
    )
    assert collect_sorted(watermarks) == [(1, "10")]


def test_glossary_reflects_committed_edits(spark, lake, tmp_path):
    fields = [
        (nid, 1, "f", name, "old")
        for nid, name in enumerate(["Kept", "Re worded", "Gone"])
    ]
    populate_catalog(lake, cat_entities=[(1, 1, "e", "EXTERNAL")], cat_fields=fields)
    edits = [
        (0, "technical_desc", "unseen"),
        (1, "business_desc", "new"),
        (2, "business_name", " "),
    ]
    edits = table(
        spark,
        "metadata_edits",
        [(nid, "field", nid, *change) for nid, *change in edits],
    )
    assert collect_sorted(
        reports.refresh_glossary(lake, edits, "terms", str(tmp_path / "glossary"))
    ) == [
        ("Gone", "e.f - old", 1, 0, "withdrawn"),
        ("Kept", "e.f - old", 1, 1, "kept"),
        ("Reworded", "e.f - new", 0, 1, "added"),
        ("Reworded", "e.f - old", 1, 0, "withdrawn"),
    ]
    assert collect_sorted(glossary_export(spark, lake.root), "name") == [
        ("Kept",),
        ("Reworded",),
    ]
