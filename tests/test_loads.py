import gzip
from datetime import datetime

import pytest
from lakeintake.plans import dock_loads, evolution
from lakeintake.plans.switches import LoadSwitches
from lakeintake.sources.formats import PARQUET
from tests.building import (
    DELIVERY_KEY,
    list_data_files,
    make_landed_lines,
    collect_sorted,
    make_property_rows,
    table,
)

NEW_YEAR = datetime(2025, 1, 1)


def make_offers(spark, *months):
    return table(spark, "id int, month string", enumerate(months))


def test_standard_load_writes_all_outputs_idempotently(spark, known_lake):
    lake = known_lake
    first_file = make_landed_lines("id,name", "1,a", "1,a", "x,\tugly", "bad")
    dock_loads.load_deliveries(lake, table(spark, "landed_lines", first_file))
    initial_files = list_data_files(lake)
    dock_loads.load_deliveries(lake, table(spark, "landed_lines", first_file))
    assert list_data_files(lake) == initial_files
    reject_log = [
        line.split("\t")
        for path in list_data_files(lake, "receiving")
        for line in gzip.open(path, "rt")
    ]
    assert sorted(fields[1] for fields in reject_log) == ["field_count", "type"] and {
        len(fields) for fields in reject_log
    } == {4}

    dock_loads.load_deliveries(
        lake,
        table(
            spark,
            "landed_lines",
            first_file + make_landed_lines("id,name", "2,late", name="b.csv"),
        ),
    )
    counts_df = lake.finished_deliveries(
        "delivery_id",
        "record_count",
        "good_count",
        "bad_count",
        "ugly_count",
        "chaff_count",
    )
    assert collect_sorted(counts_df) == [(f"crm.e1.{DELIVERY_KEY}", 7, 3, 1, 1, 2)]
    assert collect_sorted(spark.table("lake_records"), "field_values") == [
        (["1", "a"],),
        (["1", "a"],),
        (["2", "late"],),
    ]
    assert collect_sorted(
        dock_loads.read_side_output(lake, "quarantine"), "record_class"
    ) == [("bad",), ("ugly",)]
    assert collect_sorted(dock_loads.read_entity_rows(lake, 1)) == [
        (DELIVERY_KEY, 1, "a"),
        (DELIVERY_KEY, 1, "a"),
        (DELIVERY_KEY, 2, "late"),
    ]
    assert dock_loads.read_side_output(lake, "archive").count() == 7
    assert collect_sorted(dock_loads.read_side_output(lake, "profiles")) == [
        (1, DELIVERY_KEY, 101, 4, 0, 3, "1", "x", 1, 1, 1, 2),
        (1, DELIVERY_KEY, 102, 4, 0, 3, "\tugly", "late", 1, 5, None, None),
    ]


def test_empty_input_produces_empty_outputs(spark, lake):
    dock_loads.load_deliveries(lake, table(spark, "landed_lines", []))
    assert lake.records().isEmpty() and lake.ledger().isEmpty()
    assert all(
        dock_loads.read_side_output(lake, output_name).isEmpty()
        for output_name in ("archive", "quarantine", "profiles")
    )


def test_load_with_all_options_disabled_writes_only_records_and_orders(
    spark, known_lake, tmp_path
):
    options = LoadSwitches(False, False, False, False, table="never_registered")
    dock_loads.load_deliveries(
        known_lake,
        table(spark, "landed_lines", make_landed_lines("id,name", "short", '"open')),
        options,
    )
    assert collect_sorted(known_lake.records(), "field_values", "line_text") == [
        (None, '"open'),
        (["short"], None),
    ]
    assert {path.name for path in (tmp_path / "lake").iterdir()} == {
        "catalog",
        "ledger",
        "records",
    }
    assert not spark.catalog.tableExists("never_registered")


def test_schema_drift_in_one_entity_does_not_abort_source_load(spark, known_lake):
    rows = (
        make_landed_lines("other", "old", key="20230101000000")
        + make_landed_lines("id,name", "1,a", "unvalidated")
        + make_landed_lines("id,name", "2,b", entity=2)
        + make_landed_lines("name,id", entity=2, name="b.csv")
    )
    dock_loads.load_sources(
        known_lake,
        table(spark, "landed_lines", rows),
        known_lake.catalog().sources,
        NEW_YEAR,
    )
    assert collect_sorted(
        known_lake.ledger(), "entity_nid", "load_status", "record_count"
    ) == [
        (1, "FINISHED", 2),
        (1, "RUNNING", None),
        (2, "FAILED_SCHEMA_CHANGE", 0),
        (3, "NO_DATA", 0),
    ]
    assert (
        collect_sorted(known_lake.records(), "entity_nid", "delivery_key")
        == [(1, "20250101000000")] * 2
    )


def test_redelivery_appends_increments_and_overwrites_snapshots(spark, tmp_path):
    properties_df = table(
        spark,
        "cat_properties",
        make_property_rows(1, {"entity.base.type": "Incremental"}),
    )
    output_dir = str(tmp_path / "monthly")
    first_keys = ["20240101000000", "20240201000000"]
    second_keys = ["20240102000000", "20240103000000"]
    for keys in (first_keys, second_keys, second_keys):
        rows = [
            row
            for entity in (1, 2)
            for key in keys
            for row in make_landed_lines("h", "r", entity=entity, key=key)
        ]
        lines_df = table(
            spark,
            "landed_lines",
            rows + make_landed_lines("only a header", entity=2, key="20240209000000"),
        )
        dock_loads.redeliver(lines_df, properties_df, output_dir)
    actual = collect_sorted(
        PARQUET.read(spark, output_dir, dock_loads.MONTHLY_SCHEMA),
        "entity_nid",
        "delivery_key",
    )
    assert actual == [(1, key) for key in sorted(first_keys + second_keys)] + [
        (2, "20240103000000"),
        (2, "20240201000000"),
    ]


@pytest.mark.parametrize("deliveries_per_run", [[6], [2, 6, 6]])
def test_schema_drift_versions_entity_regardless_of_batching(
    spark, known_lake, deliveries_per_run
):
    deliveries = [
        make_landed_lines("id,name", "1,a", key="20240101000000"),
        make_landed_lines("id,name,city", "2,b,Oslo", key="20240102010000"),
        make_landed_lines('"broken', "skipped", key="20240102020000"),
        make_landed_lines("id,name", "3,c", key="20240102030000"),
        make_landed_lines("id,name", "4,d", key="20240103000000"),
        make_landed_lines("id", "uncatalogued", entity=9),
    ]
    for count in deliveries_per_run:
        evolution.load_evolving(
            known_lake, table(spark, "landed_lines", sum(deliveries[:count], []))
        )
    versions_df = evolution.get_loaded_versions(known_lake.catalog())
    assert collect_sorted(
        versions_df, "delivery_key", "schema_version", "table_name", "reloaded"
    ) == [
        ("20240101000000", 1, "e1_20240102", False),
        ("20240102010000", 2, "e1_20240102_2", True),
        ("20240102030000", 3, "e1", True),
        ("20240103000000", 3, "e1", False),
    ]
    v2_nid = versions_df.where("schema_version = 2").first().version_nid
    assert collect_sorted(
        evolution.read_version_rows(known_lake, v2_nid), "id", "name", "city"
    ) == [(2, "b", "Oslo")]
    v2_fields_df = known_lake.catalog().fields.where(f"entity_nid = {v2_nid}")
    assert collect_sorted(v2_fields_df, "sname", "data_type") == [
        ("city", "STRING"),
        ("id", "INTEGER"),
        ("name", "STRING"),
    ]
    assert (
        collect_sorted(known_lake.catalog().entities, "group_names")
        == [(["audit"],)] * 5
    )
    outcomes_df = known_lake.ledger().where("load_status != 'RUNNING'")
    assert collect_sorted(
        outcomes_df.where("load_status != 'FINISHED'"), "entity_nid"
    ) == [(1,), (v2_nid,)]
    assert (
        outcomes_df.count()
        == known_lake.ledger().select("order_id").distinct().count()
        == 6
    )
