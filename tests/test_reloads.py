"""Tests that the lake, reject logs and ledger stay consistent when loads are rerun with changed input."""

import random
from datetime import datetime

import pytest

from lakeintake.operators import drift, ledger
from lakeintake.plans import dock_loads, evolution, reject_logs, reports
from lakeintake.plans.switches import VALIDATION_ONLY, LoadSwitches
from lakeintake.sources import sql_catalog
from lakeintake.sources.formats import PARQUET, StorageFormat
from tests.building import (
    DELIVERY_KEY,
    list_data_files,
    populate_catalog,
    make_landed_lines,
    layout,
    collect_sorted,
    make_property_rows,
    table,
)

DAYS = [f"2024010{day}000000" for day in range(1, 6)]


def load(lake, rows, switches=VALIDATION_ONLY):
    dock_loads.load_deliveries(lake, table(lake.spark, "landed_lines", rows), switches)


def run_evolving_load(lake, rows):
    evolution.load_evolving(lake, table(lake.spark, "landed_lines", rows))


def test_redelivery_overwrites_records_and_reject_logs_regardless_of_size(
    spark, known_lake, monkeypatch
):
    lake = known_lake
    monkeypatch.setattr(reject_logs, "LINES_PER_LOG", 1)
    load(lake, make_landed_lines("id,name", "1,a", "x,b", "y,c", "short"))
    reasons_df = reports.list_reject_reasons(spark, lake.root)
    assert collect_sorted(reasons_df) == [
        ("crm", "e1", DELIVERY_KEY, "field_count"),
        ("crm", "e1", DELIVERY_KEY, "type"),
    ]

    populate_catalog(lake, cat_sources=[(1, "_crm/new é", "FILE_SOURCE")])
    load(lake, make_landed_lines("id,name", "1,a", "2,b", "3,c", '"open'))
    assert collect_sorted(dock_loads.read_entity_rows(lake, 1), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted(reports.list_reject_reasons(spark, lake.root)) == [
        ("_crm/new é", "e1", DELIVERY_KEY, "quoting")
    ]

    load(lake, make_landed_lines("id,name", "none,good"))
    assert lake.records().isEmpty() and collect_sorted(
        lake.finished_deliveries("good_count", "ugly_count")
    ) == [(0, 1)]
    assert collect_sorted(reject_logs.read(lake)) == [(1, DELIVERY_KEY, "type")]


def test_enabling_validation_reloads_unchanged_lines(known_lake):
    for validation, expected_count in ((False, 2), (True, 1)):
        load(
            known_lake,
            make_landed_lines("id,name", "1,a", "x,b"),
            LoadSwitches(validation, False, False, False),
        )
        assert known_lake.records().count() == expected_count


def test_failed_load_is_recorded_and_retried_on_next_run(known_lake, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StorageFormat, "write_partitions", lambda *_: 1 / 0)
        load(known_lake, make_landed_lines("id,name", "1,a"))
    load(known_lake, make_landed_lines("id,name", "1,a"))
    states = collect_sorted(
        known_lake.ledger(), "order_version", "load_status", "order_size"
    )
    assert states == [
        (0, "RUNNING", 14),
        (1, "FAILED", 14),
        (2, "RUNNING", 14),
        (3, "FINISHED", 14),
    ]


def test_subsequent_load_registers_only_new_partitions(spark, known_lake, monkeypatch):
    switches = LoadSwitches(False, False, False, table="growing_records")
    load(known_lake, make_landed_lines("id,name", "1,a"), switches)
    monkeypatch.setattr(sql_catalog, "register_table", None)
    load(known_lake, make_landed_lines("id,name", "2,b", key=DAYS[1]), switches)
    assert collect_sorted(spark.table("growing_records"), "delivery_key") == [
        (DAYS[0],),
        (DAYS[1],),
    ]


def test_late_arriving_snapshot_does_not_overwrite_newer_snapshot(spark, tmp_path):
    output_dir = str(tmp_path / "monthly")
    for key in (DAYS[4], DAYS[1]):
        lines_df = table(spark, "landed_lines", make_landed_lines("h", "r", key=key))
        dock_loads.redeliver(lines_df, table(spark, "cat_properties", []), output_dir)
    assert collect_sorted(
        PARQUET.read(spark, output_dir, dock_loads.MONTHLY_SCHEMA), "delivery_key"
    ) == [(DAYS[4],)]


def test_null_column_names_and_late_files_do_not_add_versions_or_rewrite_entities(
    known_lake,
):
    lake = known_lake
    first_rows = make_landed_lines("id,,name", "1,,a")
    run_evolving_load(lake, first_rows)
    catalog_files = (
        lake.catalog().entities.inputFiles() + lake.catalog().fields.inputFiles()
    )
    second_rows = make_landed_lines("id,,name", "2,,b", key=DAYS[1])
    rows_with_late_file = (
        first_rows + second_rows + make_landed_lines("id,,name", "3,,c", name="b.csv")
    )
    run_evolving_load(lake, second_rows)
    run_evolving_load(lake, rows_with_late_file)
    history_df = lake.catalog().table("schema_history")
    assert collect_sorted(
        history_df, "delivery_key", "schema_version", "record_count"
    ) == [(DELIVERY_KEY, 2, 2), (DAYS[1], 2, 1)]
    assert (
        collect_sorted(lake.finished_deliveries("record_count")) == [(1,), (2,)]
        and lake.records().count() == 3
    )
    assert sorted(
        lake.catalog().entities.inputFiles() + lake.catalog().fields.inputFiles()
    ) == sorted(catalog_files)
    files_before = list_data_files(lake)
    run_evolving_load(lake, rows_with_late_file)
    assert list_data_files(lake) == files_before


def test_other_jobs_use_new_version_after_schema_drift(spark, known_lake):
    lake = known_lake
    populate_catalog(
        lake,
        cat_properties=make_property_rows(
            1, {"trailer.line.count": "1", "header.validation.pattern": "id,name"}
        ),
    )
    run_evolving_load(lake, make_landed_lines("id,name,city", "2,b,Oslo", key=DAYS[1]))
    rows = make_landed_lines("id,name", "1,a") + make_landed_lines(
        "id,name,city", "3,c,Bern", key=DAYS[2]
    )
    load(lake, rows)
    loaded_df = lake.finished_deliveries("delivery_id", "good_count").where(
        "good_count IS NOT NULL"
    )
    assert collect_sorted(loaded_df) == [
        (f"crm.e1.{DAYS[2]}", 1),
        (f"crm.e1_20240102.{DELIVERY_KEY}", 1),
    ]
    assert collect_sorted(lake.records(), "entity_nid", "delivery_key") == [
        (1, key) for key in DAYS[:3]
    ]
    catalog = lake.catalog()
    lines_df = table(spark, "landed_lines", rows)
    drift_df = drift.detect(
        lines_df, catalog.fields, history=catalog.table("schema_history")
    )
    assert collect_sorted(drift_df, "entity_nid", "drift") == [(1, "none")] * 2
    assert collect_sorted(catalog.properties.where("owner_nid != 1"), "prop_name") == [
        ("trailer.line.count",)
    ]
    dock_loads.load_sources(lake, lines_df, catalog.sources, datetime(2025, 1, 1))
    assert collect_sorted(
        ledger.get_latest_loads(lake.ledger()).where("entity_nid > 3"), "outcome"
    ) == [("FINISHED",)]


def test_all_versions_are_read_with_latest_schema(spark, known_lake):
    run_evolving_load(
        known_lake,
        make_landed_lines("id,name", "1,a", "too,many,values")
        + make_landed_lines("n,,n,id", "x,y,z,2", key=DAYS[1]),
    )
    run_evolving_load(
        known_lake,
        make_landed_lines("n,id,n,n,", "p,3,q,r,s", key=DAYS[2])
        + make_landed_lines("id,name", "9,z", entity=2),
    )
    all_versions_df = evolution.read_all_versions(
        known_lake, table(spark, "entity_nid bigint", [(1,)])
    )
    assert collect_sorted(
        all_versions_df, "schema_version", "field_values", "absent_count"
    ) == [
        (1, [None, "1", None, None, None], 4),
        (2, ["x", "2", "z", None, "y"], 1),
        (3, ["p", "3", "q", "r", "s"], 0),
    ]


def test_corrected_incremental_load_overwrites_only_its_own_delivery(spark, tmp_path):
    output_dir = str(tmp_path / "monthly")
    properties_df = table(
        spark,
        "cat_properties",
        make_property_rows(1, {"entity.base.type": "Incremental"}),
    )
    initial_lines = make_landed_lines("h", "1,a", "x,b") + make_landed_lines(
        "h", "stays", key=DAYS[1]
    )
    for lines in (
        initial_lines,
        make_landed_lines("h", "0,z", "1,a", "2,b")
        + make_landed_lines("h", "new", key=DAYS[2]),
    ):
        dock_loads.redeliver(
            table(spark, "landed_lines", lines), properties_df, output_dir
        )
    stored_rows = collect_sorted(
        PARQUET.read(spark, output_dir, dock_loads.MONTHLY_SCHEMA), "line_text"
    )
    assert stored_rows == [("0,z",), ("1,a",), ("2,b",), ("new",), ("stays",)]


def test_late_delivery_uses_point_in_time_schema_and_new_column_types_are_inferred(
    known_lake,
):
    run_evolving_load(
        known_lake,
        make_landed_lines("id,name", "1,a")
        + make_landed_lines("id,name,born", "3,7,2000-02-29", "4,8,", key=DAYS[3]),
    )
    run_evolving_load(
        known_lake,
        make_landed_lines("id,name", "2,b", key=DAYS[1])
        + make_landed_lines("name", "c", key=DAYS[2]),
    )
    catalog = known_lake.catalog()
    loaded_versions = collect_sorted(
        evolution.get_loaded_versions(catalog),
        "delivery_key",
        "schema_version",
        "table_name",
    )
    assert [row[1:] for row in loaded_versions] == [
        (1, "e1_20240104"),
        (1, "e1_20240104"),
        (3, "e1_20240103_v3"),
        (2, "e1"),
    ]
    current_fields_df = catalog.fields.where(
        f"entity_nid = {known_lake.entity_nid('crm', 'e1')}"
    )
    assert collect_sorted(current_fields_df, "sname", "data_type") == [
        ("born", "DATE"),
        ("id", "INTEGER"),
        ("name", "STRING"),
    ]


def test_evolving_load_skips_validated_delivery_until_it_changes(known_lake):
    lines = make_landed_lines("id,name", "1,a", "x,ugly", "bad") + make_landed_lines(
        "a.csv|3|2024-01-01 00:00:00", name="list.mf"
    )
    load(known_lake, lines, LoadSwitches(True, False, False, False, entity_rules=True))
    run_evolving_load(known_lake, lines)
    assert known_lake.records().count() == 1 and collect_sorted(
        known_lake.finished_deliveries("good_count")
    ) == [(1,)]
    assert collect_sorted(
        evolution.get_loaded_versions(known_lake.catalog()), "schema_version"
    ) == [(1,)]
    run_evolving_load(known_lake, make_landed_lines("id,name", "1,a", "2,mended"))
    assert known_lake.records().count() == 2 and reject_logs.read(known_lake).isEmpty()


def test_many_entities_match_reference_model_after_drift_late_arrivals_and_corrections(
    lake,
):
    rng, entity_nids = random.Random(3), range(1, 41)
    fields = [field for nid in entity_nids for field in layout(nid, a=None)]
    populate_catalog(
        lake,
        cat_entities=[(nid, 1, f"e{nid}") for nid in entity_nids],
        cat_fields=fields,
    )
    latest_files = {}
    for run in range(4):
        deliveries = [
            (nid, key)
            for nid in entity_nids
            for key in rng.sample(DAYS, rng.randint(0, 2))
        ]
        files = {
            delivery: (rng.choice("aabc"), *[f"r{run}"] * rng.randint(0, 2))
            for delivery in deliveries
        }
        run_evolving_load(
            lake,
            [
                row
                for (nid, key), texts in files.items()
                for row in make_landed_lines(*texts, entity=nid, key=key)
            ],
        )
        latest_files |= files
    catalog = lake.catalog()
    version_fields_df = catalog.fields.selectExpr("entity_nid AS version_nid", "sname")
    history_df = evolution.get_loaded_versions(catalog).join(
        version_fields_df, "version_nid"
    )
    loaded_versions = collect_sorted(
        history_df, "entity_nid", "delivery_key", "sname", "table_name", "version_nid"
    )
    assert [row[:3] for row in loaded_versions] == sorted(
        (*delivery, texts[0]) for delivery, texts in latest_files.items()
    )
    assert all(
        name == f"e{nid}"
        for nid, name in {row[0]: row[3] for row in loaded_versions}.items()
    )
    assert (
        catalog.entities.select("sname").distinct().count() == catalog.entities.count()
    )
    stored_rows = collect_sorted(
        lake.records(), "entity_nid", "delivery_key", "field_values"
    )
    assert stored_rows == sorted(
        (*delivery, [text])
        for delivery, texts in latest_files.items()
        for text in texts[1:]
    )
    finished_deliveries = collect_sorted(
        lake.finished_deliveries("entity_nid", "delivery_key", "record_count")
    )
    assert finished_deliveries == sorted(
        (row[4], row[1], len(latest_files[row[:2]]) - 1) for row in loaded_versions
    )
