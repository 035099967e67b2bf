"""Tests for file- and delivery-level checks: framing, manifests, schema drift and snapshot diffs."""

from datetime import datetime

from lakeintake.functions.text import BYTE_ORDER_MARK
from lakeintake.operators import drift, framing, manifests, snapshots
from tests.building import (
    make_landed_lines,
    layout,
    collect_sorted,
    make_property_rows,
    table,
)


def test_splits_headers_and_trailers_by_line_record_and_byte_counts(spark):
    texts = ["h", "", "one", "two", "", "end", "\x1a"]
    cases = {
        1: ({}, ["", "one", "two", "", "end"]),
        2: (
            {"header.line.count": "0", "trailer.line.count": "2"},
            ["h", "", "one", "two"],
        ),
        3: ({"header.record.count": "2", "trailer.record.count": "1"}, ["two", ""]),
        4: (
            {
                "header.byte.count": "6",
                "trailer.byte.count": "10",
                "header.line.count": "5",
            },
            ["ne", "tw"],
        ),
        5: ({"header.line.count": "many", "trailer.line.count": "9"}, []),
    }
    # Scale the line numbers so that each line falls in a separate block.
    lines = [
        (*row[:3], row[3] * 100_000, row[4])
        for entity in cases
        for row in make_landed_lines(*texts, entity=entity)
    ]
    properties = [
        row
        for entity, (config, _) in cases.items()
        for row in make_property_rows(entity, config)
    ]
    parts_df = framing.split_parts(
        table(spark, "landed_lines", lines), table(spark, "cat_properties", properties)
    )
    body_rows = collect_sorted(
        parts_df.where("part = 'body'"), "entity_nid", "line_no", "line_text"
    )
    for entity, (_, expected) in cases.items():
        assert [
            text for entity_nid, _, text in body_rows if entity_nid == entity
        ] == expected


def test_validates_headers_and_trailers_against_patterns(spark):
    cases = {
        1: ({}, (None, None)),
        2: ({"header.validation.pattern": r"a,b\r\n"}, (True, None)),
        3: (
            {
                "header.validation.pattern": "a",
                "header.validation.pattern.is.regex": "true",
            },
            (False, None),
        ),
        4: (
            {
                "header.validation.pattern": "[a",
                "header.validation.pattern.is.regex": "true",
            },
            (False, None),
        ),
        5: (
            {"header.validation.pattern": "a,b", "header.line.count": "0"},
            (None, None),
        ),
        6: (
            {
                "trailer.line.count": "1",
                "trailer.validation.pattern": r"T\d",
                "trailer.validation.pattern.is.regex": "true",
            },
            (None, True),
        ),
    }
    lines = [
        row
        for entity in cases
        for row in make_landed_lines(
            BYTE_ORDER_MARK + "a,b", "1,2", "T1", entity=entity
        )
    ]
    properties_df = table(
        spark,
        "cat_properties",
        [
            row
            for nid, (config, _) in cases.items()
            for row in make_property_rows(nid, config)
        ],
    )
    summary_df = framing.summarize_parts(
        framing.split_parts(table(spark, "landed_lines", lines), properties_df),
        properties_df,
    )
    assert collect_sorted(summary_df, "entity_nid", "header_ok", "trailer_ok") == [
        (nid, *expected) for nid, (_, expected) in cases.items()
    ]


def test_manifests_select_files_and_reconcile_record_counts(spark):
    manifest = [
        "a.csv|9|x",
        "a.csv|2|2024-03-10 02:30:00",
        "gone.csv|-1|2024-02-30 00:00:00",
        "b.csv|1",
        "b.csv|1|x|y",
    ]
    rows = (
        make_landed_lines(*manifest, name="m.mf")
        + make_landed_lines("h", "1", "2", "TRAILER|2")
        + make_landed_lines("h", "3", name="b.csv")
    )
    lines_df = table(spark, "landed_lines", rows + make_landed_lines("h", entity=2))
    states_df = (
        manifests.compute_file_states(lines_df)
        .where("entity_nid = 1")
        .drop("entity_nid", "delivery_key")
    )
    assert collect_sorted(states_df) == [
        ("a.csv", "picked", 2, datetime(2024, 3, 10, 2, 30), 4),
        ("b.csv", "unlisted", None, None, 2),
        ("gone.csv", "missing", None, None, 0),
    ]
    assert (
        collect_sorted(manifests.filter_listed_lines(lines_df), "file_name")
        == [("a.csv",)] * 4
    )

    def reconcile_counts(config):
        properties = make_property_rows(
            1,
            {
                f"dataset.expected.record.count.{name}": value
                for name, value in config.items()
            },
        )
        return collect_sorted(
            manifests.reconcile_record_counts(
                lines_df, table(spark, "cat_properties", properties)
            ),
            "difference",
            "verdict",
        )

    assert reconcile_counts({"adjustment": "1"}) == [(None, "unknown"), (0, "match")]
    assert reconcile_counts({"adjustment": "+1", "excludes.chaff": "false"}) == [
        (None, "unknown"),
        (4, "over"),
    ]


def test_detects_schema_drift(spark):
    headers = [BYTE_ORDER_MARK + '"a", b', "b,a", "a,b,a", "a,B,", 'a,"b']
    rows = [
        row
        for index, header in enumerate(headers)
        for row in make_landed_lines(header, name=f"{index}.csv")
    ]
    lines_df = table(
        spark,
        "landed_lines",
        rows
        + make_landed_lines("a,b", name="5.csv", first=2)
        + make_landed_lines("a", entity=2, name="6.csv"),
    )
    drift_df = drift.detect(
        lines_df, table(spark, "cat_fields", layout(1, a=None, b=None))
    )
    assert collect_sorted(
        drift_df, "file_name", "drift", "added_columns", "dropped_columns"
    ) == [
        ("0.csv", "none", [], []),
        ("1.csv", "reordered", [], []),
        ("2.csv", "reordered", [], []),
        ("3.csv", "changed", ["", "B"], ["b"]),
        ("4.csv", "unreadable", None, None),
        ("5.csv", "unreadable", None, None),
        ("6.csv", "changed", ["a"], []),
    ]


def test_snapshot_diff_ignores_quoting_row_order_and_empty_deliveries(spark):
    rows = (
        make_landed_lines("h", "1,a", "2,b", "3,", "4,x", key="20240101000000")
        + make_landed_lines("h", ",keyless", "too,many,fields", key="20240102000000")
        + make_landed_lines(
            "h", "2,b", '"3"," "', ' 1 ,"a"', "2,changed", "5,new", key="20240103000000"
        )
    )
    changes_df = snapshots.diff_snapshots(
        table(spark, "landed_lines", rows),
        table(spark, "cat_fields", layout(1, id=None, v=None)),
    )
    assert collect_sorted(changes_df, "record_key", "previous_key", "change_kind") == [
        ("2", "20240101000000", "updated"),
        ("4", "20240101000000", "deleted"),
        ("5", "20240101000000", "inserted"),
    ]
