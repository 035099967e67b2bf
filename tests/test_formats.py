"""Tests for text format round trips and table upserts."""

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from lakeintake.functions.text import BYTE_ORDER_MARK
from lakeintake.plans.merges import merge_changes
from lakeintake.sources import formats
from lakeintake.sources.versions import UpsertTable, VersionedStore
from tests.building import collect_sorted, table

PIECES = [
    "",
    '"',
    ",",
    "\t",
    "\x01",
    "\r",
    "\n",
    " ",
    "\\",
    "é",
    "#",
    "\x00",
    BYTE_ORDER_MARK,
]
TEXTS = [
    None,
    "null",
    r"\N",
    "x" * 100_000,
    *sorted({"".join(tokens) for tokens in product(PIECES, repeat=3)}),
]
SCHEMA = "first string, id int, at timestamp_ntz, amount decimal(12,2), last string"
ROWS = [
    (text, n, datetime(2024, 3, 10, 2, 30, 0, n), Decimal("-0.50"), text)
    for n, text in enumerate(TEXTS)
]


@pytest.mark.parametrize(
    "stored_as", [formats.QUOTED_TEXT, *list(formats.STORAGE_FORMATS.values())[1:]]
)
def test_text_formats_round_trip_except_empty_strings_become_null(
    spark, tmp_path, stored_as
):
    stored_as.writer(table(spark, SCHEMA, ROWS)).save(str(tmp_path), mode="overwrite")
    expected = {(first or None, *middle, last or None) for first, *middle, last in ROWS}
    assert set(collect_sorted(stored_as.read(spark, str(tmp_path), SCHEMA))) == expected


def test_to_tsv_line_produces_a_single_line(spark):
    df = table(
        spark,
        SCHEMA,
        [
            (
                " a\tb\r\n",
                None,
                datetime(2024, 3, 10, 2, 30, 0, 120_999),
                Decimal("-0.50"),
                "",
            )
        ],
    )
    assert (
        df.select(formats.to_tsv_line(df)).first()[0]
        == " a b  \t\t2024-03-10 02:30:00.120\t-0.50\t"
    )


def test_upsert_ignores_stale_versions(spark, tmp_path):
    schema = "id int, version int, note string"
    target = UpsertTable(str(tmp_path / "current"), ["id"], ["version"])
    batches = {
        "first": [(n, 5, "old") for n in range(40)],
        "second": [(1, 4, "late"), (1, 6, None), (None, 9, "keyless")],
    }
    for run_id in ("first", "second", "second"):
        merge_changes(
            table(spark, schema, batches[run_id]),
            target,
            str(tmp_path / "quarantine"),
            run_id,
        )
    assert collect_sorted(target.read(spark, schema)) == [
        (1, 6, None) if n == 1 else (n, 5, "old") for n in range(40)
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "quarantine")), "note") == [
        ("keyless",)
    ]


def test_small_merges_limit_write_amplification_and_layer_count(spark, tmp_path):
    target = UpsertTable(str(tmp_path), ["id"], ["version"])
    target.merge(spark.range(200_000).selectExpr("id", "0 AS version"))
    for version in range(1, 13):
        target.merge(
            spark.range(100).selectExpr(
                f"id * 1000 + {version} AS id", f"{version} AS version"
            )
        )
    written_df = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path))
    assert written_df.count() - 200_000 <= 12 * 100 * 4
    assert len(VersionedStore(spark, target.root).current()) <= 6
    version_counts_df = target.read(spark, "version int").groupBy("version").count()
    assert collect_sorted(version_counts_df) == [
        (0, 198_800),
        *[(version, 100) for version in range(1, 13)],
    ]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    schema = "id int, version int, note string"
    target = UpsertTable(str(tmp_path), ["id"], ["version"])
    initial_df = table(spark, schema, [(1, 1, "kept")])
    target.merge(initial_df)
    with pytest.raises(Exception, match="disk full"):
        target.merge(
            spark.range(1).selectExpr(
                "1 AS id", "2 AS version", "string(raise_error('disk full')) AS note"
            )
        )
    assert collect_sorted(target.read(spark, schema)) == [(1, 1, "kept")]
