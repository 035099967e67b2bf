from datetime import datetime, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeintake.operators import properties
from lakeintake.plans import catalog_updates, configured_imports
from lakeintake.plans.range_imports import (
    ImportTarget,
    import_range,
    imported_ranges,
    find_uncovered_ranges,
)
from lakeintake.sources.table_folder import TableFolder
from tests.building import (
    populate_catalog,
    layout,
    collect_sorted,
    make_property_rows,
    table,
)

BOUNDS = st.integers(0, 12).map(str)


def members(start, end):
    return list(
        range(
            -1 if start is None else int(start) + 1, 15 if end is None else int(end) + 1
        )
    )


@given(
    st.tuples(st.none() | BOUNDS, st.none() | BOUNDS),
    st.lists(st.tuples(st.none() | BOUNDS, BOUNDS)),
)
def test_find_uncovered_ranges_matches_set_difference(requested, covered):
    covered = [bounds for bounds in covered if members(*bounds)]
    uncovered = [
        members(*bounds) for bounds in find_uncovered_ranges(requested, covered, int)
    ]
    assert all(uncovered) and sum(uncovered, []) == sorted(
        set(members(*requested)).difference(*(members(*c) for c in covered))
    )


def test_import_is_exactly_once_across_gaps_rewind_interruption_and_backfill(
    spark, tmp_path, monkeypatch
):
    source_df = table(
        spark, "id int, note string", [(n, f"n{n}") for n in [None, *range(1, 13)]]
    )
    output_dir = str(tmp_path)
    import_range(source_df, ["id"], "id", output_dir, "4", "2")
    import_range(source_df, ["id"], "id", output_dir, "10", "8")
    committed_files = set(tmp_path.rglob("part-*"))
    with monkeypatch.context() as patch:
        patch.setattr(ImportTarget, "record", lambda *_: None)
        import_range(source_df, ["id"], "id", output_dir, "12", "0")
    assert collect_sorted(ImportTarget(spark, output_dir).rows(), "id") == [
        (3,),
        (4,),
        (9,),
        (10,),
    ]
    for end, start in [("9", "3"), ("9", "3"), ("5", "1"), ("11", None), ("11", None)]:
        import_range(
            source_df,
            ["bigint(id) AS id", "note AS remark"],
            "ID",
            output_dir,
            end,
            start,
        )
    run_by_id = {2: 4, 3: 1, 4: 1, 5: 3, 6: 3, 7: 3, 8: 3, 9: 2, 10: 2, 11: 5}
    expected = [(n, f"n{n}" if run > 2 else None, run) for n, run in run_by_id.items()]
    assert collect_sorted(
        ImportTarget(spark, output_dir).rows()
    ) == expected and committed_files < set(tmp_path.rglob("part-*"))
    assert collect_sorted(imported_ranges(spark, output_dir).drop("columns"))[2:] == [
        (3, "4", "8", "10", "10"),
        (4, "1", "2", "10", "10"),
        (5, "10", "11", "10", "11"),
    ]
    with pytest.raises(ValueError, match="another check column"):
        import_range(source_df, ["id"], "note", output_dir, "z")


def test_range_filters_are_pushed_down_and_timestamp_bounds_use_utc(spark, tmp_path):
    # Both timestamps are 01:30 in the session time zone (DST overlap).
    timestamps = [
        datetime(2024, 11, 3, hour, 30, tzinfo=timezone.utc) for hour in (5, 6)
    ]
    target = ImportTarget(spark, f"{tmp_path}/target")
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    for row_id, timestamp in enumerate(timestamps):
        table(spark, "id int, at timestamp", [(row_id, timestamp)]).write.parquet(
            f"{tmp_path}/source", "append"
        )
        target.add_range(
            spark.read.parquet(f"{tmp_path}/source"), "at", (None, None), capture_plan
        )
    assert (
        collect_sorted(target.rows(), "id", "import_run") == [(0, 1), (1, 2)]
        and target.mark() == "2024-11-03 06:30:00"
    )
    assert "GreaterThan(at," in plans[1].partition("PushedFilters")[2]


def test_reapplying_import_options_does_not_drop_or_duplicate_rows(
    spark, lake, tmp_path
):
    entities_df = table(spark, "entity_nid bigint", [(1,)])
    output_dir = lake.path("imports")

    def configure_import(columns):
        property_rows = make_property_rows(
            1, {properties.SOURCE_QUERY: f"SELECT {columns} FROM t"}
        )
        populate_catalog(
            lake, cat_fields=layout(1, id="INTEGER"), cat_properties=property_rows
        )
        catalog_updates.apply_import_options(
            lake, entities_df, properties.ImportOptions("PARQUET", 1, "append", 2)
        )

    def append_and_import(*ids):
        table(spark, "id int, note string", [(n, "x") for n in ids]).write.parquet(
            f"{tmp_path}/t.parquet", "append"
        )
        configured_imports.import_as_configured(
            lake, TableFolder(str(tmp_path)), entities_df, output_dir
        )

    configure_import("id")
    append_and_import(2, 3, 4, 5)
    append_and_import(6, 7, 8)
    configure_import("id, note")
    assert configured_imports.read_imported_rows(lake, 1, output_dir).count() == 6
    append_and_import(10)
    assert collect_sorted(
        configured_imports.read_imported_rows(lake, 1, output_dir)
    ) == [*((n, None) for n in range(3, 9)), (10, "x")]
    watermarks_df = properties.pivot_properties(
        lake.catalog().properties, "entity", mark=properties.LAST_VALUE
    )
    assert collect_sorted(watermarks_df) == [(1, "10")]
