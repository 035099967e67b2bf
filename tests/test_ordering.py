"""Test block-wise ordering operators against plain Python reference implementations."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lakeintake.operators import ordering
from tests.building import collect_sorted, table

_RNG = random.Random(1)
# Positions are both negative and positive and span several blocks; about a third of the values are null.
GROUPS = {
    key: [
        (position, _RNG.choice([None, 1, 7]))
        for position in sorted(_RNG.sample(range(-200_000, 400_000), size))
    ]
    for key, size in (("hot", 200), ("few", 4), ("one", 1))
}


@pytest.fixture
def rows(spark):
    flat_rows = [(key, *row) for key, group in GROUPS.items() for row in group]
    return table(
        spark, "key string, position bigint, value bigint", flat_rows
    ).repartition(3)


def test_running_totals(rows):
    expected = []
    for key, group in GROUPS.items():
        sums = list(accumulate(value or 0 for _, value in group))
        expected += [
            (key, position, running_total, sums[-1])
            for (position, _), running_total in zip(group, sums)
        ]
    result_df = ordering.with_running_totals(
        rows, ["key"], "position", so_far=F.expr("coalesce(value, 0)")
    )
    assert collect_sorted(
        result_df, "key", "position", "so_far", "so_far_total"
    ) == sorted(expected)


def test_with_previous_value_skips_nulls_and_crosses_blocks(rows):
    expected = []
    for key, group in GROUPS.items():
        previous = None
        for position, value in group:
            expected.append((key, position, previous))
            previous = position if value else previous
    result_df = ordering.with_previous_value(
        rows, ["key"], ["position"], F.expr("if(value > 0, position, NULL)"), "previous"
    )
    assert collect_sorted(result_df, "key", "position", "previous") == sorted(expected)


@pytest.mark.parametrize("column, place", [("position", 0), ("value", 1)])
def test_exact_median(rows, column, place):
    values_by_key = {
        key: [row[place] for row in group if row[place] is not None]
        for key, group in GROUPS.items()
    }
    expected = sorted(
        (key, statistics.median(values))
        for key, values in values_by_key.items()
        if values
    )
    assert (
        collect_sorted(ordering.exact_median(rows, ["key"], column, "median"))
        == expected
    )


def test_latest_preserves_nulls_in_selected_row(rows):
    assert collect_sorted(ordering.latest(rows, ["key"], ["position"])) == [
        (key, *GROUPS[key][-1]) for key in sorted(GROUPS)
    ]


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(
    rows, settings, threshold
):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    expected = [
        (key, rank, row[0])
        for key in sorted(GROUPS)
        for rank, row in enumerate(GROUPS[key][:5], start=1)
    ]
    assert (
        collect_sorted(
            ordering.top_n_per_group(rows, ["key"], ["position"], 5),
            "key",
            "rank",
            "position",
        )
        == expected
    )


def test_number_rows_preserves_order_across_partitions(spark):
    numbered_df = ordering.number_rows(
        spark.range(0, 100, numPartitions=7).where("id NOT BETWEEN 10 AND 49"), "n"
    )
    assert collect_sorted(numbered_df, "n", "id") == list(
        enumerate([*range(10), *range(50, 100)], start=1)
    )


def test_pagination_has_no_overlaps_or_gaps_at_small_and_large_offsets(
    rows, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_HEAD_ROWS", 100)
    positions = sorted(
        (position for group in GROUPS.values() for position, _ in group), reverse=True
    )
    pages = [
        ordering.page(rows, [F.desc("position")], offset, 90)
        for offset in (0, 90, 180, 270)
    ]
    actual = [
        row
        for page in pages
        for row in collect_sorted(page, "list_position", "position", "full_size")
    ]
    assert actual == [
        (row_number, position, 205)
        for row_number, position in enumerate(positions, start=1)
    ]
