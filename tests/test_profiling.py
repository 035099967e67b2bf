"""Test approximate statistics and sampling against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from lakeintake.jobs import SQL_FOLDER, dock, load_expected_sql
from lakeintake.operators import profiling, records
from lakeintake.plans import summaries
from lakeintake.sources.tables import read_table
from tests.building import make_landed_lines, layout, collect_sorted, table
from tests.comparing import data_dir, run_sql


def query_exact_results(select_sql):
    statement = f"WITH {load_expected_sql('cells', SQL_FOLDER / 'shared')} {select_sql}"
    return [
        tuple(row.values()) for row in run_sql(statement, data_dir("sf0.1")).to_pylist()
    ]


def test_approx_distinct_counts_are_within_tolerance(spark):
    exact = query_exact_results(
        "SELECT field_nid, count(DISTINCT delivery_key), count(field_value), count(DISTINCT field_value)"
        " FROM cells GROUP BY 1 ORDER BY 1"
    )
    estimated = collect_sorted(dock.profile_distinct_approx(spark, data_dir("sf0.1")))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= 0.03 * expected[3]
        for actual, expected in zip(estimated, exact)
    )


def test_summaries_merge_across_deliveries_and_are_replaced_on_reload(spark, tmp_path):
    fields_df = table(spark, "cat_fields", layout(1, id=None, never=None))
    output_dir = str(tmp_path / "summaries")
    for key, values in (
        ("20240101000000", "xyz"),
        ("20240102000000", "bc"),
        ("20240101000000", "aab"),
    ):
        lines_df = table(
            spark,
            "landed_lines",
            make_landed_lines("h", *[f"{value}," for value in values], key=key),
        )
        summaries.add_summaries(lines_df, fields_df, output_dir)
    assert collect_sorted(summaries.estimate_distinct_values(spark, output_dir)) == [
        (101, 2, 5, 3),
        (102, 2, 0, 0),
    ]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark):
    exact = query_exact_results(
        "SELECT field_nid, list_sort(list(field_value::DOUBLE)) FROM cells"
        " WHERE fits AND field_value IS NOT NULL AND data_type IN ('INTEGER', 'DECIMAL') GROUP BY 1 ORDER BY 1"
    )
    estimated = collect_sorted(dock.profile_quantiles_approx(spark, data_dir("sf0.1")))
    assert [row[:2] for row in estimated] == [
        (nid, len(values)) for nid, values in exact
    ]
    for (_, count, *estimates), (_, values) in zip(estimated, exact):
        for probability, estimate in zip(profiling.QUANTILES.values(), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_samples_have_expected_size_and_are_unbiased_and_deterministic(spark):
    candidates = query_exact_results(
        "SELECT entity_nid, delivery_key, file_name, line_no, line_text, count(*) OVER delivery AS n,"
        " (row_number() OVER (delivery ORDER BY file_name, line_no) - 0.5) / n"
        " FROM csv_records WINDOW delivery AS (PARTITION BY entity_nid, delivery_key)"
    )
    relative_ranks = {row[:-1]: row[-1] for row in candidates}
    sample = collect_sorted(dock.profile_sample(spark, data_dir("sf0.1")))
    assert Counter(row[:2] for row in set(sample)) == {
        row[:2]: min(row[5], 20) for row in candidates
    }
    assert (
        abs(sum(relative_ranks[row] for row in sample) / len(sample) - 0.5)
        < 1 / len(sample) ** 0.5
    )
    repartitioned_df = records.filter_record_lines(
        read_table(spark, data_dir("sf0.1"), "landed_lines")
    ).repartition(5)
    assert collect_sorted(profiling.sample(repartitioned_df, 20)) == sample


def is_near_rank(estimate, values, probability):
    tolerance = 0.01 * len(values) + 1
    target_rank = probability * len(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def assert_shifts(shifts_df, deliveries):
    """Check estimated shifts against ``deliveries``, a sorted list of (field nid, delivery key, sorted values)."""
    rows = {row[:2]: row[2:] for row in collect_sorted(shifts_df)}
    histories = defaultdict(list)
    for nid, key, values in deliveries:
        if history := histories[nid]:
            count, history_count, median, history_median, shift = rows.pop((nid, key))
            assert (count, history_count) == (len(values), len(history))
            assert is_near_rank(median, values, 0.5) and is_near_rank(
                history_median, history, 0.5
            )
            cdf_diffs = (
                bisect_right(values, x) / count
                - bisect_right(history, x) / len(history)
                for x in values + history
            )
            assert abs(shift - max(map(abs, cdf_diffs))) < 0.025
        histories[nid] = sorted(history + values)
    assert not rows


def test_distribution_shifts_are_within_tolerance(spark):
    exact = query_exact_results(
        "SELECT field_nid, delivery_key, list_sort(list(field_value::DOUBLE)) FROM cells"
        " WHERE fits AND field_value IS NOT NULL AND data_type IN ('INTEGER', 'DECIMAL') GROUP BY 1, 2 ORDER BY 1, 2"
    )
    assert_shifts(dock.profile_distribution_shift(spark, data_dir("sf0.1")), exact)


def test_large_delivery_sketches_are_compact_and_mergeable_over_key_ranges(
    spark, tmp_path
):
    rng = random.Random(1)
    output_dir = str(tmp_path / "sketches")
    fields_df = table(spark, "cat_fields", layout(1, n="INTEGER"))
    keys = [
        "20240101000000",
        "20240101120000",
        "20240102000000",
        "20240102120000",
        "20240103000000",
    ]
    values_by_key = {
        key: sorted(int(rng.gauss(900 * n, 2000)) for _ in range(30_000))
        for n, key in enumerate(keys)
    }
    lines = [
        row
        for key, values in values_by_key.items()
        for row in make_landed_lines("n", *map(str, values), "unfit", key=key)
    ]
    for batch in (lines, make_landed_lines("n", key=keys[-1])):
        summaries.add_distributions(
            table(spark, "landed_lines", batch), fields_df, output_dir
        )
    assert spark.read.parquet(output_dir).where("length(sketch) > 25000").isEmpty()
    assert_shifts(
        summaries.compute_distribution_drift(spark, output_dir),
        [(101, key, values_by_key[key]) for key in keys[:-1]],
    )
    probabilities = [0, 0.01, 0.5, 0.9, 1]
    values = sorted(values_by_key[keys[1]] + values_by_key[keys[2]])
    [row] = summaries.range_quantiles(
        spark, output_dir, probabilities, keys[1], keys[2]
    ).collect()
    assert row[:3] == (101, 2, 60_000) and all(
        is_near_rank(q, values, p) for q, p in zip(row.quantiles, probabilities)
    )
