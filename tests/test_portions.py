"""Test that profiling runs in tasks of bounded size and matches the result of profiling all lines at once."""

import pytest
from pyspark.sql import functions as F

from lakeintake.jobs import dock
from lakeintake.operators import portions, profiling, records
from lakeintake.plans import dock_loads
from lakeintake.plans.switches import LoadSwitches
from tests.building import make_landed_lines, collect_sorted, table


@pytest.fixture
def lines(spark):
    """Return one 6,000-record delivery and twenty 50-record deliveries in a single partition."""
    texts = ["id,name", *(f"{i % 700},n{i % 3}" for i in range(6000))]
    small_delivery_lines = [
        line
        for day in range(1, 21)
        for line in make_landed_lines(
            *texts[:51], entity=2, key=f"202401{day:02d}000000"
        )
    ]
    return table(
        spark, "landed_lines", make_landed_lines(*texts) + small_delivery_lines
    ).coalesce(1)


@pytest.fixture
def expected(known_lake, lines):
    return collect_sorted(
        profiling.field_profiles(
            records.field_values(lines, known_lake.catalog().fields)
        )
    )


@pytest.fixture
def values_per_task(monkeypatch, expected):
    """Record the number of values each task profiles, with the target task size set to 2,000 bytes."""
    partition_sizes = []

    def field_profiles_spy(values_df, original_fn=profiling.field_profiles):
        partition_sizes.extend(
            count
            for _, count in values_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fn(values_df)

    monkeypatch.setattr(portions, "BYTES_PER_TASK", 2000)
    monkeypatch.setattr(profiling, "field_profiles", field_profiles_spy)
    return partition_sizes


def test_load_profiles_skewed_deliveries_with_bounded_task_size(
    known_lake, lines, expected, values_per_task
):
    dock_loads.load_deliveries(
        known_lake, lines, LoadSwitches(archiving=False, distribution=False)
    )
    profiles_df = dock_loads.read_side_output(known_lake, "profiles")
    assert (
        collect_sorted(
            profiles_df,
            *table(lines.sparkSession, profiling.PROFILE_SCHEMA, []).columns,
        )
        == expected
    )
    assert sum(values_per_task) == 14_000 and max(values_per_task) < 3500


def test_profile_fields_job_has_bounded_task_size(
    spark, tmp_path, known_lake, lines, expected, values_per_task
):
    lines.write.parquet(str(tmp_path / "landed_lines.parquet"))
    known_lake.catalog().fields.write.parquet(str(tmp_path / "cat_fields.parquet"))
    assert collect_sorted(dock.profile_fields(spark, str(tmp_path))) == expected
    assert sum(values_per_task) == 14_000 and max(values_per_task) < 3500
