"""Test that physical plans include the optimisations needed for large inputs."""

import re

import pytest

from lakeintake.jobs import get_all_jobs
from lakeintake.operators import profiling
from lakeintake.sources.tables import empty_table, read_table
from tests.comparing import data_dir


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def job_plan(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})
    return lambda name: get_physical_plan(
        get_all_jobs()[name](spark, data_dir("sf0.01"))
    )


def test_partition_slice_pushes_down_filters(job_plan):
    plan = job_plan("partition_slice")
    for predicate in (
        "GreaterThanOrEqual(close_ms,",
        "GreaterThanOrEqual(last_update_ts,",
        "EqualTo(close_month,202406)",
    ):
        assert predicate in plan
    assert "note" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["classify_records", "clean_fields", "field_rule_violations"]
)
def test_avoids_shuffle_join_when_catalog_exceeds_broadcast_threshold(
    job_plan, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    plan = job_plan(name)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "log_error_events",
        "log_error_context",
        "topic_offset_audit",
        "load_property_changes",
    ],
)
def test_windows_use_blocks_to_avoid_full_group_sort(job_plan, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", job_plan(name)
    )
    assert windows and all("block" in window for window in windows)


def test_sample_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        profiling.sample(read_table(spark, data_dir("sf0.01"), "landed_lines"), 20)
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_join_with_empty_table_is_eliminated(spark):
    loaded_df = empty_table(spark, "id bigint").groupBy("id").count()
    assert "Join" not in get_physical_plan(
        spark.range(5).join(loaded_df, "id", "left_anti")
    )


def test_ledger_reports_prune_unused_columns(job_plan):
    assert "order_props" not in job_plan("latest_load_status") + job_plan(
        "load_health_report"
    )
