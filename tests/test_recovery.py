"""Tests that load and graph traversal jobs return the expected rows despite repeated loss of shuffle output."""

from lakeintake.jobs import get_all_jobs, load_expected_sql
from tests.comparing import assert_same_rows, data_dir, run_jobs_concurrently, run_sql
from tests.losing import losing_shuffle_output

JOBS = ("lineage_report", "sync_field_metadata", "load_deliveries", "merge_change_rows")


def test_jobs_recover_from_lost_shuffle_output(spark):
    input_dir = data_dir("sf0.01")
    with losing_shuffle_output(spark):
        futures = run_jobs_concurrently(
            spark, {name: get_all_jobs()[name] for name in JOBS}, input_dir
        )
    for name, future in futures.items():
        assert_same_rows(future.result(), run_sql(load_expected_sql(name), input_dir))
