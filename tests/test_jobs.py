"""Tests that each job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from lakeintake.jobs import SQL_FOLDER, get_all_jobs, load_expected_sql
from tests.comparing import (
    assert_same_rows,
    data_dir,
    run_jobs_concurrently,
    run_sql,
    get_selected_params,
)

JOBS_WITH_SQL = sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


@pytest.fixture(scope="module")
def results(spark, request):
    return run_jobs_concurrently(
        spark,
        {name: get_all_jobs()[name] for name in get_selected_params(request, "name")},
        data_dir("sf0.01"),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name):
    expected = run_sql(load_expected_sql(name), data_dir("sf0.01"))
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)
