"""Helpers for comparing a job's output with a DuckDB reference query over the same tables."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Return the test data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run ``query`` in DuckDB with each Parquet table in ``folder`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def run_jobs_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable], folder: str
) -> dict[str, Future]:
    """Return a future of each job's Arrow result. Jobs run concurrently because small ones leave most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job=job: job(spark, folder).toArrow())
            for name, job in jobs.items()
        }


def get_selected_params(request: pytest.FixtureRequest, param_name: str) -> list[str]:
    """Return the values of ``param_name`` across the selected tests in the requesting module."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return [item.callspec.params[param_name] for item in tests]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, counting duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    message = f"{len(extra)} extra: {extra[:2]!r:.900}; {len(missing)} missing: {missing[:2]!r:.900}"
    assert not extra and not missing, message


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(*[map(_hashable, column.to_pylist()) for column in table.columns])
    )


def _hashable(value: object) -> object:
    if isinstance(value, dict):
        return _hashable(list(value.values()))
    return tuple(map(_hashable, value)) if isinstance(value, list) else value
