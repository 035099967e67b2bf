"""Tests for overwriting partitions with empty data."""

import uuid

import pyarrow.dataset as ds
import pytest

from lakeintake.sources.formats import PARQUET, STORAGE_FORMATS, get_table_format
from tests.building import collect_sorted, table


def test_emptying_many_partitions_runs_few_spark_jobs(spark, tmp_path):
    table_path = str(tmp_path / "table")
    df = spark.range(42).selectExpr("id AS value", "id AS part")
    PARQUET.write_partitions(df, table_path, ["part"])
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        PARQUET.empty_partitions(df.where("part > 1").select("part"), table_path)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_sorted(PARQUET.read(spark, table_path, df.schema)) == [
        (0, 0),
        (1, 1),
    ]
    assert sorted(ds.dataset(table_path).to_table()["value"].to_pylist()) == [0, 1]
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) < 15


@pytest.mark.parametrize("name", STORAGE_FORMATS)
def test_empties_only_existing_partitions_and_allows_rewriting_them(
    spark, tmp_path, name
):
    table_path = tmp_path / "table"
    table_format = get_table_format(name, 1)
    schema = "value bigint, part string"
    df = table(spark, schema, [(1, "a/b: c%"), (2, "007"), (3, "7")])
    table_format.write_partitions(df, str(table_path), ["part"])
    table_format.empty_partitions(
        table(spark, "part string", [("a/b: c%",), ("007",), ("007",), ("new",)]),
        str(table_path),
    )
    assert collect_sorted(table_format.read(spark, str(table_path), schema)) == [
        (3, "7")
    ]
    assert len(list(table_path.glob("part=*"))) == 3
    table_format.write_partitions(df, str(table_path), ["part"])
    assert collect_sorted(
        table_format.read(spark, str(table_path), schema)
    ) == collect_sorted(df)
