"""Schema evolution tests for typed tables whose columns, types and names change between loads."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from lakeintake.functions.widening import union_with_merged_schema, widest
from lakeintake.operators import ledger
from tests.building import table


def make_version_key(day):
    return f"202501{day:02d}000000"


@pytest.mark.parametrize(
    "types",
    [
        "int bigint bigint",
        "bigint decimal(5,2) decimal(21,2)",
        "decimal(38,0) decimal(3,1) string",
        "int float double",
        "bigint double string",
        "date timestamp_ntz timestamp_ntz",
        "array<int> array<string> array<string>",
    ],
)
def test_type_widening_is_lossless(spark, types):
    left, right, expected = map(DataType.fromDDL, types.split())
    assert widest(left, right) == widest(right, left) == expected


def test_union_matches_nested_fields_by_name(spark):
    old_df = spark.sql(
        "SELECT array(named_struct('a', 1, 'b', 'x'), NULL) AS `l.1`, map('k', 1) AS m"
    )
    new_df = spark.sql(
        "SELECT map('k', 1.5) AS M, array(named_struct('c', true, 'A', 2L)) AS `l.1`"
    )
    rows = [
        (row.M, [item and tuple(item) for item in row[1]])
        for row in union_with_merged_schema([old_df, new_df]).collect()
    ]
    assert rows == [
        ({"k": 1}, [(None, 1, "x"), None]),
        ({"k": Decimal("1.5")}, [(True, 2, None)]),
    ]
