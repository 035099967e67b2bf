import pytest
from pyspark.sql import functions as F

from lakeintake.operators.joins import fan_out, lookup_join
from tests.building import collect_sorted, table

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have join key 0 and some have a null key."""
    return spark.range(0, 2000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 101, 5)) AS key"
    )


@pytest.fixture
def names(spark):
    return table(
        spark,
        "key bigint, name string",
        [(0, "hot"), (0, "twice"), (3, "cold"), (None, "none"), (999, "unused")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, names, settings, how):
    expected = collect_sorted(rows.join(names, "key", how))
    assert collect_sorted(lookup_join(rows, names, ["key"], how)) == expected
    settings(NO_BROADCASTS)
    assert collect_sorted(lookup_join(rows, names, ["key"], how)) == expected


def test_hot_key_is_distributed_across_partitions_without_aqe(rows, names, settings):
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    partition_ids_df = (
        lookup_join(rows, names, ["key"], "left_semi")
        .where("key = 0")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() >= 6


def test_hot_key_is_distributed_from_single_input_partition(rows, names, settings):
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    joined_df = lookup_join(rows.coalesce(1), names, ["key"], "left_semi")
    assert (
        joined_df.where("key = 0").select(F.spark_partition_id()).distinct().count()
        >= 6
    )


def test_fan_out_distributes_hot_key_output_across_partitions(spark, rows):
    large_df = spark.range(20_000).selectExpr(
        "if(id < 19990, 0, id % 100) AS key", "id AS other"
    )
    small_df = rows.where("id < 100")
    joined_df = fan_out(large_df, "key").join(small_df)
    aggregates = [F.count("*"), F.sum("other")]
    assert (
        joined_df.agg(*aggregates).first()
        == small_df.join(large_df, "key").agg(*aggregates).first()
    )
    assert (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .where("key = 0")
        .count()
        >= 6
    )
