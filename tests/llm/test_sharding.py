import json
import math
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from lakeintake.llm.sharding import (
    Shard,
    assign_shards,
    add_shard,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_edge_case_corpus,
    to_multiset,
    generate_text,
    with_clashing_columns,
)

TREE = build_uniform_tree(3, 2, 2)


def count_shard_moves(spark, old_tree, new_tree):
    assignments = (
        spark.range(60_000)
        .select(
            shard_for_key(F.col("id"), old_tree), shard_for_key(F.col("id"), new_tree)
        )
        .toDF("a", "b")
    )
    return {
        (a, b): count for a, b, count in assignments.groupBy("a", "b").count().collect()
    }


def test_assignment_is_proportional_to_weight_and_independent_of_shard_order(spark):
    tree = [replace(shard, weight=shard.number % 4) for shard in TREE]
    expected = {
        (shard.number, shard.number): 60_000 * shard.weight / 18
        for shard in tree
        if shard.weight
    }
    assert count_shard_moves(spark, tree, tree[::-1]) == pytest.approx(
        expected, rel=0.06
    )


@pytest.mark.parametrize("tree", [build_uniform_tree(1, 1, 1), TREE, add_shard(TREE)])
def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, tree):
    moved = {
        pair: count
        for pair, count in count_shard_moves(spark, tree, add_shard(tree)).items()
        if pair[0] != pair[1]
    }
    assert {after for _, after in moved} == {len(tree)}
    assert sum(moved.values()) == pytest.approx(60_000 / (len(tree) + 1), rel=0.06)


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees(spark):
    for before, after in count_shard_moves(
        spark, TREE, [replace(TREE[0], weight=3), *TREE[1:]]
    ):
        if before != after:
            divergence_depth = next(
                depth
                for depth in (1, 2, 3)
                if TREE[before].path[:depth] != TREE[after].path[:depth]
            )
            assert (
                TREE[after].path[:divergence_depth] == TREE[0].path[:divergence_depth]
            )


def test_edge_case_rows_get_contiguous_slots_and_round_trip(spark, tmp_path):
    rows = [*make_edge_case_corpus(), (1, generate_text(1, 200_000))]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "shard", "SLOT", "place", "_block"
    )
    write_shards(assign_shards(docs, TREE), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(
        stored.select("doc_id", "text", "place").collect()
    ) == to_multiset((*row, "extra") for row in rows)
    for _, slots in (
        stored.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    ):
        assert slots == list(range(len(slots)))
    assert stored.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in rows}
    )


@pytest.mark.parametrize("hot_key", ["'web'", "NULL"])
def test_hot_key_slot_assignment_avoids_skew_and_ignores_input_order(
    spark, settings, hot_key
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(3000).selectExpr(
        "id", f"if(id < 2000, {hot_key}, string(id)) AS source"
    )
    assignments = (
        assign_shards(docs, TREE, "source")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(to_multiset([row.task] for row in assignments).values()) < 600
    reversed_assignments = assign_shards(
        docs.sortWithinPartitions(F.desc("id")), TREE, "source"
    )
    assert to_multiset(reversed_assignments.collect()) == to_multiset(
        row[:-1] for row in assignments
    )


def test_large_tree_assigns_rows_to_every_shard(spark):
    shards = spark.range(100_000).select(
        shard_for_key(F.col("id"), build_uniform_tree(8, 16, 32))
    )
    assert shards.distinct().count() == 4096


def test_handles_empty_input(spark):
    assert assign_shards(spark.createDataFrame([], DOCS_SCHEMA), TREE).isEmpty()


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "r", "a", 0)], [Shard(0, "r", "a", -1)], [TREE[0], TREE[0]]]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)


def find_leaf_shard(key, shards):
    key_hash = xxhash.xxh64_intdigest(str(key).encode(), seed=42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), seed=42)

    def rendezvous_score(path):
        uniform = (
            (xxhash.xxh64_intdigest(json.dumps(path).encode(), seed=seed) >> 11) + 1
        ) / 2**53
        return -math.log(uniform) / sum(
            shard.weight for shard in shards if shard.path[: len(path)] == path
        )

    for depth in (1, 2, 3):
        best_path = min(
            {shard.path[:depth] for shard in shards if shard.weight},
            key=rendezvous_score,
        )
        shards = [shard for shard in shards if shard.path[:depth] == best_path]
    return shards[0].number


def test_assignment_matches_reference_tree_traversal(spark):
    tree = [replace(shard, weight=shard.number % 4 / 2) for shard in TREE]
    assignments = (
        spark.range(500).select("id", shard_for_key(F.col("id"), tree)).collect()
    )
    assert dict(assignments) == {key: find_leaf_shard(key, tree) for key in range(500)}
