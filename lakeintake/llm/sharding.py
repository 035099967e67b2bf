"""Sharding by hierarchical weighted rendezvous hashing using only built-in Spark functions.

Each row is routed from the root through a region and a rack to a shard. At each level, every child is scored
with an exponential variate hashed from the row's key and the child's path, divided by its weight. The lowest
score wins, so children receive rows in proportion to their weights. Scores are independent of siblings: when a
weight changes, rows move only into, out of or within the subtrees that contain the change.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import with_running_totals

# A shard's rows are numbered in 2**12 blocks, so that no task sorts a whole shard.
SLOT_BLOCK_BITS = 12
_LEVEL_SCHEMA = "array<array<struct<path: string, weight: double, number: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack's or region's weight is the sum of its shard weights; weight 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_uniform_tree(
    n_regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Build a tree of equally weighted shards, numbered from 0."""
    racks = [
        (f"region-{region}", f"rack-{rack}")
        for region in range(n_regions)
        for rack in range(racks_per_region)
    ]
    return [
        Shard(shard_id, *racks[shard_id // shards_per_rack])
        for shard_id in range(len(racks) * shards_per_rack)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return ``tree`` with one more shard. Only the rows assigned to the new shard move.

    The shard is placed in a new region, so existing subtree weights are unchanged. A shard can also be added
    to an existing rack, but then the other shards in that region and rack receive reassigned rows too.
    """
    shard_id = max(shard.number for shard in tree) + 1
    return [*tree, Shard(shard_id, f"annex-{shard_id}", "rack-0", weight)]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Keys are hashed as strings, and all nulls map to the same shard."""
    if len({shard.number for shard in tree}) < len(tree) or not all(
        0 <= shard.weight < math.inf for shard in tree
    ):
        raise ValueError(
            "Shards have different numbers and finite weights that are not negative"
        )
    if not any(shard.weight for shard in tree):
        raise ValueError("At least one shard has a positive weight")
    key_hash = F.xxhash64(key.cast("string"))

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, child["path"]), 11) + 1
        ) / 2**53
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("draw"),
            child["number"].alias("number"),
        )

    node_id = F.lit(0)
    for level in _levels([shard for shard in tree if shard.weight]):
        children = F.get(F.from_json(F.lit(json.dumps(level)), _LEVEL_SCHEMA), node_id)
        node_id = F.array_min(F.transform(children, score_child))["number"]
    return node_id


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, determined only by the key and tree, and ``slot``, a contiguous 0-based row index per shard.

    Existing columns with these names are replaced. Slots are ordered by key hash, which interleaves rows of
    different sources and ages. Rows with equal or null keys, including duplicate rows, share a shard but get
    distinct slots. These are ordered by a hash of the whole row, which spreads a hot key across many tasks.
    Other columns pass through regardless of their contents. Empty input produces empty output.
    """
    key = F.col(key_column)
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        shard_for_key(key, tree).alias("shard"),
        F.xxhash64(key).alias("place"),
    )
    collisions_df = (
        keyed_df.groupBy("place")
        .agg(F.expr("count(*) > 1 AS crowded"))
        .where("crowded")
    )
    sort_key = F.expr("if(crowded, xxhash64(string(row)), place)")
    rehashed_df = lookup_join(keyed_df, collisions_df, ["place"], "left").withColumn(
        "place", sort_key
    )
    numbered_df = with_running_totals(
        rehashed_df,
        ["shard"],
        "place",
        F.shiftright("place", 64 - SLOT_BLOCK_BITS),
        slot=F.lit(1),
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(
        *passthrough_cols, "shard", (F.col("slot") - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new ``output_dir`` as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _levels(shards: Sequence[Shard]) -> Iterator[list[list[dict]]]:
    """Yield the region, rack and shard levels, each indexed by parent node number. Leaves keep their shard number."""
    parent_ids = {(): 0}
    for depth in (1, 2, 3):
        weights: dict[tuple, float] = {}
        for shard in sorted(shards, key=lambda shard: shard.path):
            weights[shard.path[:depth]] = (
                weights.get(shard.path[:depth], 0.0) + shard.weight
            )
        node_ids = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(weights)
        }
        level = [[] for _ in parent_ids]
        for path, weight in weights.items():
            level[parent_ids[path[:-1]]].append(
                {"path": json.dumps(path), "weight": weight, "number": node_ids[path]}
            )
        yield level
        parent_ids = node_ids
