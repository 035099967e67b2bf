"""Find spanning links between the similar members of each group, without enumerating all pairs.

A task processes one block of a group and emits at most one link per member. A group too large for one task
is split, and its most central member is replicated to every block. Members connected to that centre need no
further comparison, so a large cluster of near-duplicates takes linear time. The remaining *outliers*
(flagged as ``stray``) are then compared with the whole group, block by block, so that no link is missed.
This is also linear as long as the outliers fit in one block. Groups with more are left to the caller to reduce.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.operators.joins import lookup_join
from lakeintake.runtime import LoopState, materialize_with_metric

# Takes a block's payloads and returns a function that tests which candidates are similar to a given member.
Comparer = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]
# Takes the members of skewed groups and returns links that connect at least all of their similar pairs.
SkewedGroupLinker = Callable[[DataFrame], DataFrame]

_LINKS_SCHEMA = pa.schema(
    {"group": pa.int64(), "a": pa.int64(), "b": pa.int64(), "stray": pa.bool_()}
)
_CENTRE, _MEMBER, _TARGET = range(3)
_ROWS_PER_BATCH = 10_000


def find_spanning_links(
    members: DataFrame,
    comparer: Comparer,
    link_skewed_groups: SkewedGroupLinker | None = None,
) -> DataFrame:
    """Return links (``a``, ``b``) that form the same connected components as all similar pairs within each group.

    ``members`` has the columns ``group``, ``id``, a binary ``payload``, ``centrality``, ``weight`` (the fraction
    of a block the member fills) and ``blocks`` (the group's total weight, rounded up). It is read more than once.
    Groups whose outliers fill more than one block are passed to ``link_skewed_groups``, if provided.
    """
    most_central = F.max_by(
        F.struct("id", "payload", "blocks"), F.struct("centrality", "id", "payload")
    )
    centres = (
        members.where("blocks > 1")
        .groupBy("group")
        .agg(most_central.alias("centre"))
        .select("group", "centre.*")
    )
    assignments = _assign_blocks(members, _MEMBER, _hash_salt("blocks"), F.lit(0))
    assignments = assignments.union(
        _assign_blocks(centres, _CENTRE, _explode_salts("blocks"), F.lit(0))
    )
    links, outlier_count = LoopState().advance(
        _compare_within_blocks(assignments, comparer), F.count_if("stray")
    )
    if not outlier_count:
        return links.select("a", "b")
    outliers = members.join(
        links.where("stray").selectExpr("group", "a AS id"),
        ["group", "id"],
        "left_semi",
    )
    block_counts = outliers.groupBy("group").agg(
        F.ceil(F.sum("weight")).alias("stray_blocks")
    )
    block_counts, max_outlier_blocks = materialize_with_metric(
        block_counts, F.max("stray_blocks")
    )
    links = links.select("a", "b")
    if link_skewed_groups and max_outlier_blocks > 1:
        links = links.union(
            link_skewed_groups(
                lookup_join(
                    members,
                    block_counts.where("stray_blocks > 1"),
                    ["group"],
                    "left_semi",
                )
            )
        )
        block_counts = block_counts.where("stray_blocks = 1")
    probes = _assign_blocks(
        outliers.join(block_counts, "group"),
        _MEMBER,
        _explode_salts("blocks"),
        _hash_salt("stray_blocks"),
    )
    targets = _assign_blocks(
        members.join(block_counts, "group"),
        _TARGET,
        _hash_salt("blocks"),
        _explode_salts("stray_blocks"),
    )
    return links.union(
        _compare_within_blocks(probes.union(targets), comparer).select("a", "b")
    )


def _hash_salt(count_column: str) -> Column:
    return F.pmod(F.xxhash64("id", "payload"), count_column)


def _explode_salts(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _assign_blocks(
    members: DataFrame, role: int, block: Column, outlier_block: Column
) -> DataFrame:
    assignment_columns = [
        block.alias("block"),
        outlier_block.alias("stray_block"),
        F.lit(role).alias("role"),
    ]
    return members.select("group", *assignment_columns, "id", "payload")


def _compare_within_blocks(assignments: DataFrame, comparer: Comparer) -> DataFrame:
    partition_keys = ["group", "block", "stray_block"]
    sorted_df = assignments.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "role", "id"
    )
    return sorted_df.mapInArrow(
        partial(_link_blocks, comparer), "group long, a long, b long, stray boolean"
    )


def _link_blocks(
    comparer: Comparer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*[column.to_numpy(False).tolist() for column in batch.columns])
    )
    links = (
        link
        for _, block in groupby(rows, itemgetter(0, 1, 2))
        for link in _link_block(comparer, block)
    )
    while link_batch := list(islice(links, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*link_batch)), _LINKS_SCHEMA)


def _link_block(
    comparer: Comparer, rows: Iterable[tuple]
) -> Iterator[tuple[int, int, int, bool]]:
    """Link each row to the root (first row) of its component, skipping comparisons between already connected rows."""
    groups, _, _, roles, ids, payloads = zip(*rows)
    are_similar = comparer(payloads)
    roots = np.arange(len(ids))
    first_target = roles.index(_TARGET) if roles[-1] == _TARGET else None
    for member in range(len(ids) - 1 if first_target is None else first_target):
        start = member + 1 if first_target is None else first_target
        candidates = start + np.flatnonzero(roots[start:] != roots[member])
        if len(candidates) and len(
            matches := candidates[are_similar(member, candidates)]
        ):
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[roots[matches]] = merge_mask[roots[member]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    for member, root in enumerate(roots.tolist()):
        is_outlier = roles[0] == _CENTRE and root != 0
        if is_outlier or root != member:
            yield groups[0], ids[member], ids[root], is_outlier
