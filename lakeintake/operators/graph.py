"""Traversals of a directed graph given as a DataFrame of ``(src, dst)`` edges. Duplicate edges are allowed.

Each iteration expands only the frontier (the rows found by the previous iteration) and materializes only
new or improved rows to shared storage. As a result, depth is unlimited, a traversal writes little more
than its result, and losing an executor costs at most part of one iteration.

Traversals use *path doubling* to reduce the number of iterations: in parallel with each iteration, the
longest jumps (shortcut edges) are self-joined to produce jumps of 2, 4, 8 ... edges. Multi-edge jumps never
start at or pass through a high-degree node, where the self-join would be large. Those nodes are traversed
one edge at a time and slow down only the paths through them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.operators.joins import FanOutTable, fan_out, lookup_join
from lakeintake.operators.ordering import top_n_per_group
from lakeintake.runtime import (
    fits_broadcast,
    run_in_parallel,
    materialize,
    materialize_counted,
    materialize_unless_small,
)

# A node is high-degree if more than this many jumps start or end at it.
BUSY_DEGREE = 32
# Number of ancestors and descendants tracked per node during cycle detection.
LANDMARKS = 16
# At this many intermediate results, a traversal compacts the smaller half to keep its query plans short.
MAX_FINDINGS = 16
# Broadcast row limit, regardless of compressed size, because every iteration collects its broadcast data again.
MAX_ROWS_SENT_PER_PASS = 50_000
# The longest-path search checks for cycles among the nodes updated in this many recent iterations.
RECENT_PASSES = 8


class RowLimitExceededError(Exception):
    """Raised when a traversal exceeds its row limit."""


@dataclass(frozen=True)
class _TraversalSpec:
    """Callbacks that define a traversal. Its rows have a ``node`` column plus any traversal-specific state."""

    improvements: Callable[[DataFrame, DataFrame], DataFrame]
    """Return new or improved rows, given the expanded frontier (with its jump columns) and all known rows."""
    is_settled: Callable[[DataFrame, DataFrame], bool] = lambda frontier, known: False
    """Return whether to stop early, while the frontier is still non-empty."""
    max_rows: Callable[[int], float] = lambda input_size: math.inf
    """Return the row limit, given the total number of edges and start rows."""

    def run(
        self, edges: DataFrame, start_nodes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return all rows found, including those later superseded, and the final frontier."""
        spark = edges.sparkSession
        (direct_edges, edge_count), (frontier, frontier_count) = run_in_parallel(
            spark,
            partial(materialize_counted, with_edge_lengths(edges.where("src != dst"))),
            partial(materialize_counted, start_nodes),
        )
        jumps, (longest_jumps, jump_count) = run_in_parallel(
            spark,
            partial(fan_out, direct_edges, "src"),
            partial(_double_jumps, direct_edges),
        )
        jumps, results, row_limit = (
            jumps.plus(longest_jumps),
            [(frontier, frontier_count)],
            self.max_rows(edge_count + frontier_count),
        )
        total_jumps = edge_count + jump_count
        while True:
            known = reduce(DataFrame.unionByName, [df for df, _ in results])
            if not frontier_count or self.is_settled(frontier, known):
                return known, frontier
            known_count = sum(row_count for _, row_count in results)
            if known_count > row_limit:
                raise RowLimitExceededError(
                    f"The walk has found more than {row_limit} rows"
                )
            if known_count > MAX_ROWS_SENT_PER_PASS:
                known = known.hint("merge")
            if (
                frontier_count <= MAX_ROWS_SENT_PER_PASS < total_jumps
                and fits_broadcast(frontier)
            ):
                frontier = F.broadcast(frontier)
            jump_table = (
                jumps.shuffled() if total_jumps > MAX_ROWS_SENT_PER_PASS else jumps
            )
            advance = partial(
                self._advance,
                jump_table,
                frontier,
                known,
                frontier_count <= MAX_ROWS_SENT_PER_PASS < known_count,
            )
            if jump_count:
                (frontier, frontier_count), (longest_jumps, jump_count) = (
                    run_in_parallel(
                        spark, advance, partial(_double_jumps, longest_jumps)
                    )
                )
                jumps = jumps.plus(longest_jumps)
                total_jumps = total_jumps + jump_count
            else:
                frontier, frontier_count = advance()
            results = _compact_results([*results, (frontier, frontier_count)])

    def _advance(
        self, jumps: FanOutTable, frontier: DataFrame, known: DataFrame, rebalance: bool
    ) -> tuple[DataFrame, int]:
        """Materialize and count the next frontier. ``rebalance`` avoids many small files when ``known`` is large."""
        expanded = jumps.join(
            frontier.withColumnRenamed("node", "src")
        ).withColumnRenamed("dst", "node")
        next_frontier = self.improvements(expanded, known)
        return materialize_counted(
            next_frontier.hint("rebalance") if rebalance else next_frontier
        )


def nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def with_edge_lengths(edges: DataFrame) -> DataFrame:
    """Add a default ``length`` of 1 hop to ``edges`` unless the column already exists."""
    return edges if "length" in edges.columns else edges.withColumn("length", F.lit(1))


def count_in_out_edge_pairs(edges: DataFrame) -> DataFrame:
    """Count the ``pairs`` of incoming and outgoing edges (in-degree times out-degree) for each ``node``."""
    endpoints = edges.selectExpr(
        "stack(2, dst, 1D, 0D, src, 0D, 1D) AS (node, arriving, leaving)"
    )
    return endpoints.groupBy("node").agg(
        F.expr("sum(arriving) * sum(leaving) AS pairs")
    )


def directed_node(forward: Column, node: Column | str) -> Column:
    """Build a direction-tagged node key, as used by ``build_bidirectional_graph``."""
    return F.named_struct(F.lit("forward"), forward, F.lit("name"), node)


def build_bidirectional_graph(edges: DataFrame) -> DataFrame:
    """Combine the graph with a reversed copy so one traversal covers both directions without mixing them."""
    directed_edges = with_edge_lengths(edges).selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)", "length"
    )
    return directed_edges.select(
        *[
            directed_node(F.col("forward"), endpoint).alias(endpoint)
            for endpoint in ("src", "dst")
        ],
        "length",
    )


def compute_bidirectional_hops(
    edges: DataFrame, origins: DataFrame, max_origins: int | None = None
) -> DataFrame:
    """Run ``shortest_hops`` from each ``node`` in ``origins``, both ``forward`` along the edges and in reverse."""
    start_nodes = origins.selectExpr(
        "node AS origin", "explode(array(true, false)) AS forward"
    )
    start_nodes = start_nodes.withColumn(
        "node", directed_node(F.col("forward"), "origin")
    )
    reached = shortest_hops(build_bidirectional_graph(edges), start_nodes, max_origins)
    return reached.selectExpr("origin", "node.forward", "node.name AS node", "hops")


def find_reachable_nodes(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the distinct nodes in or reachable from ``start_nodes``. Nodes are not revisited via shorter paths."""

    def find_improvements(expanded: DataFrame, known: DataFrame) -> DataFrame:
        return expanded.select("node").distinct().join(known, "node", "left_anti")

    return _TraversalSpec(find_improvements).run(
        edges.select("src", "dst"), start_nodes.select("node").distinct()
    )[0]


def shortest_hops(
    edges: DataFrame,
    start_nodes: DataFrame,
    max_origins: int | None = None,
    max_rows: Callable[[int], float] | None = None,
) -> DataFrame:
    """Return shortest distances as ``(origin, node, hops)`` from the ``(origin, node)`` rows in ``start_nodes``.

    Start rows have 0 hops. If ``max_origins`` is set, each node keeps only that many of the smallest
    origins that reach it. Edges may have a positive ``length``, in which case they count as that many
    hops. ``max_rows`` maps the total number of edges and start rows to a row limit; exceeding it raises
    ``RowLimitExceededError``.
    """

    def select_shortest(df: DataFrame) -> DataFrame:
        paths = df.groupBy("origin", "node").agg(F.min("hops").alias("hops"))
        return (
            top_n_per_group(paths, ["node"], ["origin"], max_origins).drop("rank")
            if max_origins
            else paths
        )

    def find_improvements(expanded: DataFrame, known: DataFrame) -> DataFrame:
        candidates = expanded.selectExpr("origin", "node", "hops + length AS hops")
        if max_origins:
            candidates = candidates.unionByName(known)
        return _filter_undominated(
            select_shortest(candidates),
            known,
            ["origin", "node"],
            "known.hops <= offer.hops",
        )

    initial_frontier = start_nodes.selectExpr("origin", "node", "0 AS hops").distinct()
    traversal = (
        _TraversalSpec(find_improvements, max_rows=max_rows)
        if max_rows
        else _TraversalSpec(find_improvements)
    )
    return select_shortest(
        traversal.run(
            with_edge_lengths(edges).select("src", "dst", "length"), initial_frontier
        )[0]
    )


def propagate_max_labels(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(channel, node, label)`` with the maximum label that reaches each node in each channel.

    ``start_nodes`` has ``(channel, lane, node, label)`` rows with unique labels. Each edge has a sorted
    ``closed`` array of the lanes that may not use it; the null lane is never closed. A label propagates
    from a node only if the node has no greater label that will reach at least as far, meaning one in
    the same lane or in the null lane.
    """

    def select_max_labels(df: DataFrame) -> DataFrame:
        return df.groupBy("channel", "lane", "node").agg(F.max("label").alias("label"))

    def find_improvements(expanded: DataFrame, known: DataFrame) -> DataFrame:
        candidates = select_max_labels(
            expanded.where("lane IS NULL OR NOT array_contains(closed, lane)")
        )
        candidates = _filter_undominated(
            candidates,
            known.where("lane IS NOT NULL"),
            ["channel", "lane", "node"],
            dominance_condition,
        )
        return _filter_undominated(
            candidates,
            known.where("lane IS NULL"),
            ["channel", "node"],
            dominance_condition,
        )

    dominance_condition = "known.label >= offer.label"
    known, _ = _TraversalSpec(find_improvements).run(
        edges.select("src", "dst", "closed"), select_max_labels(start_nodes)
    )
    return known.groupBy("channel", "node").agg(F.max("label").alias("label"))


def compute_longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` into each ``node``, null in or downstream of a cycle. Ignores self-loops."""

    def select_longest(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.max("hops").alias("hops"))

    def find_improvements(expanded: DataFrame, known: DataFrame) -> DataFrame:
        candidates = select_longest(
            expanded.withColumn("hops", F.expr("hops + length"))
        )
        return _filter_undominated(
            candidates, known, ["node"], "known.hops >= offer.hops"
        )

    def only_cycles_remain(frontier: DataFrame, known: DataFrame) -> bool:
        frontiers.append(frontier.select("node"))
        if _all_have_internal_predecessor(
            edges, frontiers[max(len(frontiers) // 2, len(frontiers) - RECENT_PASSES) :]
        ):
            return True
        # Finite path lengths are contiguous, and a gap below the frontier's minimum can no longer be filled.
        min_hops = frontier.agg(F.min("hops")).first()[0]
        return (
            min_hops > 0
            and select_longest(known)
            .where(F.col("hops") < min_hops)
            .select("hops")
            .distinct()
            .count()
            < min_hops
        )

    frontiers: list[DataFrame] = []
    start_nodes = nodes(edges).withColumn("hops", F.lit(0).cast("bigint"))
    known, frontier = _TraversalSpec(find_improvements, only_cycles_remain).run(
        edges.select("src", "dst"), start_nodes
    )
    unbounded_nodes = shortest_hops(
        edges, frontier.withColumn("origin", F.lit(True))
    ).selectExpr("node", "origin AS endless")
    return (
        select_longest(known)
        .join(unbounded_nodes, "node", "left")
        .selectExpr("node", "int(if(endless, NULL, hops)) AS length")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edge endpoints, ignoring self-loops. The component ID is an arbitrary member.

    Each iteration relabels every node with the lowest-hashing ID among itself and its neighbours. This
    contracts the graph by a constant factor regardless of its shape, and fully contracted components drop out.
    """
    label_mappings = []
    while True:
        undirected_edges = edges.where("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, edge_count = materialize_counted(undirected_edges.distinct())
        if not edge_count:
            break
        candidates = edges.selectExpr(
            "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, name)"
        )
        label_mapping = candidates.groupBy("node").agg(
            F.expr("min_by(name, xxhash64(name)) AS component")
        )
        label_mappings.append(materialize_unless_small(label_mapping))
        for endpoint in ("src", "dst"):
            edges = (
                edges.withColumnRenamed(endpoint, "node")
                .join(label_mappings[-1].toDF("node", endpoint), "node")
                .drop("node")
            )
    components = edges.toDF("node", "component").limit(0)
    for label_mapping in reversed(label_mappings):
        composed_mapping = label_mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = composed_mapping.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` for strongly connected components of two or more nodes.

    Each node collects its few smallest ancestors and descendants, which all members of a component share.
    The smallest node in both lists is the component ID. Where the lists are disjoint, the search repeats
    on only the edges between nodes with equal lists, which avoids enumerating pairs of members.
    """
    results = []
    while True:
        landmarks = materialize(
            compute_bidirectional_hops(edges, nodes(edges), LANDMARKS)
            .groupBy("node")
            .agg(
                F.expr(
                    "sort_array(collect_list(origin) FILTER (WHERE forward)) AS ancestors"
                ),
                F.expr(
                    "sort_array(collect_list(origin) FILTER (WHERE NOT forward)) AS descendants"
                ),
            )
            .withColumn(
                "component", F.array_min(F.array_intersect("ancestors", "descendants"))
            )
        )
        results.append(
            landmarks.where("component IS NOT NULL").select("node", "component")
        )
        unassigned = landmarks.where("component IS NULL").drop("component")
        edges, edge_count = materialize_counted(
            edges.where("src != dst")
            .join(unassigned.withColumnRenamed("node", "src"), "src")
            .join(
                unassigned.withColumnRenamed("node", "dst"),
                ["dst", "ancestors", "descendants"],
            )
            .select("src", "dst")
        )
        if not edge_count:
            break
    members = reduce(DataFrame.union, results)
    sizes = (
        members.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    )
    return lookup_join(members, sizes, ["component"]).select(
        "node", "component", "size"
    )


def _all_have_internal_predecessor(edges: DataFrame, node_dfs: list[DataFrame]) -> bool:
    """Check that each ``node`` in ``node_dfs`` has an edge from another. If so, all are in or downstream of a cycle."""
    members = reduce(DataFrame.union, node_dfs).distinct()
    outgoing_edges = edges.where("src != dst").join(
        members.toDF("src").hint("merge"), "src", "left_semi"
    )
    return not members.join(
        outgoing_edges.selectExpr("dst AS node").distinct().hint("merge"),
        "node",
        "left_anti",
    ).count()


def _filter_undominated(
    candidates: DataFrame,
    known: DataFrame,
    join_keys: list[str],
    dominance_condition: str,
) -> DataFrame:
    """Keep the ``candidates`` for which no ``known`` row with the same ``join_keys`` meets ``dominance_condition``."""
    conditions = [
        *(f"known.{key} = offer.{key}" for key in join_keys),
        dominance_condition,
    ]
    return candidates.alias("offer").join(
        known.alias("known"), F.expr(" AND ".join(conditions)), "left_anti"
    )


def _double_jumps(jumps: DataFrame) -> tuple[DataFrame, int]:
    """Combine pairs of consecutive jumps, skipping high-degree nodes, then materialize and count the result.

    A combined jump is closed to every lane that either of its parts is closed to.
    """
    endpoints = jumps.where(F.col("length") < 2**29).selectExpr(
        "explode(array(src, dst)) AS node", "struct(*) AS jump"
    )
    incoming = _collect_low_degree_jumps(endpoints).selectExpr(
        "*", "explode(filter(jumps, jump -> jump.dst = node)) AS first"
    )
    outgoing = F.expr(
        "explode(filter(jumps, jump -> jump.src = node AND jump.dst != first.src))"
    )
    closed_expr = (
        ", sort_array(array_union(first.closed, second.closed)) AS closed"
        if "closed" in jumps.columns
        else ""
    )
    combined_expr = f"struct(first.src, second.dst{closed_expr}, first.length + second.length AS length) AS jump"
    pairs = incoming.withColumn("second", outgoing).selectExpr(
        "first.src AS node", combined_expr
    )
    return materialize_counted(
        _collect_low_degree_jumps(pairs).selectExpr("inline(jumps)")
    )


def _collect_low_degree_jumps(endpoints: DataFrame) -> DataFrame:
    """Collect the distinct ``jumps`` of each low-degree ``node``.

    For a high-degree node, only enough jumps to detect it are shuffled.
    """
    # Any subset works for the degree check, so order by the field that is cheapest to compare.
    capped_groups = top_n_per_group(
        endpoints, ["node"], ["jump.length"], BUSY_DEGREE + 1
    ).groupBy("node")
    adjacency_lists = capped_groups.agg(
        F.collect_set("jump").alias("jumps"), F.count("*").alias("degree")
    )
    return adjacency_lists.where(F.col("degree") <= BUSY_DEGREE)


def _compact_results(
    results: list[tuple[DataFrame, int]],
) -> list[tuple[DataFrame, int]]:
    if len(results) < MAX_FINDINGS:
        return results
    by_size = sorted(results, key=lambda result: result[1])
    compacted = reduce(
        DataFrame.unionByName, [df for df, _ in by_size[: MAX_FINDINGS // 2]]
    )
    return [materialize_counted(compacted), *by_size[MAX_FINDINGS // 2 :]]
