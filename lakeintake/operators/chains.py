"""Exact reachability counts, using chain contraction to avoid enumerating every connected pair.

A *link* is an edge that is both its source's only outgoing edge and its target's only incoming edge. A *chain*
is a sequence of links. A chain of 10,000 nodes has 50 million connected pairs, but every path enters it at its
``head`` and exits at its ``tail``, so it can be contracted to a single weighted edge.
Paths are searched in the contracted graph, and results for interior nodes are derived from their
``position`` (0 at the head) and the chain's ``length``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import graph
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import PrefixScan, with_prefix_scans
from lakeintake.operators.reach import Reachability
from lakeintake.runtime import run_in_parallel, materialize, materialize_counted

# Below this many interior chain nodes, contraction costs more than it saves. Does not affect the result.
MIN_INNER_NODES = 1_000


def build_reach_counter(
    edges: DataFrame, origins: DataFrame
) -> Reachability | ContractedGraph:
    """Compute reachability from ``origins``, which must have one ``(origin, weight, mark)`` row per origin."""
    links = _find_chain_links(edges)
    if (
        links.join(links.selectExpr("dst AS src"), "src", "left_semi").count()
        < MIN_INNER_NODES
    ):
        return Reachability.of(edges, origins)
    return ContractedGraph.of(edges, origins)


def members(edges: DataFrame) -> DataFrame:
    """Return ``(node, head, position, tail, length)`` per non-head chain node. Cycles are cut at an arbitrary node."""

    def traverse_from(heads: DataFrame) -> DataFrame:
        return graph.shortest_hops(
            links, heads.selectExpr("src AS origin", "src AS node")
        )

    links = materialize(_find_chain_links(edges))
    visited = materialize(
        traverse_from(links.join(links.selectExpr("dst AS src"), "src", "left_anti"))
    )
    cycle_links, cycle_link_count = materialize_counted(
        links.join(visited.selectExpr("node AS src"), "src", "left_anti")
    )
    if cycle_link_count:
        cycle_heads = graph.connected_components(cycle_links).selectExpr(
            "component AS src"
        )
        visited = visited.union(materialize(traverse_from(cycle_heads)))
    positions = visited.where("hops > 0").selectExpr(
        "node", "origin AS head", "hops AS position"
    )
    tails = positions.groupBy("head").agg(
        F.max_by("node", "position").alias("tail"), F.max("position").alias("length")
    )
    return materialize(
        lookup_join(positions, tails, ["head"]).select(
            "node", "head", "position", "tail", "length"
        )
    )


@dataclass(frozen=True)
class ContractedGraph:
    """Equivalent of ``Reachability`` computed on a graph where each chain's ``members`` are merged into its tail."""

    reach: Reachability
    """A chain's origins are aggregated at its tail, whose ``lead`` is the distance from the nearest of them."""
    origins: DataFrame
    members: DataFrame
    ways_back: DataFrame
    """``(head, way_back)``: the hop count from tail to head, for chains that contain an origin and lie on a cycle."""

    @classmethod
    def of(cls, edges: DataFrame, origins: DataFrame) -> ContractedGraph:
        chain_members = members(edges)
        tails = chain_members.where("node = tail")
        other_edges = edges.join(
            chain_members.selectExpr("node AS dst"), "dst", "left_anti"
        )
        contracted = other_edges.selectExpr("src", "dst", "1 AS length").union(
            tails.select("head", "tail", "length")
        )
        merged_origins = (
            origins.join(
                chain_members.withColumnRenamed("node", "origin"), "origin", "left"
            )
            .groupBy(F.coalesce("tail", "origin").alias("origin"))
            .agg(
                F.sum("weight").alias("weight"),
                F.min("mark").alias("mark"),
                F.expr("coalesce(min(length - position), 0) AS lead"),
                F.min("head").alias("goal"),
            )
        )
        contracted, merged_origins = run_in_parallel(
            edges.sparkSession,
            *[partial(materialize, df) for df in (contracted, merged_origins)],
        )
        reach = Reachability.of(
            contracted, merged_origins, tails.selectExpr("node", "length AS size")
        )
        return_paths = reach.goals().join(
            tails.selectExpr("tail AS origin", "head"), "origin"
        )
        return cls(
            reach,
            origins,
            chain_members,
            materialize(return_paths.selectExpr("head", "to_goal AS way_back")),
        )

    def descendants(self) -> DataFrame:
        """Return each origin's reachable node count and maximum distance.

        A chain member reaches everything its tail does. It reaches earlier members only if the chain is on a cycle.
        """
        descendant_stats = materialize(self.reach.descendants())
        chain_origins = self.members.join(
            self.origins.selectExpr("origin AS node"), "node", "left_semi"
        )
        with_tail_stats = lookup_join(
            chain_origins,
            descendant_stats.withColumnRenamed("origin", "tail"),
            ["tail"],
        )
        member_stats = lookup_join(
            with_tail_stats, self.ways_back, ["head"], "left"
        ).selectExpr(
            "node AS origin",
            "reached - if(way_back IS NULL, position - 1, 0) AS reached",
            "length - position + greatest(farthest, way_back + position - 1) AS farthest",
        )
        return member_stats.unionByName(
            descendant_stats.join(
                self.reach.sizes.selectExpr("node AS origin"), "origin", "left_anti"
            )
        )

    def ancestors(self) -> DataFrame:
        """Return the total weight, minimum mark and minimum distance of the origins that reach each node.

        A chain member is reached by everything that reaches its head, and by the members up to and including itself.
        On a cycle, those members are already counted at the head.
        """
        ancestor_stats = materialize(self.reach.ancestors())
        with_origins = self.members.join(
            self.origins, F.col("node") == F.col("origin"), "left"
        )
        cumulative = with_prefix_scans(
            materialize(
                with_origins.withColumn(
                    "origin_at", F.expr("if(origin IS NULL, NULL, position)")
                )
            ),
            ["head"],
            "position",
            weight_before=PrefixScan(F.col("weight")),
            mark_before=PrefixScan(F.col("mark"), F.min, F.least),
            origin_before=PrefixScan.greatest(F.col("origin_at")),
        )
        head_stats = ancestor_stats.selectExpr(
            "node AS head", "struct(weight, mark, hops) AS entering"
        )
        head_stats = materialize(head_stats.join(self.ways_back, "head", "left"))
        member_stats = lookup_join(cumulative, head_stats, ["head"], "left").selectExpr(
            "node",
            """coalesce(entering.weight, 0)
                + if(way_back IS NULL, coalesce(weight_before, 0) + coalesce(weight, 0), 0) AS weight""",
            "least(entering.mark, mark_before, mark) AS mark",
            "least(entering.hops + position, position - greatest(origin_before, origin_at)) AS hops",
        )
        return member_stats.where("hops IS NOT NULL").unionByName(
            ancestor_stats.join(self.members, "node", "left_anti")
        )


def _find_chain_links(edges: DataFrame) -> DataFrame:
    """Find chain links, ignoring self-loops and duplicate edges.

    Both sides are aggregated before the shuffle, so high-degree nodes do not cause skew.
    """

    def find_degree_one_edges(node_col: str, neighbour_col: str) -> DataFrame:
        bounds = non_loop_edges.groupBy(node_col).agg(
            F.min(neighbour_col).alias(neighbour_col),
            F.max(neighbour_col).alias("greatest"),
        )
        return bounds.where(F.col(neighbour_col) == F.col("greatest")).select(
            "src", "dst"
        )

    non_loop_edges = edges.where("src != dst")
    return find_degree_one_edges("src", "dst").join(
        find_degree_one_edges("dst", "src"), ["src", "dst"], "left_semi"
    )
