"""Exact reachability counts that avoid enumerating the node pairs connected through hubs.

If a thousand tables feed a hub that feeds a thousand more, a million pairs are connected. Nodes with
the same distances to the hubs form an *equivalence class* with identical paths through hubs, as do
nodes with the same distances from the hubs. These paths are stored once per pair of classes; only
paths that avoid hubs are enumerated per pair of nodes. If that still produces too many pairs, the
search falls back to a bitset sweep of each connected component; see ``sweeps``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import graph, sweeps
from lakeintake.operators.joins import lookup_join
from lakeintake.runtime import run_in_parallel, materialize, materialize_counted

# A node is a hub if it has at least this many (incoming, outgoing) edge pairs.
MIN_HUB_PAIRS = 10_000
# Fall back to a sweep when the pair count exceeds both the total limit and the limit per edge and origin. The result is the same.
MAX_LISTED_PAIRS = 500_000
MAX_PAIRS_PER_EDGE = 32


class ShortestPaths(NamedTuple):
    """Shortest paths from a set of origins. A node is reachable if the pair is in ``listed`` or covered by ``classes``."""

    listed: DataFrame
    """``(origin, node, hops, node_class, through_hub)``; ``through_hub`` flags pairs that ``classes`` also covers."""
    classes: DataFrame
    """``(origin_class, node_class, hub_hops)``."""
    origin_classes: DataFrame
    node_classes: DataFrame


class Reachability(NamedTuple):
    """Reachability from a set of origins: ``paths`` for the ``listed`` origins, ``swept`` node summaries for the rest."""

    paths: ShortestPaths
    listed: DataFrame
    swept: DataFrame | None
    sizes: DataFrame | None

    @classmethod
    def of(
        cls, edges: DataFrame, origins: DataFrame, sizes: DataFrame | None = None
    ) -> Reachability:
        """Compute reachability from the ``(origin, weight, mark)`` rows of ``origins``; ``lead`` and ``goal`` are optional.

        Each ``node`` in ``sizes`` counts as ``size`` nodes and must have an incoming edge.
        """
        defaults = {
            "lead": F.lit(0),
            "goal": F.lit(None).cast(origins.schema["origin"].dataType),
        }
        origins = origins.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in origins.columns
            }
        )
        try:
            return cls(
                find_shortest_paths(
                    edges, origins.selectExpr("origin AS node"), _compute_pair_limit
                ),
                origins,
                None,
                sizes,
            )
        except graph.RowLimitExceededError:
            sized_edges = _with_node_sizes(
                graph.with_edge_lengths(edges).withColumn("node", F.col("dst")), sizes
            ).drop("node")
            swept, edges, origins = sweeps.sweep_components(sized_edges, origins)
            return cls(
                find_shortest_paths(
                    edges.drop("size"), origins.selectExpr("origin AS node")
                ),
                origins,
                swept,
                sizes,
            )

    def descendants(self) -> DataFrame:
        """Return each origin's reachable node count (``reached``, including itself) and maximum hops (``farthest``)."""
        return self._with_swept(descendants(self.paths, self.sizes), "reached")

    def ancestors(self) -> DataFrame:
        """Return each node's total ``weight`` and minimum ``mark`` and ``hops`` over the origins that reach it."""
        return self._with_swept(ancestors(self.paths, self.listed), "hops")

    def goals(self) -> DataFrame:
        """Return each ``origin`` that reaches its goal, with the hop count as ``to_goal``."""
        goal_distances = with_hops(
            self.paths, self.listed.selectExpr("origin", "goal AS node").dropna()
        )
        return self._with_swept(
            goal_distances.selectExpr("origin", "hops AS to_goal").dropna(), "to_goal"
        )

    def _with_swept(self, results: DataFrame, metric_column: str) -> DataFrame:
        if self.swept is None:
            return results
        swept = self.swept.dropna(subset=metric_column).withColumn(
            "origin", F.col("node")
        )
        return results.union(swept.select(*results.columns))


def find_shortest_paths(
    edges: DataFrame, origins: DataFrame, max_rows: Callable[[int], float] | None = None
) -> ShortestPaths:
    """Find the ``ShortestPaths`` from each ``node`` in ``origins``. Every origin is listed as reaching itself in 0 hops.

    ``max_rows`` limits the number of enumerated pairs, as in ``graph.shortest_hops``.
    """
    start_nodes = origins.selectExpr("node AS origin", "node")
    hub_pair_counts = graph.count_in_out_edge_pairs(edges).where(
        F.col("pairs") >= MIN_HUB_PAIRS
    )
    hubs, hub_count = materialize_counted(hub_pair_counts.select("node"))
    if hub_count:
        non_hub_paths, hub_distances = run_in_parallel(
            edges.sparkSession,
            lambda: graph.shortest_hops(
                edges.join(hubs.toDF("src"), "src", "left_anti"),
                start_nodes,
                max_rows=max_rows,
            ),
            lambda: materialize(
                _collect_hub_distances(graph.compute_bidirectional_hops(edges, hubs))
            ),
        )
    else:
        non_hub_paths = graph.shortest_hops(edges, start_nodes, max_rows=max_rows)
        hub_distances = _collect_hub_distances(
            non_hub_paths.withColumn("forward", F.lit(True))
        ).limit(0)
    origin_classes = hub_distances.where("NOT forward").selectExpr(
        "node AS origin", "distances AS origin_class"
    )
    origin_classes = origin_classes.join(start_nodes, "origin", "left_semi")
    node_classes = hub_distances.where("forward").selectExpr(
        "node", "distances AS node_class"
    )
    to_hubs = (
        origin_classes.select("origin_class")
        .distinct()
        .selectExpr("*", "inline(origin_class) AS (hub, to_hub)")
    )
    from_hubs = (
        node_classes.select("node_class")
        .distinct()
        .selectExpr("*", "inline(node_class) AS (hub, from_hub)")
    )
    classes = to_hubs.join(from_hubs, "hub").groupBy("origin_class", "node_class")
    classes = classes.agg(F.expr("min(to_hub + from_hub) AS hub_hops"))
    listed = (
        non_hub_paths.join(origin_classes, "origin", "left")
        .join(node_classes, "node", "left")
        .join(classes, ["origin_class", "node_class"], "left")
        .selectExpr(
            "origin",
            "node",
            "least(hops, hub_hops) AS hops",
            "node_class",
            "isnotnull(hub_hops) AS through_hub",
        )
    )
    return ShortestPaths(listed, classes, origin_classes, node_classes)


def with_hops(paths: ShortestPaths, pairs: DataFrame) -> DataFrame:
    """Add the shortest distance, ``hops``, to each ``(origin, node)`` row of ``pairs``; null if there is no path."""
    return (
        pairs.join(
            paths.listed.select("origin", "node", "hops"), ["origin", "node"], "left"
        )
        .join(paths.origin_classes, "origin", "left")
        .join(paths.node_classes, "node", "left")
        .join(paths.classes, ["origin_class", "node_class"], "left")
        .select(*pairs.columns, F.least("hops", "hub_hops").alias("hops"))
    )


def descendants(paths: ShortestPaths, sizes: DataFrame | None = None) -> DataFrame:
    """Return each origin's reachable node count (``reached``, including itself) and maximum hops (``farthest``).

    Each ``node`` in ``sizes`` counts as ``size`` nodes; all others count as one.
    """
    listed = _with_node_sizes(paths.listed, sizes)
    class_sizes = (
        _with_node_sizes(paths.node_classes, sizes)
        .groupBy("node_class")
        .agg(F.sum("size").alias("members"))
    )
    overlap_counts = (
        listed.where("through_hub")
        .groupBy("origin", "node_class")
        .agg(F.sum("size").alias("count"))
    )
    unlisted = (
        paths.origin_classes.join(
            paths.classes.join(class_sizes, "node_class"), "origin_class"
        )
        .join(overlap_counts, ["origin", "node_class"], "left")
        .selectExpr(
            "origin", "members - coalesce(count, 0) AS reached", "hub_hops AS hops"
        )
        .where("reached > 0")
    )
    combined = unlisted.union(listed.select("origin", "size", "hops"))
    return combined.groupBy("origin").agg(
        F.sum("reached").alias("reached"), F.max("hops").alias("farthest")
    )


def ancestors(paths: ShortestPaths, origins: DataFrame) -> DataFrame:
    """Aggregate the ``(origin, weight, mark)`` rows that reach each ``node``: total weight, minimum mark and minimum hops.

    ``origins`` may include ``lead``, a hop offset added to every path from that origin.
    """
    origins = (
        origins if "lead" in origins.columns else origins.withColumn("lead", F.lit(0))
    )
    aggregates = [F.sum("weight").alias("weight"), F.min("mark").alias("mark")]
    class_stats = paths.origin_classes.join(origins, "origin").groupBy("origin_class")
    class_stats = class_stats.agg(*aggregates, F.min("lead").alias("lead"))
    ancestors_via_hubs = paths.node_classes.join(
        paths.classes.join(class_stats, "origin_class"), "node_class"
    )
    return (
        paths.listed.join(origins, "origin")
        .selectExpr(
            "node",
            "if(through_hub, 0, weight) AS weight",
            "mark",
            "hops + lead AS hops",
        )
        .union(
            ancestors_via_hubs.selectExpr("node", "weight", "mark", "hub_hops + lead")
        )
        .groupBy("node")
        .agg(*aggregates, F.min("hops").alias("hops"))
    )


def _compute_pair_limit(edges_and_origins: int) -> int:
    return max(MAX_LISTED_PAIRS, MAX_PAIRS_PER_EDGE * edges_and_origins)


def _with_node_sizes(nodes: DataFrame, sizes: DataFrame | None) -> DataFrame:
    if sizes is None:
        return nodes.withColumn("size", F.lit(1))
    return lookup_join(nodes, sizes, ["node"], "left").fillna({"size": 1})


def _collect_hub_distances(hub_paths: DataFrame) -> DataFrame:
    distances = F.expr("sort_array(collect_list(struct(origin, hops))) AS distances")
    return hub_paths.groupBy("node", "forward").agg(distances)
