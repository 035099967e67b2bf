"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.runtime import LoopState


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``component``, the smallest id reachable over undirected ``input_edges`` (``a``, ``b``).

    Each component's smallest id is omitted, as are isolated ids. Null endpoints, self-loops and duplicate edges
    are ignored. Each step only aggregates a node's minimum neighbour and joins it back, so adjacency lists are
    never collected. Edges and aggregates are materialised so Spark can split joins skewed by high-degree nodes.
    """
    edge_state, node_state = LoopState(), LoopState()
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges, _ = edge_state.advance(edges.distinct(), F.count("*"))
        endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, least)")
        nodes = endpoints.groupBy("node").agg(
            F.min("least").alias("least"), F.count("*").alias("degree")
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        nodes, needs_iteration = node_state.advance(
            nodes, F.expr("any(least < node AND degree > 1)")
        )
        if not needs_iteration:
            return edges.selectExpr("high AS id", "low AS component")
        edges = _large_star(edges, nodes)
        min_neighbours, _ = node_state.advance(
            edges.groupBy("high").agg(F.min("low").alias("least")), F.count("*")
        )
        edges = _small_star(edges, min_neighbours)


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` by joining on ``id``. Rows with a null id have no component and are kept."""
    joined = df.join(components, "id", "left")
    return joined.selectExpr(
        *df.columns,
        "coalesce(component, id) AS component_id",
        "component IS NULL AS kept",
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum (``least``) of the node and its neighbours."""
    return edges.join(nodes, F.expr("low = node")).selectExpr("high", "least AS low")


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum (``least``)."""
    return edges.join(min_neighbours, "high").selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )
