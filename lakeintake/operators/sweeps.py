"""Exact reachability counts for highly connected graphs, where neither hubs nor chains account for the pairs.

In a graph with many cycles, or a deep graph that branches at every node, nearly all pairs are connected. A *sweep*
partitions each connected component's origins across tasks, and each task propagates them along the component's edges
as bitsets. A task emits only one summary per node. Components too large for a task are returned to the caller.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import bit_search, graph
from lakeintake.operators.joins import lookup_join
from lakeintake.runtime import run_in_parallel, materialize

# Edge count range for a sweep: smaller components have few pairs anyway, and larger ones do not fit in a task.
MIN_EDGES = 64
MAX_EDGES = 1_000_000
ORIGINS_PER_TASK = 2048


class SweepResult(NamedTuple):
    """Reachability summaries for the swept components, plus the unprocessed edges and origins."""

    nodes: DataFrame
    """Per ``node``: the total ``weight`` and minimum ``mark`` and ``hops`` over the origins that reach it. Origins also
    have a reachable node count (``reached``), a maximum distance (``farthest``) and a goal distance (``to_goal``)."""
    other_edges: DataFrame
    other_origins: DataFrame


def sweep_components(edges: DataFrame, origins: DataFrame) -> SweepResult:
    """Compute reachability per component of the ``(src, dst, length, size)`` edges; ``dst`` counts as ``size`` nodes.

    ``origins`` has one ``(origin, weight, mark, lead, goal)`` row per origin. ``lead`` is an offset added to the
    ``hops`` of each node the origin reaches, and ``goal`` is a nullable target node to measure the distance to.
    """
    spark = edges.sparkSession
    node_components = materialize(graph.connected_components(edges))
    edges, origins = run_in_parallel(
        spark,
        partial(
            materialize,
            lookup_join(
                edges, node_components.toDF("src", "component"), ["src"], "left"
            ),
        ),
        partial(
            materialize,
            origins.join(node_components.toDF("origin", "component"), "origin", "left"),
        ),
    )
    eligible_components = edges.dropna(subset="component").groupBy("component").count()
    eligible_components = eligible_components.where(
        F.col("count").between(MIN_EDGES, MAX_EDGES)
    )
    task_counts = origins.groupBy("component").agg(
        F.ceil(F.count("*") / ORIGINS_PER_TASK).alias("tasks")
    )
    task_counts = materialize(
        task_counts.join(eligible_components, "component", "left_semi")
    )

    def partition_by_task(df: DataFrame, task_expr: str) -> DataFrame:
        # Both sides of the cogroup share lineage, so re-alias their columns to avoid ambiguous references.
        aliased_columns = [F.col(name).alias(name) for name in df.columns]
        with_task = lookup_join(df, task_counts, ["component"]).select(
            *aliased_columns, F.expr(task_expr).alias("task")
        )
        # Set the partition count explicitly: Spark sizes tasks by input, which is tiny relative to the compute cost.
        return with_task.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "component", "task"
        )

    replicated_edges = partition_by_task(
        edges, "explode(sequence(0L, tasks - 1))"
    ).groupBy("component", "task")
    partitioned_origins = partition_by_task(
        origins, "pmod(xxhash64(origin), tasks)"
    ).groupBy("component", "task")
    column_types = dict(origins.dtypes)
    schema = f"""node {column_types["origin"]}, reached bigint, farthest bigint, to_goal bigint,
        weight bigint, mark {column_types["mark"]}, hops bigint"""
    summaries = replicated_edges.cogroup(partitioned_origins).applyInArrow(
        bit_search.summarize, schema
    )
    nodes = summaries.groupBy("node").agg(
        F.max("reached").alias("reached"),
        F.max("farthest").cast("int").alias("farthest"),
        F.max("to_goal").cast("int").alias("to_goal"),
        F.sum("weight").alias("weight"),
        F.min("mark").alias("mark"),
        F.min("hops").cast("int").alias("hops"),
    )
    unprocessed = [
        lookup_join(df, task_counts, ["component"], "left_anti").drop("component")
        for df in (edges, origins)
    ]
    return SweepResult(materialize(nodes), *unprocessed)
