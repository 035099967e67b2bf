"""Upstream and downstream table lineage.

An *edge* is a relation with a calculation, between two fields whose names resolve in the catalog.
Edges are reported at field level but traversed at table level: two edges connect if the upper-cased
table names at their adjoining endpoints match, regardless of field or source. This lets a traversal
continue from an external table to its internal counterpart.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.operators import graph
from lakeintake.operators.joins import fan_out
from lakeintake.runtime import materialize
from lakeintake.sources.tables import Catalog, small_table

Seeds = str | Iterable[str] | DataFrame

_ENDPOINT_COLUMNS = ("source_name", "entity_name", "field_key", "field_name")
EDGE_COLUMNS = [
    *(f"parent_{c}" for c in _ENDPOINT_COLUMNS),
    "calculation",
    *(f"child_{c}" for c in _ENDPOINT_COLUMNS),
]
_TRACE_COLUMNS = [
    "parent_field_key",
    "child_field_key",
    "calculation",
    "parent_entity_name",
    "child_entity_name",
]


def edges(catalog: Catalog, distinct: bool = True) -> DataFrame:
    """Return all edges with the source, entity and field names of both endpoints, deduplicated if ``distinct``."""
    fields = catalog.fields.selectExpr(
        "nid AS field_key", "sname AS field_name", "entity_nid"
    )
    named_fields = fields.join(catalog.named_entities(), "entity_nid")
    field_edges = catalog.relations.where("relation_info != ''").selectExpr(
        "parent_field_nid AS parent_field_key",
        "child_field_nid AS child_field_key",
        "relation_info AS calculation",
    )
    if distinct:
        field_edges = field_edges.distinct()
    for endpoint in ("parent", "child"):
        field_edges = field_edges.join(
            named_fields.selectExpr(
                *[f"{c} AS {endpoint}_{c}" for c in _ENDPOINT_COLUMNS]
            ),
            f"{endpoint}_field_key",
        )
    return field_edges.select(*EDGE_COLUMNS)


def build_table_edges(
    field_edges: DataFrame, near: str = "parent", far: str = "child"
) -> DataFrame:
    """Build the ``(src, dst)`` graph of upper-cased table names."""
    return field_edges.selectExpr(
        f"upper({near}_entity_name) AS src", f"upper({far}_entity_name) AS dst"
    ).distinct()


def get_group_entities(catalog: Catalog, group: str) -> DataFrame:
    """Return the names of the entities that ``group`` can access, for use as seeds."""
    return catalog.entities.where(F.array_contains("group_names", group)).select(
        "sname"
    )


def trace_downstream(catalog: Catalog, seeds: Seeds) -> DataFrame:
    """Return the downstream edges of each seed separately, with their distance in ``hops``."""
    return _trace(catalog, seeds, near="parent", far="child")


def trace_upstream(catalog: Catalog, seeds: Seeds) -> DataFrame:
    """Return the upstream edges of each seed separately, with their distance in ``hops``."""
    return _trace(catalog, seeds, near="child", far="parent")


def build_lineage_report(catalog: Catalog, seeds: Seeds) -> DataFrame:
    """Return the distinct edges upstream or downstream of any seed.

    ``seeds`` is an entity name, an iterable of names, or a DataFrame with the names in its first column.
    Seed matching is exact and case-sensitive. The two directions never mix, so siblings are not reported.
    All seeds share one traversal, whose state is at most two rows per table.
    """
    all_edges = materialize(edges(catalog))
    seed_names = _normalize_seeds(all_edges.sparkSession, seeds)
    directed_edges = all_edges.selectExpr(
        "*",
        """stack(2, true, parent_entity_name, child_entity_name,
                    false, child_entity_name, parent_entity_name) AS (forward, near, far)""",
    )
    endpoints = {"src": F.upper("near"), "dst": F.upper("far")}
    directed_edges = directed_edges.withColumns(
        {
            endpoint: graph.directed_node(F.col("forward"), name)
            for endpoint, name in endpoints.items()
        }
    )
    seed_edges = directed_edges.join(seed_names.toDF("near"), "near", "left_semi")
    reached = graph.find_reachable_nodes(
        directed_edges.select("src", "dst").distinct(),
        seed_edges.selectExpr("dst AS node"),
    )
    indirect_edges = directed_edges.join(reached.toDF("src"), "src", "left_semi")
    return seed_edges.unionByName(indirect_edges).select(*EDGE_COLUMNS).distinct()


def _trace(catalog: Catalog, seeds: Seeds, near: str, far: str) -> DataFrame:
    all_edges = materialize(edges(catalog).select(*_TRACE_COLUMNS))
    near_name = F.col(f"{near}_entity_name")
    seed_edges = all_edges.join(
        _normalize_seeds(all_edges.sparkSession, seeds), near_name == F.col("seed_name")
    )
    start_nodes = seed_edges.selectExpr(
        "seed_name AS origin", f"upper({far}_entity_name) AS node"
    )
    reached = graph.shortest_hops(build_table_edges(all_edges, near, far), start_nodes)
    # A cycle may lead back to the seed, whose own edges already count as the first hop.
    indirect_edges = fan_out(
        all_edges.withColumn("node", F.upper(near_name)), "node"
    ).join(materialize(reached))
    indirect_edges = indirect_edges.where(near_name != F.col("origin"))
    indirect_edges = indirect_edges.selectExpr(
        "origin AS seed_name", *_TRACE_COLUMNS, "hops + 2 AS hops"
    )
    return seed_edges.selectExpr("seed_name", *_TRACE_COLUMNS, "1 AS hops").unionByName(
        indirect_edges
    )


def _normalize_seeds(spark: SparkSession, seeds: Seeds) -> DataFrame:
    if not isinstance(seeds, DataFrame):
        names = [seeds] if isinstance(seeds, str) else seeds
        seeds = small_table(spark, [{"name": name} for name in names], "name string")
    return seeds.select(seeds[0].alias("seed_name")).distinct()
