"""Dependency and impact analysis over the full lineage graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import chains, graph, lineage
from lakeintake.operators.joins import lookup_join
from lakeintake.runtime import run_in_parallel, materialize
from lakeintake.sources.tables import Catalog


def build_table_graph(catalog: Catalog) -> DataFrame:
    """Build the table dependency graph by upper-cased name, materialized because traversals read it repeatedly."""
    return materialize(
        lineage.build_table_edges(lineage.edges(catalog, distinct=False))
    )


def build_field_graph(catalog: Catalog, relations: DataFrame) -> DataFrame:
    """Build a graph of field nids from the ``relations`` that link two different existing fields."""
    edges = (
        relations.selectExpr("parent_field_nid AS src", "child_field_nid AS dst")
        .where("src != dst")
        .distinct()
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            _select_fields_for_shuffle_join(catalog, f"nid AS {endpoint}"),
            endpoint,
            "left_semi",
        )
    return edges.select("src", "dst")


def count_dependencies(catalog: Catalog) -> DataFrame:
    """Count each table's direct dependents and its transitive downstream and upstream tables."""
    edges = build_table_graph(catalog)
    counter = chains.build_reach_counter(
        edges,
        graph.nodes(edges).selectExpr("node AS origin", "1L AS weight", "0 AS mark"),
    )
    direct_counts = (
        edges.where("src != dst").groupBy(F.col("src").alias("origin")).count()
    )
    return (
        counter.descendants()
        .join(counter.ancestors().withColumnRenamed("node", "origin"), "origin")
        .join(direct_counts, "origin", "left")
        .selectExpr(
            "origin AS entity_name",
            "coalesce(count, 0) AS direct_count",
            "reached - 1 AS downstream_count",
            "weight - 1 AS upstream_count",
            "farthest AS max_hops",
        )
    )


def find_table_cycles(catalog: Catalog) -> DataFrame:
    """Find groups of tables with circular dependencies. Each group is named after the member that sorts first."""
    return graph.find_cycles(build_table_graph(catalog)).toDF(
        "entity_name", "cycle_name", "cycle_size"
    )


def compute_refresh_waves(catalog: Catalog) -> DataFrame:
    """Assign each table to a refresh wave. Tables in or downstream of a cycle are ``blocked``."""
    path_lengths = graph.compute_longest_paths(build_table_graph(catalog))
    return path_lengths.selectExpr(
        "node AS entity_name", "length AS wave", "length IS NULL AS blocked"
    )


def find_stale_tables(catalog: Catalog, failures: DataFrame) -> DataFrame:
    """Find failed tables and those downstream. ``failures`` has one ``(entity_nid, load_time)`` row per entity."""
    entities = catalog.entities.selectExpr(
        "nid AS entity_nid", "upper(sname) AS origin"
    )
    failures_by_name = failures.join(entities, "entity_nid").groupBy("origin")
    failed_tables, edges = run_in_parallel(
        failures.sparkSession,
        lambda: materialize(
            failures_by_name.agg(
                F.count("*").alias("weight"), F.min("load_time").alias("mark")
            )
        ),
        lambda: build_table_graph(catalog),
    )
    stale_tables = chains.build_reach_counter(edges, failed_tables).ancestors()
    return stale_tables.selectExpr(
        "node AS entity_name",
        "weight AS failing_count",
        "hops",
        "mark AS oldest_failure",
    )


def find_field_origins(catalog: Catalog) -> DataFrame:
    """Pair each derived field with its root fields: the upstream fields that have no parent."""
    edges = materialize(build_field_graph(catalog, catalog.relations))
    origins = edges.selectExpr("src AS node").join(
        edges.selectExpr("dst AS node").hint("merge"), "node", "left_anti"
    )
    paths = graph.shortest_hops(
        edges, origins.withColumn("origin", F.col("node"))
    ).where("hops > 0")
    fields = _select_fields_for_shuffle_join(
        catalog,
        "nid AS origin",
        "entity_nid AS origin_entity_nid",
        "sname AS origin_name",
    )
    return paths.join(fields, "origin").selectExpr(
        "node AS field_nid",
        "origin AS origin_nid",
        "hops",
        "origin_entity_nid",
        "origin_name",
    )


def find_broken_fields(catalog: Catalog, dropped_fields: DataFrame) -> DataFrame:
    """Pair each field whose ``nid`` is in ``dropped_fields`` with itself and every field derived from it."""
    start_nodes = dropped_fields.selectExpr("nid AS origin", "nid AS node")
    paths = graph.shortest_hops(
        build_field_graph(catalog, catalog.relations), start_nodes
    )
    return paths.join(
        _select_fields_for_shuffle_join(catalog, "nid AS node", "entity_nid"), "node"
    ).selectExpr(
        "origin AS dropped_field_nid",
        "node AS affected_field_nid",
        "entity_nid AS affected_entity_nid",
        "hops",
    )


def find_copy_groups(catalog: Catalog) -> DataFrame:
    """Group fields that are plain copies of each other and report whether their business names match."""
    copy_relations = catalog.relations.where(
        "coalesce(relation_info, '') IN ('', 'copy')"
    )
    members = materialize(
        graph.connected_components(build_field_graph(catalog, copy_relations))
    )
    groups = (
        members.join(
            _select_fields_for_shuffle_join(catalog, "nid AS node", "business_name"),
            "node",
        )
        .groupBy("component", "business_name")
        .agg(F.count("*").alias("fields"), F.min("node").alias("least_nid"))
        .groupBy("component")
        .agg(
            F.min("least_nid").alias("group_nid"),
            F.sum("fields").alias("group_size"),
            F.count("business_name").alias("name_count"),
            F.expr("sum(if(business_name IS NULL, fields, 0)) AS unnamed_count"),
            F.expr("count(*) = 1 AS in_sync"),
        )
    )
    return (
        lookup_join(members, groups, ["component"])
        .drop("component")
        .withColumnRenamed("node", "field_nid")
    )


def _select_fields_for_shuffle_join(catalog: Catalog, *columns: str) -> DataFrame:
    """Select ``columns`` from the catalog's fields with a sort-merge join hint.

    Spark estimates a projection's size as its share of the compressed files, so it would otherwise
    broadcast millions of rows.
    """
    return catalog.fields.selectExpr(*columns).hint("merge")
