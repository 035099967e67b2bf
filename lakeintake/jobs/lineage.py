"""Jobs for lineage tracing and impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.operators import discovery, impact, ledger, lineage
from lakeintake.plans import reports
from lakeintake.runtime import new_temp_path
from lakeintake.sources.tables import Catalog, read_table

WATCHED_GROUP = "regulatory"


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the parent and child names of every field relation that has a calculation."""
    return lineage.edges(Catalog.from_folder(spark, data_dir))


def lineage_report(
    spark: SparkSession,
    data_dir: str,
    entities: tuple[str, ...] = (),
    group: str = WATCHED_GROUP,
    out_dir: str | None = None,
) -> DataFrame:
    """Report upstream and downstream lineage for the given entities (those in ``group`` by default)."""
    catalog = Catalog.from_folder(spark, data_dir)
    seed_entities = entities or lineage.get_group_entities(catalog, group)
    return reports.write_lineage_report(
        catalog, seed_entities, out_dir or new_temp_path(spark, "lineage")
    )


def lineage_downstream(
    spark: SparkSession,
    data_dir: str,
    entities: tuple[str, ...] = (),
    group: str = WATCHED_GROUP,
) -> DataFrame:
    """Find all downstream edges and their distance from each given entity (those in ``group`` by default)."""
    catalog = Catalog.from_folder(spark, data_dir)
    return lineage.trace_downstream(
        catalog, entities or lineage.get_group_entities(catalog, group)
    )


def lineage_upstream(
    spark: SparkSession,
    data_dir: str,
    entities: tuple[str, ...] = (),
    group: str = WATCHED_GROUP,
) -> DataFrame:
    """Find all upstream edges and their distance from each given entity (those in ``group`` by default)."""
    catalog = Catalog.from_folder(spark, data_dir)
    return lineage.trace_upstream(
        catalog, entities or lineage.get_group_entities(catalog, group)
    )


def field_origin_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every derived field back to its root source fields."""
    return impact.find_field_origins(Catalog.from_folder(spark, data_dir))


def lineage_impact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's downstream dependents and upstream dependencies."""
    return impact.count_dependencies(Catalog.from_folder(spark, data_dir))


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables with circular dependencies."""
    return impact.find_table_cycles(Catalog.from_folder(spark, data_dir))


def lineage_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into topologically ordered waves so that each is refreshed after its upstream dependencies."""
    return impact.compute_refresh_waves(Catalog.from_folder(spark, data_dir))


def linked_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the fields that are direct copies of each other and compare their business names."""
    return impact.find_copy_groups(Catalog.from_folder(spark, data_dir))


def dropped_column_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields dropped from their source database and all affected downstream fields."""
    catalog = Catalog.from_folder(spark, data_dir)
    return impact.find_broken_fields(
        catalog,
        discovery.find_dropped_fields(catalog, catalog.table("discovered_schemas")),
    )


def failed_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that are stale because the latest load of an upstream entity failed."""
    latest_loads = ledger.get_latest_loads(read_table(spark, data_dir, "work_orders"))
    return impact.find_stale_tables(
        Catalog.from_folder(spark, data_dir),
        latest_loads.where(F.col("load_status") == ledger.FAILED),
    )
