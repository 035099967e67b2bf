"""Jobs that apply and synchronize business metadata edits and maintain the glossary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeintake.operators import catalog, glossary, metadata_sync
from lakeintake.plans import catalog_updates, reports
from lakeintake.runtime import new_temp_path
from lakeintake.sources.lake import Lake, new_run_id
from lakeintake.sources.tables import Catalog, read_table


def changed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net attribute changes from a batch of edits."""
    current_catalog = Catalog.from_folder(spark, data_dir)
    return metadata_sync.propagate_all_levels(
        metadata_sync.net_changes,
        current_catalog,
        current_catalog.table("metadata_edits"),
    )


def sync_field_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a batch of field edits and cascade them between external and internal fields."""
    return _sync_metadata(spark, data_dir, metadata_sync.FIELD, out_dir)


def sync_entity_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a batch of entity edits and cascade them between linked entities."""
    return _sync_metadata(spark, data_dir, metadata_sync.ENTITY, out_dir)


def sync_source_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a batch of source edits and cascade them between linked sources."""
    return _sync_metadata(spark, data_dir, metadata_sync.SOURCE, out_dir)


def direct_metadata_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how a batch of edits changes the edited sources, entities and fields and their direct neighbors."""
    current_catalog = Catalog.from_folder(spark, data_dir)
    return metadata_sync.propagate_all_levels(
        metadata_sync.push_once,
        current_catalog,
        current_catalog.table("metadata_edits"),
    )


def replay_field_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay field edits as if applied sequentially and return an audit trail of every value change."""
    edits = read_table(spark, data_dir, "metadata_edits")
    return catalog_updates.replay_field_edits(
        Lake.open(spark, out_dir, data_dir), edits
    )


def glossary_export(
    spark: SparkSession,
    data_dir: str,
    category: str = "lake_terms",
    out_dir: str | None = None,
) -> DataFrame:
    """Export the fields' business names and descriptions as JSON term documents."""
    output_path = out_dir or new_temp_path(spark, "glossary")
    return reports.write_glossary(
        Catalog.from_folder(spark, data_dir), category, output_path
    )


def refresh_glossary(
    spark: SparkSession,
    data_dir: str,
    category: str = "lake_terms",
    out_dir: str | None = None,
) -> DataFrame:
    """Commit a batch of field edits, republish the glossary and list the terms to add and remove."""
    lake = Lake.open(spark, out_dir, data_dir)
    edits = read_table(spark, data_dir, "metadata_edits")
    return reports.refresh_glossary(
        lake, edits, category, lake.path("glossary", new_run_id())
    )


def glossary_term_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find glossary terms with conflicting definitions across fields."""
    return glossary.find_term_collisions(Catalog.from_folder(spark, data_dir))


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many fields in each source have business names, descriptions and lineage."""
    return catalog.compute_metadata_coverage(Catalog.from_folder(spark, data_dir))


def _sync_metadata(
    spark: SparkSession,
    data_dir: str,
    level: metadata_sync.CatalogLevel,
    out_dir: str | None,
) -> DataFrame:
    edits = read_table(spark, data_dir, "metadata_edits")
    return catalog_updates.sync_metadata(
        Lake.open(spark, out_dir, data_dir), edits, level
    )
