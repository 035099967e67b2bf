"""Catalog updates. Each one replaces or appends to tables and takes effect in a single commit."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeintake.functions.datatypes import to_catalog_type
from lakeintake.operators import discovery, metadata_sync, properties, roles
from lakeintake.operators.catalog import (
    COLUMN_LIST_TYPE,
    build_entity_rows,
    build_source_rows,
    plan_source_renames,
    apply_renames,
)
from lakeintake.runtime import materialize, materialize_with_metric
from lakeintake.sources.formats import stored_format
from lakeintake.sources.lake import Lake
from lakeintake.sources.tables import Catalog, small_table


@dataclass(frozen=True)
class RegistrationConfig:
    """Base directory, access group, hierarchy and storage format for new sources and entities."""

    base_dir: str = "/lake"
    group: str = "analysts"
    hierarchy: str = "DEFAULT"
    stored_format: str = "PARQUET"

    def __post_init__(self) -> None:
        stored_format(self.stored_format)

    def for_sources(self, sources: DataFrame, source_type: str) -> DataFrame:
        """Add the source type, base directory and hierarchy columns to ``sources``."""
        attributes = {
            "source_type": source_type,
            "base_dir": self.base_dir,
            "hierarchy_name": self.hierarchy,
        }
        return sources.withColumns(
            {name: F.lit(value) for name, value in attributes.items()}
        )

    def for_entities(
        self, tables: DataFrame, entity_type: str = "EXTERNAL"
    ) -> DataFrame:
        """Add entity attributes to ``tables``, which has ``source_name`` and ``entity_name`` columns.

        If there is no ``settings`` map column, add one with the original name and a landing directory.
        """
        attributes = {
            "sname": F.col("entity_name"),
            "entity_type": F.lit(entity_type),
            "stored_format": F.lit(self.stored_format),
            "group_names": F.array(F.lit(self.group)),
        }
        if "settings" not in tables.columns:
            landing_dir = F.concat_ws(
                "/", F.lit(f"{self.base_dir}/dock"), "source_name", "entity_name"
            )
            property_names = F.lit([properties.ORIGINAL_NAME, properties.DOCK_LOCATION])
            attributes["settings"] = F.map_from_arrays(
                property_names, F.array("entity_name", landing_dir)
            )
        return tables.withColumns(attributes)


def register_schemas(
    lake: Lake,
    scans: DataFrame,
    config: RegistrationConfig = RegistrationConfig(),
    exclude: Collection[str] = (),
) -> DataFrame:
    """Register each schema without a source as a new source, using its latest scan; return the new entities' nids."""
    catalog = lake.catalog()
    latest_scans = discovery.get_latest_scans(
        scans.where("source_nid IS NULL"), "db_schema"
    )
    sources = build_source_rows(
        catalog,
        config.for_sources(
            latest_scans.selectExpr("db_schema AS sname"), "JDBC_SOURCE"
        ),
    )
    tables = discovery.extract_scanned_tables(latest_scans, exclude).selectExpr(
        "db_schema AS source_name", "entity_name", "columns"
    )
    tables_with_source = tables.join(
        sources.selectExpr("sname AS source_name", "nid AS source_nid"), "source_name"
    )
    return _commit_entities(
        lake, catalog, config.for_entities(tables_with_source), cat_sources=sources
    ).select("nid")


def register_new_tables(
    lake: Lake,
    scans: DataFrame,
    sources: DataFrame,
    config: RegistrationConfig = RegistrationConfig(),
) -> DataFrame:
    """Register and return the newly discovered tables in the databases of ``sources``."""
    catalog = lake.catalog()
    source_lookup = sources.selectExpr("nid AS source_nid", "sname AS source_name")
    tables = discovery.find_unregistered_tables(catalog, scans).join(
        source_lookup, "source_nid"
    )
    new_entities = _commit_entities(lake, catalog, config.for_entities(tables))
    return new_entities.selectExpr(
        "source_nid",
        "entity_name",
        "source_name",
        "scan_id",
        "columns.field_name AS field_names",
    )


def describe_tables(
    spark: SparkSession, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Convert Spark schemas, keyed by table name, to the DataFrame that ``register_tables`` expects."""
    tables = [
        {
            "entity_name": name,
            "columns": [
                {"field_name": c.name, "data_type": to_catalog_type(c.dataType)}
                for c in schema
            ],
        }
        for name, schema in schemas.items()
    ]
    return small_table(spark, tables, f"entity_name string, columns {COLUMN_LIST_TYPE}")


def resolve_source(
    spark: SparkSession,
    catalog: Catalog,
    source_name: str,
    source_type: str,
    config: RegistrationConfig,
) -> tuple[int, dict[str, DataFrame]]:
    """Return the nid of the source with this name and type, plus the row to commit if it does not exist yet."""
    matching_sources = catalog.sources.where(
        (F.col("sname") == source_name) & (F.col("source_type") == source_type)
    )
    if (source_nid := matching_sources.agg(F.min("nid")).first()[0]) is not None:
        return source_nid, {}
    source_df = config.for_sources(
        small_table(spark, [{"sname": source_name}], "sname string"), source_type
    )
    new_source = build_source_rows(catalog, source_df)
    return new_source.first().nid, {"cat_sources": new_source}


def register_tables(
    lake: Lake,
    source_name: str,
    source_type: str,
    tables: DataFrame,
    config: RegistrationConfig,
    entity_type: str = "EXTERNAL",
) -> DataFrame:
    """Ensure the source and its ``tables`` are registered, and return their entities with names and nids."""
    catalog = lake.catalog()
    source_nid, additions = resolve_source(
        lake.spark, catalog, source_name, source_type, config
    )
    join_keys = ["source_nid", "entity_name"]
    requested_tables = tables.withColumns(
        {
            "source_nid": F.lit(source_nid).cast("bigint"),
            "source_name": F.lit(source_name),
        }
    )
    missing_tables = requested_tables.join(
        catalog.named_entities(), join_keys, "left_anti"
    )
    if additions or not missing_tables.isEmpty():
        _commit_entities(
            lake, catalog, config.for_entities(missing_tables, entity_type), **additions
        )
    return (
        lake.catalog().named_entities().join(requested_tables, join_keys, "left_semi")
    )


def set_properties(lake: Lake, settings: DataFrame) -> Catalog:
    """Upsert ``(entity_nid, prop_name, prop_value)`` settings and return the new catalog."""
    return lake.commit(
        cat_properties=properties.upsert(lake.catalog().properties, settings)
    )


def apply_ingest_connection(
    lake: Lake, sources: DataFrame, connection: str
) -> DataFrame:
    """Switch all entities of ``sources`` to ``connection``; return all their properties with each one's change status."""
    old_catalog = lake.catalog()
    target_entities = old_catalog.entities.join(
        sources.selectExpr("nid AS source_nid"), "source_nid", "left_semi"
    )
    target_entities = target_entities.selectExpr("nid AS entity_nid")
    new_catalog = set_properties(
        lake, properties.build_ingest_settings(old_catalog, target_entities, connection)
    )
    settings = properties.filter_by_scope(new_catalog.properties, "entity").join(
        target_entities, "entity_nid", "left_semi"
    )
    return properties.diff_settings(settings, old_catalog.properties)


def apply_import_options(
    lake: Lake, entities: DataFrame, options: properties.ImportOptions
) -> DataFrame:
    """Configure each ``entity_nid`` in ``entities`` for query-based import; return the properties that were set."""
    old_catalog = lake.catalog()
    settings = materialize(
        properties.build_import_settings(
            old_catalog, entities.select("entity_nid"), options
        )
    )
    set_properties(lake, settings)
    return properties.diff_settings(settings, old_catalog.properties)


def rename_sources(lake: Lake, substring: str) -> DataFrame:
    """Remove ``substring`` from the names of external sources, and return the applied and skipped renames."""
    sources = lake.catalog().sources
    renames = plan_source_renames(sources, substring)
    lake.commit(cat_sources=apply_renames(sources, renames))
    return renames


def sync_metadata(
    lake: Lake, edits: DataFrame, level: metadata_sync.CatalogLevel
) -> DataFrame:
    """Apply a batch of edits and their cascading updates, and return the changed values."""
    catalog = lake.catalog()
    changes = materialize(metadata_sync.cascade(catalog, edits, level))
    lake.commit(
        **{
            level.table: metadata_sync.apply_changes(
                catalog.table(level.table), changes, level
            )
        }
    )
    return changes


def replay_field_edits(lake: Lake, edits: DataFrame) -> DataFrame:
    """Apply field edits as if sequentially, append every change to the audit trail, and return those changes.

    Previously applied edits are skipped. For a late-arriving edit, all later changes are rolled back and the
    edits are replayed in sequence order. The returned changes then replace that part of the audit trail.
    """
    catalog = lake.catalog()
    level = metadata_sync.FIELD
    applied_edits = catalog.table("applied_edits")
    audit = catalog.table("field_audit")
    incoming_edits = edits.where(F.col("object_level") == level.name).select(
        *applied_edits.columns
    )
    new_edits, min_new_seq = materialize_with_metric(
        incoming_edits.join(applied_edits, "edit_seq", "left_anti"), F.min("edit_seq")
    )
    if min_new_seq is None:
        return audit.limit(0)
    needs_replay = F.col("edit_seq") > min_new_seq
    fields, has_late_edits = (
        catalog.fields,
        not applied_edits.where(needs_replay).isEmpty(),
    )
    if has_late_edits:
        rollback_columns = {
            "new_value": F.col("old_value"),
            "edit_seq": F.bitwise_not("edit_seq"),
        }
        fields = materialize(
            metadata_sync.apply_changes(
                fields, audit.where(needs_replay).withColumns(rollback_columns), level
            )
        )
    base_catalog = Catalog(
        lambda name: fields if name == level.table else catalog.table(name)
    )
    changes = materialize(
        metadata_sync.replay_edits(
            base_catalog, new_edits.union(applied_edits.where(needs_replay)), level
        )
    )
    additions = {"applied_edits": new_edits}
    replacements = {"cat_fields": metadata_sync.apply_changes(fields, changes, level)}
    if has_late_edits:
        replacements["field_audit"] = audit.where(~needs_replay).unionByName(changes)
    else:
        additions["field_audit"] = changes
    lake.commit(additions, **replacements)
    return changes


def grant_permissions(
    lake: Lake, grants: DataFrame, new_roles: DataFrame | None = None
) -> DataFrame:
    """Add ``new_roles``, apply ``grants``, and return every role's old and new access mask."""
    updated_roles = materialize(
        roles.apply_grants(lake.catalog().table("cat_roles"), grants, new_roles)
    )
    lake.commit(cat_roles=updated_roles)
    return updated_roles


def _commit_entities(
    lake: Lake, catalog: Catalog, tables: DataFrame, **other_additions: DataFrame
) -> DataFrame:
    entities, fields = build_entity_rows(catalog, tables)
    settings = entities.selectExpr(
        "nid AS owner_nid",
        "'entity' AS prop_scope",
        "explode(settings) AS (prop_name, prop_value)",
    )
    lake.commit(
        {
            "cat_entities": entities,
            "cat_fields": fields,
            "cat_properties": settings,
            **other_additions,
        }
    )
    return entities
