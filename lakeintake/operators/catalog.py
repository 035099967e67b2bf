"""Catalog lookups, metadata metrics, and builders for new and renamed catalog rows."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.text import extract_first_group, has_text, remove_substring
from lakeintake.operators import properties
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import latest, number_rows
from lakeintake.runtime import run_in_parallel
from lakeintake.schemas import SCHEMAS
from lakeintake.sources.tables import Catalog, conform_to_schema

# Data type of the ``columns`` array that describes an unregistered table.
COLUMN_LIST_TYPE = "array<struct<field_name: string, data_type: string>>"
# Nids at or above this value are placeholders: sequential nids never reach it, and incrementing one could overflow.
_PLACEHOLDER_NIDS = 2**62


def is_external_source() -> Column:
    """Return a predicate for sources outside the lake. Sources with a null type do not match."""
    return F.col("source_type") != "INTERNAL"


def filter_by_names(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Filter sources or entities by name, returning all rows if ``names`` is empty."""
    return df.where(F.col("sname").isin(list(names))) if names else df


def resolve_names(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Resolve ``(source_name, entity_name)`` pairs to external entities. IDs are null unless the match is unique."""
    join_keys = ["source_name", "entity_name"]
    queries = properties.pivot_properties(
        catalog.properties, "entity", source_query=properties.SOURCE_QUERY
    )
    result_cols = ["entity_nid", "source_nid", "source_query"]
    matches = (
        catalog.named_entities()
        .where("entity_type = 'EXTERNAL'")
        .join(queries, "entity_nid", "left")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("match_count"),
            *[F.expr(f"if(count(*) = 1, max({c}), NULL) AS {c}") for c in result_cols],
        )
    )
    requested_names = requests.select(*join_keys).dropna().distinct()
    return requested_names.join(matches, join_keys, "left").fillna({"match_count": 0})


def origins(catalog: Catalog) -> DataFrame:
    """Parse each external entity's origin from its source query, connection string and landing path."""
    entity_props = properties.pivot_properties(
        catalog.properties,
        "entity",
        table_name=properties.ORIGINAL_NAME,
        query=properties.SOURCE_QUERY,
        dock=properties.DOCK_LOCATION,
    )
    source_props = properties.pivot_properties(
        catalog.properties, "source", address="connection.string"
    )
    schema_name = properties.extract_query_schema(F.col("query"))
    connection_string = F.col("address")
    path_parts = F.split("dock", "/")
    external_entities = catalog.entities.where("entity_type = 'EXTERNAL'").selectExpr(
        "nid AS entity_nid", "source_nid"
    )
    return (
        lookup_join(external_entities, source_props, ["source_nid"], "left")
        .join(entity_props, "entity_nid", "left")
        .select(
            "entity_nid",
            "table_name",
            schema_name.alias("schema_name"),
            F.concat(schema_name, F.lit("."), "table_name").alias("qualified_name"),
            extract_first_group(connection_string, "//([^:/;]*)").alias("host_name"),
            extract_first_group(connection_string, "=([^;]*)").alias("database_name"),
            F.get(path_parts, 3).alias("dock_source"),
            F.get(path_parts, 4).alias("dock_entity"),
        )
    )


def compute_metadata_coverage(catalog: Catalog) -> DataFrame:
    """Count the fields per source that have a business name, a description, both, and at least one relation."""
    linked_nids = catalog.relations.selectExpr(
        "explode(array(parent_field_nid, child_field_nid)) AS nid", "true AS linked"
    )
    has_name = has_text(F.col("business_name"))
    has_description = has_text(F.col("business_desc"))
    counts = {
        "field_count": F.count("*"),
        "named_count": F.count_if(has_name),
        "described_count": F.count_if(has_description),
        "documented_count": F.count_if(has_name & has_description),
        "linked_count": F.count("linked"),
    }
    per_entity = (
        catalog.fields.join(linked_nids.distinct(), "nid", "left")
        .groupBy(F.col("entity_nid").alias("nid"))
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    per_source = (
        catalog.entities.join(per_entity, "nid", "left")
        .groupBy("source_nid")
        .agg(
            F.count("*").alias("entity_count"),
            *[F.sum(name).alias(name) for name in counts],
        )
    )
    return (
        catalog.sources.selectExpr("nid AS source_nid", "sname AS source_name")
        .join(per_source, "source_nid", "left")
        .fillna(0)
        .withColumn("documented_share", F.try_divide("documented_count", "field_count"))
    )


def find_dangling_nids(catalog: Catalog) -> DataFrame:
    """Return referenced nids that do not exist, with the number of catalog rows referencing each.

    Lineage, synchronisation and the glossary all silently skip these orphaned rows.
    """
    foreign_keys = [
        ("cat_entities", catalog.entities, "source_nid", "cat_sources"),
        ("cat_fields", catalog.fields, "entity_nid", "cat_entities"),
        ("field_relations", catalog.relations, "parent_field_nid", "cat_fields"),
        ("field_relations", catalog.relations, "child_field_nid", "cat_fields"),
        (
            "cat_properties",
            catalog.properties.where("prop_scope = 'source'"),
            "owner_nid",
            "cat_sources",
        ),
        (
            "cat_properties",
            catalog.properties.where("prop_scope = 'entity'"),
            "owner_nid",
            "cat_entities",
        ),
    ]
    violations = [
        df.groupBy(F.col(column).alias("nid"))
        .count()
        .join(catalog.table(target), "nid", "left_anti")
        .select(F.lit(table), F.lit(column), F.lit(target), "nid", "count")
        for table, df, column, target in foreign_keys
    ]
    return reduce(DataFrame.union, violations).toDF(
        "table_name", "column_name", "missing_from", "missing_nid", "row_count"
    )


def plan_source_renames(sources: DataFrame, substring: str) -> DataFrame:
    """Plan the renames that remove ``substring`` from external source names.

    A rename is rejected if the result is empty or collides with an external source's current or proposed name.
    """
    if not substring:
        raise ValueError("The substring to remove cannot be empty")
    external_sources = sources.where(is_external_source())
    name = F.col("sname")
    proposals = external_sources.where(name.contains(substring)).select(
        "nid",
        name.alias("old_name"),
        remove_substring(name, substring).alias("proposed_name"),
    )
    name_counts = (
        proposals.select("proposed_name")
        .union(external_sources.select(name))
        .groupBy("proposed_name")
        .count()
    )
    return (
        lookup_join(proposals, name_counts, ["proposed_name"])
        .selectExpr(*proposals.columns, "proposed_name != '' AND count = 1 AS renamed")
        .withColumn("final_name", F.expr("if(renamed, proposed_name, old_name)"))
    )


def apply_renames(df: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply the ``(nid, final_name)`` rows of ``renames`` to sources or entities. Unmatched rows are unchanged."""
    joined = df.join(renames.select("nid", "final_name"), "nid", "left")
    return joined.withColumn("sname", F.coalesce("final_name", "sname")).select(
        *df.columns
    )


def assign_new_nids(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign consecutive ``nid`` values, starting after the highest non-placeholder nid in ``existing``."""
    max_nid_df = existing.where(F.col("nid") < _PLACEHOLDER_NIDS).agg(F.max("nid"))
    numbered, max_nid = run_in_parallel(
        df.sparkSession, lambda: number_rows(df, "nid"), lambda: max_nid_df.first()[0]
    )
    return numbered.withColumn("nid", F.col("nid") + (max_nid or 0))


def build_entity_rows(
    catalog: Catalog, tables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the entity and field rows that register ``tables``.

    ``tables`` holds entity attributes and a ``columns`` array; any other columns are passed through.
    New nids also skip dangling references, so that orphaned rows are not attached to a new entity.
    """
    entity_nids = (
        catalog.entities.select("nid")
        .union(catalog.fields.select("entity_nid"))
        .union(
            properties.filter_by_scope(catalog.properties, "entity").select(
                "entity_nid"
            )
        )
    )
    entities = assign_new_nids(tables, entity_nids)
    return entities, build_field_rows(catalog, entities)


def build_field_rows(catalog: Catalog, entities: DataFrame) -> DataFrame:
    """Explode the ``columns`` of ``entities`` into field rows with unused nids."""
    fields = entities.selectExpr("nid AS entity_nid", "posexplode(columns)").selectExpr(
        "entity_nid",
        "col.field_name AS sname",
        "col.data_type",
        "pos + 1 AS field_position",
    )
    return assign_new_field_nids(catalog, fields)


def assign_new_field_nids(catalog: Catalog, fields: DataFrame) -> DataFrame:
    """Assign nids to ``fields`` that no existing field uses and no relation references."""
    referenced_nids = catalog.relations.select(
        F.greatest("parent_field_nid", "child_field_nid")
    )
    return assign_new_nids(fields, catalog.fields.select("nid").union(referenced_nids))


def inherit_field_metadata(
    catalog: Catalog, entities: DataFrame, fields: DataFrame
) -> DataFrame:
    """Add descriptions and ``earlier_type`` to new ``fields`` from the same-named fields of entity ``current_nid``."""
    attributes = [
        "data_type AS earlier_type",
        "business_name",
        "business_desc",
        "technical_desc",
    ]
    join_keys = ["current_nid", "sname"]
    existing = catalog.fields.selectExpr(
        "entity_nid AS current_nid", "sname", "nid", *attributes
    )
    existing = latest(
        lookup_join(existing, entities, ["current_nid"], "left_semi"),
        join_keys,
        ["nid"],
    ).drop("nid")
    new_fields = fields.join(
        entities.selectExpr("nid AS entity_nid", "current_nid"), "entity_nid"
    )
    return new_fields.join(existing, join_keys, "left")


def inherit_entity_properties(catalog: Catalog, entities: DataFrame) -> DataFrame:
    """Copy the properties of entity ``current_nid`` to new ``entities``, excluding header validation settings."""
    entity_props = properties.filter_by_scope(
        catalog.properties, "entity"
    ).withColumnRenamed("entity_nid", "current_nid")
    inherited = entity_props.where(
        ~F.col("prop_name").startswith("header.validation.")
    ).join(entities, "current_nid")
    return inherited.selectExpr(
        "nid AS owner_nid", "'entity' AS prop_scope", "prop_name", "prop_value"
    )


def build_source_rows(catalog: Catalog, sources: DataFrame) -> DataFrame:
    """Assign nids to ``sources`` that no existing source uses and no entity or property references."""
    referenced_nids = catalog.entities.select("source_nid").union(
        properties.filter_by_scope(catalog.properties, "source").select("source_nid")
    )
    return assign_new_nids(
        sources, catalog.sources.select("nid").union(referenced_nids)
    )


def append_catalog_rows(
    catalog: Catalog, **additions: DataFrame
) -> dict[str, DataFrame]:
    """Return the full catalog tables, keyed by name, with ``additions`` appended. Missing columns are set to null."""
    return {
        name: catalog.table(name).unionByName(conform_to_schema(df, SCHEMAS[name]))
        for name, df in additions.items()
    }
