"""Compare database schema scans with the catalog."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.operators.catalog import COLUMN_LIST_TYPE
from lakeintake.operators.joins import lookup_join
from lakeintake.runtime import materialize
from lakeintake.sources.tables import Catalog

_TABLE_KEYS = ["source_nid", "entity_name"]


def get_latest_scans(scans: DataFrame, key_col: str) -> DataFrame:
    """Return the scan with the highest ``scan_id`` for each non-null value of ``key_col``."""
    latest_ids = (
        scans.where(F.isnotnull(key_col))
        .groupBy(key_col)
        .agg(F.max("scan_id").alias("scan_id"))
    )
    return scans.join(latest_ids, "scan_id", "left_semi")


def extract_scanned_tables(
    scans: DataFrame, exclude: Collection[str] = ()
) -> DataFrame:
    """Return one row per scan and table, with its ``columns`` in order.

    Unnamed entries and tables whose name exactly matches one in ``exclude`` are skipped.
    Tables and columns are deduplicated by name, keeping the first occurrence.
    """
    scan_cols = ["scan_id", "db_schema", "source_nid"]
    return (
        scans.select(*scan_cols, F.posexplode("discovered_entities"))
        .select(*scan_cols, "pos", "col.entity_name", "col.discovered_fields")
        .where(F.isnotnull("entity_name") & ~F.col("entity_name").isin(list(exclude)))
        .groupBy(*scan_cols, "entity_name")
        .agg(
            F.min_by(_extract_named_columns(F.col("discovered_fields")), "pos").alias(
                "columns"
            )
        )
        .withColumn("columns", _deduplicate_by_name(F.col("columns")))
    )


def find_unregistered_tables(catalog: Catalog, scans: DataFrame) -> DataFrame:
    """Return the tables in each source's latest scan that have no matching catalog entity."""
    registered = catalog.entities.selectExpr("source_nid", "sname AS entity_name")
    return extract_scanned_tables(get_latest_scans(scans, "source_nid")).join(
        registered, _TABLE_KEYS, "left_anti"
    )


def diff_scanned_schemas(catalog: Catalog, scans: DataFrame) -> DataFrame:
    """Return dropped tables, added and dropped columns, and type changes for the entities of scanned sources."""
    entities = _join_scanned_columns(catalog, scans)
    unmatched = entities.where("columns IS NULL")
    dropped_tables = unmatched.selectExpr(
        "entity_nid", "'table_dropped' AS change_kind", "'' AS field_name"
    )
    matched = entities.where("columns IS NOT NULL")
    scanned = matched.selectExpr(
        "entity_nid", "inline(columns) AS (field_name, scanned_type)", "true AS in_scan"
    )
    registered = (
        lookup_join(catalog.fields, matched, ["entity_nid"], "left_semi")
        .groupBy("entity_nid", F.col("sname").alias("field_name"))
        .agg(
            F.min_by("data_type", "nid").alias("catalog_type"),
            F.lit(True).alias("in_catalog"),
        )
    )
    change_kind = (
        F.when(F.isnull("in_catalog"), "column_added")
        .when(F.isnull("in_scan"), "column_dropped")
        .when(~F.equal_null("catalog_type", "scanned_type"), "type_changed")
    )
    return (
        registered.join(scanned, ["entity_nid", "field_name"], "full")
        .select(
            "entity_nid",
            change_kind.alias("change_kind"),
            "field_name",
            "catalog_type",
            "scanned_type",
        )
        .where("change_kind IS NOT NULL")
        .unionByName(dropped_tables, allowMissingColumns=True)
    )


def find_dropped_fields(catalog: Catalog, scans: DataFrame) -> DataFrame:
    """Return the catalog fields whose table or column is missing from their source's latest scan."""
    entities = _join_scanned_columns(catalog, scans)
    scanned_columns = entities.selectExpr(
        "entity_nid", "explode(columns.field_name) AS sname"
    )
    catalog_fields = lookup_join(catalog.fields, entities, ["entity_nid"], "left_semi")
    # Force a sort-merge join: Spark estimates size from the unexploded arrays and would broadcast every column name.
    return catalog_fields.join(
        scanned_columns.hint("merge"), ["entity_nid", "sname"], "left_anti"
    )


def _join_scanned_columns(catalog: Catalog, scans: DataFrame) -> DataFrame:
    """Return the entities of scanned sources with their table's ``columns``, or null if the table was dropped."""
    entities = catalog.entities.selectExpr(
        "nid AS entity_nid", "source_nid", "sname AS entity_name"
    )
    in_scanned_sources = lookup_join(
        entities, scans.select("source_nid").distinct(), ["source_nid"], "left_semi"
    )
    tables = extract_scanned_tables(get_latest_scans(scans, "source_nid"))
    return materialize(
        in_scanned_sources.join(tables, _TABLE_KEYS, "left").select(
            "entity_nid", "columns"
        )
    )


def _extract_named_columns(entries: Column) -> Column:
    named = F.filter(entries, lambda entry: entry["field_name"].isNotNull())
    columns = F.transform(
        named, lambda entry: F.struct(entry["field_name"], entry["data_type"])
    ).cast(COLUMN_LIST_TYPE)
    return F.coalesce(columns, F.array().cast(COLUMN_LIST_TYPE))


def _deduplicate_by_name(columns: Column) -> Column:
    """Keep the first column of each name, preserving order. Sorting by name and position makes duplicates adjacent."""

    def drop_adjacent_duplicates(sorted_entries: Column) -> Column:
        unique = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["name"].eqNullSafe(
                F.get(sorted_entries, i - 1)["name"]
            ),
        )
        return F.sort_array(unique["placed"])["column"]

    def add_sort_key(column: Column, position: Column) -> Column:
        indexed = F.struct(position.alias("place"), column.alias("column"))
        return F.struct(column["field_name"].alias("name"), indexed.alias("placed"))

    names = columns["field_name"]
    # Wrap the sorted array in a single-element array so it is evaluated once, however often it is referenced.
    deduplicated = F.transform(
        F.array(F.sort_array(F.transform(columns, add_sort_key))),
        drop_adjacent_duplicates,
    )[0]
    return F.when(F.size(F.array_distinct(names)) == F.size(names), columns).otherwise(
        deduplicated
    )
