"""Look up, resolve and update source, entity and load settings."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.text import extract_first_group
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import latest
from lakeintake.runtime import materialize_unless_small
from lakeintake.sources.database import SPLIT_MARKER
from lakeintake.sources.tables import Catalog

SOURCE_QUERY = "src.file.glob"
ORIGINAL_NAME = "original.name"
DOCK_LOCATION = "dock.location"
CONNECTION_NAME = "conn.name"
IMPORT_QUERY = "sqoop.query"
CHECK_COLUMN = "sqoop.check-column"
LAST_VALUE = "sqoop.last-value"

# A work order stores copies of its entity and source settings under these prefixes.
ENTITY_PREFIX = "entityProp."
SOURCE_PREFIX = "sourceProp."

SETTINGS_SCHEMA = "entity_nid bigint, prop_name string, prop_value string"
_SETTING_KEYS = ["entity_nid", "prop_name"]
# Maps each import option to its property name.
_IMPORT_VALUE_PROPERTIES = {
    "layout": "record.layout",
    "mappers": "conn.sqoop.mappers.count",
    "incremental_mode": "sqoop.incremental",
    "last_value": LAST_VALUE,
    "field_terminator": "sqoop.fields-terminated-by",
}
_TYPE_OVERRIDES = "sqoop.map-column-java"
_IMPORT_FLAG_PROPERTIES = {
    "append": "sqoop.append",
    "as_parquet": "sqoop.as-parquetfile",
    "drop_delimiters": "sqoop.hive-drop-import-delims",
}
IMPORT_PROPERTIES = (
    IMPORT_QUERY,
    CHECK_COLUMN,
    _TYPE_OVERRIDES,
    *_IMPORT_VALUE_PROPERTIES.values(),
    *_IMPORT_FLAG_PROPERTIES.values(),
)


@dataclass(frozen=True)
class ImportOptions:
    """Options for query-based entity imports. Options set to None or False are not written."""

    layout: str | None = None
    mappers: int | None = None
    incremental_mode: str | None = None
    last_value: int | str | None = None
    field_terminator: str | None = None
    type_overrides: Mapping[str, str] = field(default_factory=dict)
    append: bool = False
    as_parquet: bool = False
    drop_delimiters: bool = False

    def as_properties(self) -> dict[str, str]:
        """Serialize the options by property name. Enabled flags are stored as empty strings."""
        values = {
            name: getattr(self, option)
            for option, name in _IMPORT_VALUE_PROPERTIES.items()
        }
        values[_TYPE_OVERRIDES] = (
            ",".join(
                f"{name}={data_type}" for name, data_type in self.type_overrides.items()
            )
            or None
        )
        values |= {
            name: ""
            for option, name in _IMPORT_FLAG_PROPERTIES.items()
            if getattr(self, option)
        }
        return {name: str(value) for name, value in values.items() if value is not None}

    @classmethod
    def from_properties(cls, settings: Mapping[str, str]) -> ImportOptions:
        """Parse options from an entity's non-null ``settings``. The ``last_value`` watermark remains a string."""
        values = {
            option: settings.get(name) or None
            for option, name in _IMPORT_VALUE_PROPERTIES.items()
        }
        values["mappers"] = values["mappers"] and int(values["mappers"])
        flags = {
            option: settings.get(name, "false") != "false"
            for option, name in _IMPORT_FLAG_PROPERTIES.items()
        }
        overrides = re.findall(
            r"([^,=\s]+)\s*=\s*([\w.]+(?:\([^)]*\))?)",
            settings.get(_TYPE_OVERRIDES, ""),
        )
        return cls(type_overrides=dict(overrides), **values, **flags)


def filter_by_scope(properties: DataFrame, scope: str) -> DataFrame:
    """Return the ``(<scope>_nid, prop_name, prop_value)`` rows for the ``entity`` or ``source`` scope."""
    scoped_properties = properties.where(F.col("prop_scope") == scope)
    return scoped_properties.selectExpr(
        f"owner_nid AS {scope}_nid", "prop_name", "prop_value"
    )


def pivot_properties(properties: DataFrame, scope: str, **prop_names: str) -> DataFrame:
    """Pivot the properties in ``prop_names`` into columns, with one row per owner that has any of them."""
    name_col = F.col("prop_name")
    return (
        filter_by_scope(properties, scope)
        .where(name_col.isin(*prop_names.values()))
        .groupBy(f"{scope}_nid")
        .agg(
            *[
                F.max(F.when(name_col == name, F.col("prop_value"))).alias(alias)
                for alias, name in prop_names.items()
            ]
        )
    )


def parse_setting_scope(name: Column) -> Column:
    """Return a work order setting's scope from its name prefix: ``entity``, ``source``, or ``load`` by default."""
    inherited_scope = F.when(name.startswith(ENTITY_PREFIX), "entity").when(
        name.startswith(SOURCE_PREFIX), "source"
    )
    return inherited_scope.otherwise("load")


def extract_query_schema(query: Column) -> Column:
    """Extract the database schema from a source query: the text between its last ``FROM`` and the next dot."""
    return F.when(
        query.contains("FROM "),
        extract_first_group(F.substring_index(query, "FROM ", -1), r"\A([^.]*+)\."),
    )


def resolve_effective_settings(properties: DataFrame, orders: DataFrame) -> DataFrame:
    """Resolve each order's settings to the first non-null value by scope precedence: load, entity, then source."""

    def is_load_setting(entry: Column) -> Column:
        name = entry["prop_name"]
        return (
            name.isNotNull()
            & entry["prop_value"].isNotNull()
            & (parse_setting_scope(name) == "load")
        )

    entries = F.coalesce(F.filter("order_props", is_load_setting), F.array())
    owners = F.struct("entity_nid", "source_nid")
    orders = materialize_unless_small(
        orders.select("order_id", entries.alias("entries"), owners.alias("owners"))
    )
    load_settings = orders.select("order_id", F.posexplode("entries"))
    load_settings = load_settings.selectExpr(
        "order_id", "col.prop_name", "col.prop_value", "'load' AS prop_scope", "pos"
    )
    # Resolve inherited settings once per (entity, source) pair rather than once per order.
    inherited = lookup_join(
        orders,
        _resolve_inherited_settings(properties, orders.select("owners").distinct()),
        ["owners"],
    )
    inherited = inherited.where(
        "NOT array_contains(entries.prop_name, prop_name)"
    ).drop("owners", "entries")
    return (
        latest(load_settings, ["order_id", "prop_name"], ["pos"])
        .drop("pos")
        .unionByName(inherited)
    )


def with_flags(rows: DataFrame, properties: DataFrame, **prop_names: str) -> DataFrame:
    """Add a column per flag in ``prop_names``: true unless the entity setting (falling back to the source's) is ``false``."""
    inherited_names = {f"inherited_{alias}": name for alias, name in prop_names.items()}
    flag_columns = {
        alias: F.expr(f"coalesce({alias}, inherited_{alias}) IS DISTINCT FROM 'false'")
        for alias in prop_names
    }
    return (
        lookup_join(
            rows,
            pivot_properties(properties, "source", **inherited_names),
            ["source_nid"],
            "left",
        )
        .join(
            pivot_properties(properties, "entity", **prop_names), "entity_nid", "left"
        )
        .withColumns(flag_columns)
        .drop(*inherited_names)
    )


def build_ingest_settings(
    catalog: Catalog, entities: DataFrame, connection: str
) -> DataFrame:
    """Build the settings that switch each ``entity_nid`` in ``entities`` to an ingest connection."""
    entity_properties = pivot_properties(
        catalog.properties, "entity", query=SOURCE_QUERY, table_name=ORIGINAL_NAME
    )
    return _settings(
        entities.join(entity_properties, "entity_nid", "left"),
        {
            CONNECTION_NAME: F.lit(connection),
            "default.field.allow.non.ascii.chars": F.lit("true"),
            "enable.archiving": F.lit("false"),
            "conn.sqoop.table.name": F.concat(
                extract_query_schema(F.col("query")), F.lit("."), "table_name"
            ),
        },
    )


def build_import_settings(
    catalog: Catalog, entities: DataFrame, options: ImportOptions
) -> DataFrame:
    """Build query-based import settings for ``entities``. Incremental imports use the first field as the check column."""
    first_fields = catalog.fields.groupBy("entity_nid").agg(
        F.expr("min_by(sname, struct(field_position, nid)) AS first_field")
    )
    queries = pivot_properties(catalog.properties, "entity", query=SOURCE_QUERY)
    values = {name: F.lit(value) for name, value in options.as_properties().items()}
    values[IMPORT_QUERY] = F.concat("query", F.lit(f" WHERE {SPLIT_MARKER}"))
    if options.incremental_mode:
        values[CHECK_COLUMN] = F.col("first_field")
    return _settings(
        entities.join(queries, "entity_nid", "left").join(
            first_fields, "entity_nid", "left"
        ),
        values,
    )


def upsert(properties: DataFrame, settings: DataFrame) -> DataFrame:
    """Upsert entity ``settings`` into ``properties`` and return the full property table."""
    updates = settings.selectExpr(
        "entity_nid AS owner_nid", "'entity' AS prop_scope", "prop_name", "prop_value"
    )
    return apply_overrides(properties, updates)


def apply_overrides(properties: DataFrame, overrides: DataFrame) -> DataFrame:
    """Merge ``overrides`` into ``properties`` by owner, scope and name. Null overrides also replace existing values."""
    return properties.join(
        overrides, ["owner_nid", "prop_scope", "prop_name"], "left_anti"
    ).unionByName(overrides)


def diff_settings(settings: DataFrame, previous_properties: DataFrame) -> DataFrame:
    """Compare entity ``settings`` with ``previous_properties``, adding ``old_value``, ``existed`` and ``action``."""
    previous = filter_by_scope(previous_properties, "entity").selectExpr(
        *_SETTING_KEYS, "prop_value AS old_value", "true AS existed"
    )
    action = (
        F.when(F.isnull("existed"), "inserted")
        .when(F.equal_null("old_value", "prop_value"), "unchanged")
        .otherwise("updated")
    )
    return settings.join(previous, _SETTING_KEYS, "left").withColumns(
        {"existed": F.isnotnull("existed"), "action": action}
    )


def _resolve_inherited_settings(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """Resolve settings for each (entity, source) pair in ``owners``, preferring non-null entity values."""
    non_null_properties = properties.where("prop_value IS NOT NULL")
    entity_settings = owners.join(
        non_null_properties,
        F.expr("prop_scope = 'entity' AND owner_nid = owners.entity_nid"),
    )
    source_settings = owners.join(
        non_null_properties,
        F.expr("prop_scope = 'source' AND owner_nid = owners.source_nid"),
    )
    candidates = entity_settings.union(source_settings).withColumn(
        "narrower", F.col("prop_scope") == "entity"
    )
    return latest(candidates, ["owners", "prop_name"], ["narrower"]).drop(
        "narrower", "owner_nid"
    )


def _settings(entities: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Unpivot ``values`` into one row per entity and property, dropping null values."""
    property_map = F.create_map(
        *[expr for name, value in values.items() for expr in (F.lit(name), value)]
    )
    rows = entities.select(
        "entity_nid", F.explode(property_map).alias("prop_name", "prop_value")
    )
    return rows.where("prop_value IS NOT NULL")
