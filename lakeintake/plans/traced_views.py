"""Views whose inputs and column lineage are derived from the query text alone.

A query references entities as ``entity``, or as ``source.entity`` if the name is ambiguous. It can read
external tables registered by location, tables loaded into the lake, and other traced views.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import to_catalog_type
from lakeintake.operators import properties
from lakeintake.operators.catalog import assign_new_field_nids
from lakeintake.operators.query_lineage import QueryLineage, find_referenced_tables
from lakeintake.plans.catalog_updates import (
    RegistrationConfig,
    describe_tables,
    register_tables,
)
from lakeintake.plans.views import (
    VIEW_INPUTS,
    InvalidView,
    analyze_view_query,
    define_view,
)
from lakeintake.schemas import SCHEMAS
from lakeintake.sources import folders
from lakeintake.sources.lake import Lake
from lakeintake.sources.packs import PackStore
from lakeintake.sources.sql_catalog import ensure_database, identifier
from lakeintake.sources.tables import conform_to_schema, small_table
from lakeintake.sources.typed_tables import GOOD

TABLE_LOCATION = "table.location"

_LINK_SCHEMA = (
    "entity_nid bigint, parent_name string, sname string, relation_info string"
)


def register_folders(
    lake: Lake,
    source: str,
    tables: Mapping[str, str],
    placement: RegistrationConfig = RegistrationConfig(),
) -> None:
    """Register Parquet folders and their fields so views can read them. ``tables`` maps table names to folders."""
    spark = lake.spark
    paths = {
        name: folders.qualify_path(spark, folder) for name, folder in tables.items()
    }
    table_metadata = describe_tables(
        spark,
        {name: spark.read.parquet(folder).schema for name, folder in paths.items()},
    )
    location = F.map_from_arrays(F.lit(list(paths)), F.lit(list(paths.values())))[
        F.col("entity_name")
    ]
    settings = F.create_map(F.lit(TABLE_LOCATION), location)
    register_tables(
        lake,
        source,
        "FILE_SOURCE",
        table_metadata.withColumn("settings", settings),
        placement,
    )


def save_view(
    lake: Lake,
    source: str,
    name: str,
    query: str,
    placement: RegistrationConfig = RegistrationConfig(),
) -> DataFrame:
    """Save ``query`` as the view ``source.name``, commit its fields, inputs and column lineage, and return its rows.

    The view is not materialized and returns empty strings as null. Saving it again replaces its definition and
    lineage; fields with unchanged names keep their nid and descriptions. Nothing is saved if the query is invalid,
    reads a table outside the catalog, references the view itself, or drops a field with downstream dependencies.
    """
    resolver = _EntityResolver(lake, f"{source}.{name}".lower())
    bound_query, inputs = resolver.bind(query)
    df = analyze_view_query(lake.spark, source, name, bound_query)
    lineage = QueryLineage(df, inputs)
    if lineage.untraced:
        raise InvalidView(
            f"The query of {source}.{name} reads what is not in the catalog: {sorted(lineage.untraced)}"
        )
    _check_breaking_changes(lake, source, name, df.columns)

    view = define_view(lake, source, name, bound_query, df.schema)
    empty_settings = F.create_map().cast("map<string, string>")
    table_metadata = describe_tables(lake.spark, {name: df.schema}).withColumn(
        "settings", empty_settings
    )
    nid = (
        register_tables(
            lake, source, "INTERNAL", table_metadata, placement, entity_type="USER"
        )
        .first()
        .entity_nid
    )
    lineage_edges = [
        {
            "entity_nid": inputs[table].entity_nid,
            "parent_name": parent.lower(),
            "sname": child,
            "relation_info": relation_info,
        }
        for child, origins in zip(df.columns, lineage.origins)
        for (table, parent), relation_info in origins.items()
    ]
    input_nids = {
        f"{inputs[t].source_name}.{inputs[t].entity_name}": inputs[t].entity_nid
        for t in sorted(lineage.read)
    }
    _commit_definition(
        lake,
        nid,
        df,
        lineage_edges,
        {properties.SOURCE_QUERY: query, VIEW_INPUTS: json.dumps(input_nids)},
    )
    return view


def view_rows(lake: Lake, source: str, name: str) -> DataFrame:
    """Return the rows of a saved view, recreating it from the lake's catalog so it also works in a new session."""
    return lake.spark.sql(
        f"SELECT * FROM {_EntityResolver(lake).bind(f'SELECT * FROM {identifier(source, name)}')[0]}"
    )


class _EntityResolver:
    """Resolves table names in a query to lake entities, rejecting direct or indirect references to ``target_view``."""

    def __init__(self, lake: Lake, target_view: str | None = None) -> None:
        self._lake, self._being_saved = lake, target_view

    def bind(self, query: str) -> tuple[str, dict[str, Row]]:
        """Return the parenthesized query with table names bound, and its input entities keyed by ``source.entity``."""
        try:
            table_refs = find_referenced_tables(self._lake.spark, query)
        except AnalysisException as error:
            raise InvalidView(f"This is not a valid query: {error}") from error
        candidates = self._readable({parts[-1] for parts in table_refs})
        bindings, inputs = [], {}
        for parts in sorted(table_refs):
            matches = [
                (full_name, *rest)
                for full_name, *rest in candidates
                if full_name[-len(parts) :] == parts
            ]
            if len(matches) > 1:
                raise InvalidView(
                    f"Several entities are called {'.'.join(parts)}; name the source too"
                )
            for full_name, entity, folder in matches:
                inputs[".".join(full_name)] = entity
                relation = self._relation(entity, folder, is_qualified=len(parts) > 1)
                bindings += (
                    [f"{identifier(*parts)} AS (SELECT * FROM {relation})"]
                    if len(parts) == 1
                    else []
                )
        return (
            f"({'WITH ' * bool(bindings)}{', '.join(bindings)} SELECT * FROM (\n{query}\n))",
            inputs,
        )

    def _readable(
        self, names: set[str]
    ) -> list[tuple[tuple[str, str], Row, str | None]]:
        """Return the qualified name, entity and optional folder of each view or stored table matching ``names``."""
        lake, catalog = self._lake, self._lake.catalog()
        property_names = {
            "query": properties.SOURCE_QUERY,
            "inputs": VIEW_INPUTS,
            "folder": TABLE_LOCATION,
        }
        matching_entities = catalog.named_entities().where(
            F.lower("entity_name").isin(*names)
        )
        settings = properties.pivot_properties(
            catalog.properties, "entity", **property_names
        )
        readable = []
        for entity in matching_entities.join(settings, "entity_nid", "left").collect():
            table = lake.typed_table(
                entity.source_name, entity.entity_name, entity.entity_nid
            )
            folder = entity.folder or (
                table.zone(GOOD) if table.owner() == entity.entity_nid else None
            )
            if folder or entity.inputs:
                readable.append(
                    (
                        (entity.source_name.lower(), entity.entity_name.lower()),
                        entity,
                        folder,
                    )
                )
        return readable

    def _stored_rows(self, entity: Row, folder: str) -> str:
        """Build a query that reads the entity's rows from ``folder``."""
        if entity.folder:
            return _scan(folder)
        table = self._lake.typed_table(
            entity.source_name, entity.entity_name, entity.entity_nid
        )
        relation = (
            PackStore(table).relation() if table.is_packed() else table.text_relation()
        )
        return f"SELECT * FROM {relation}" if relation else _scan(folder)

    def _relation(self, entity: Row, folder: str | None, is_qualified: bool) -> str:
        """Return the SQL relation for an entity. Views and source-qualified tables are registered in the session."""
        lake = self._lake
        name_parts = (entity.source_name, entity.entity_name)
        if ".".join(name_parts).lower() == self._being_saved:
            raise InvalidView(f"{'.'.join(name_parts)} would read itself")
        if folder and not is_qualified:
            return f"({self._stored_rows(entity, folder)}) AS {identifier('.'.join(name_parts))}"
        if folder:
            ensure_database(
                lake.spark, name_parts[0], lake.path("databases", name_parts[0])
            )
            lake.spark.sql(
                f"CREATE OR REPLACE VIEW {identifier(*name_parts)} AS {self._stored_rows(entity, folder)}"
            )
        else:
            bound_query, _ = self.bind(entity.query)
            define_view(
                lake,
                *name_parts,
                bound_query,
                analyze_view_query(lake.spark, *name_parts, bound_query).schema,
            )
        return identifier(*name_parts)


def _scan(folder: str) -> str:
    return f"SELECT * FROM {identifier('parquet', folder)}"


def _check_breaking_changes(
    lake: Lake, source: str, name: str, columns: list[str]
) -> None:
    catalog = lake.catalog()
    in_source = (F.col("source_name") == source) & (F.col("source_type") == "INTERNAL")
    existing = (
        catalog.named_entities()
        .where(in_source & (F.col("entity_name") == name))
        .first()
    )
    if existing is None:
        return
    if existing.entity_type != "USER":
        raise InvalidView(f"{source}.{name} exists and is not a view")
    dropped = catalog.fields.where(
        (F.col("entity_nid") == existing.entity_nid) & ~F.col("sname").isin(columns)
    )
    if referenced := dropped.join(
        catalog.relations, F.expr("nid = parent_field_nid"), "left_semi"
    ).first():
        raise InvalidView(
            f"The field {referenced.sname} of {source}.{name} feeds another and cannot be dropped"
        )


def _commit_definition(
    lake: Lake,
    nid: int,
    df: DataFrame,
    lineage_edges: list[dict],
    settings: dict[str, str],
) -> None:
    """Replace the fields and upstream lineage of entity ``nid`` and upsert its ``settings`` in a single commit."""
    spark, catalog = lake.spark, lake.catalog()
    field_rows = [
        {
            "entity_nid": nid,
            "sname": column.name,
            "data_type": to_catalog_type(column.dataType),
            "field_position": position,
        }
        for position, column in enumerate(df.schema, start=1)
    ]
    target_fields = small_table(
        spark,
        field_rows,
        "entity_nid bigint, sname string, data_type string, field_position int",
    )
    existing_fields = catalog.fields.where(F.col("entity_nid") == nid)
    retained_fields = target_fields.join(
        existing_fields.drop("entity_nid", "data_type", "field_position"), "sname"
    )
    new_fields = assign_new_field_nids(
        catalog, target_fields.join(existing_fields, "sname", "left_anti")
    )
    fields = conform_to_schema(
        retained_fields.unionByName(new_fields, allowMissingColumns=True),
        SCHEMAS["cat_fields"],
    )

    parents = catalog.fields.selectExpr(
        "entity_nid", "lower(sname) AS parent_name", "nid AS parent_field_nid"
    )
    relations = small_table(spark, lineage_edges, _LINK_SCHEMA).join(
        parents, ["entity_nid", "parent_name"]
    )
    relations = relations.join(
        fields.selectExpr("sname", "nid AS child_field_nid"), "sname"
    )
    unaffected_relations = catalog.relations.join(
        existing_fields, F.expr("child_field_nid = nid"), "left_anti"
    )
    property_rows = [
        {"entity_nid": nid, "prop_name": name, "prop_value": value}
        for name, value in settings.items()
    ]
    lake.commit(
        cat_fields=catalog.fields.where(F.col("entity_nid") != nid).union(fields),
        field_relations=unaffected_relations.union(
            conform_to_schema(relations, SCHEMAS["field_relations"])
        ),
        cat_properties=properties.upsert(
            catalog.properties,
            small_table(spark, property_rows, properties.SETTINGS_SCHEMA),
        ),
    )
