"""Schema versioning for entities whose source table columns change.

Each version is a separate entity with its own fields and rows. A new version is created when a table's
column names or order differ from the version in effect at its delivery key. The new version inherits
the entity's name, groups, properties and field descriptions, and the superseded version is renamed with
the delivery date as a suffix. Stored rows are never moved. Type and case changes never create a version.

A late-arriving delivery that differs from the version in effect at its key must not supersede the current
version. It gets an interim version, named with its delivery date and version number.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeintake.functions.datatypes import to_catalog_type
from lakeintake.functions.widening import union_with_merged_schema
from lakeintake.operators import catalog as cataloguing
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ledger import FINISHED
from lakeintake.plans.catalog_updates import describe_tables
from lakeintake.schemas import SCHEMAS
from lakeintake.sources.lake import Lake
from lakeintake.sources.tables import Catalog, small_table


def resolve_table_version(
    lake: Lake, nid: int, schema: StructType, delivery_key: str, is_dated: bool = True
) -> str:
    """Return the table name of the version of entity ``nid`` that matches ``schema``, registering it if needed.

    Rows not dated by ``delivery_key``, such as a full table partitioned by a time column, are
    compared with the current version. A version with no fields yet is initialized from ``schema``.
    """
    catalog = lake.catalog()
    versions = list_table_versions(catalog, nid)
    requested = next(version for version in versions if version.version_nid == nid)
    if requested != [version for version in versions if not version.is_interim][-1]:
        return requested.table_name
    effective, is_late = (
        _find_effective_version(lake, versions, delivery_key)
        if is_dated
        else (requested, False)
    )
    columns = describe_tables(lake.spark, {requested.table_name: schema}).select(
        "columns"
    )
    if not effective.layout:
        entity_columns = columns.withColumn("nid", F.lit(effective.version_nid))
        lake.commit(
            {"cat_fields": cataloguing.build_field_rows(catalog, entity_columns)}
        )
    elif [field.sname.lower() for field in effective.layout] == [
        name.lower() for name in schema.names
    ]:
        _widen_fields(lake, catalog, effective, schema)
    else:
        return _register_next_version(
            lake,
            catalog,
            versions,
            effective,
            columns,
            requested.table_name,
            delivery_key,
            is_late,
        )
    return effective.table_name


def list_table_versions(catalog: Catalog, nid: int) -> list[Row]:
    """Return all versions of the entity that ``nid`` belongs to, in order, with ``table_name`` and ``layout``."""
    all_versions = catalog.table("table_versions")
    requested = all_versions.where(F.col("version_nid") == nid)
    default_version = small_table(
        all_versions.sparkSession,
        [_build_initial_version(nid)],
        SCHEMAS["table_versions"],
    )
    versions = all_versions.join(
        requested.select("first_nid"), "first_nid", "left_semi"
    )
    versions = versions.unionByName(
        default_version.join(requested, "version_nid", "left_anti")
    )
    names = catalog.named_entities().selectExpr(
        "entity_nid AS version_nid", "entity_name AS table_name", "source_name"
    )
    fields = catalog.fields.selectExpr(
        "entity_nid AS version_nid", "(field_position, nid, sname, data_type) AS field"
    )
    joined = versions.join(names, "version_nid").join(fields, "version_nid", "left")
    with_layout = joined.groupBy(*joined.columns[:-1]).agg(
        F.expr("sort_array(collect_list(field)) AS layout")
    )
    return sorted(with_layout.collect(), key=lambda version: version.schema_version)


def history_rows(lake: Lake, source: str, entity: str) -> DataFrame:
    """Union the valid rows of all versions of an entity by column name, widening types as needed.

    Each row includes its ``delivery_key``, its ``schema_version`` and that version's current ``table_name``.
    A delivery loaded into multiple versions is read only from the latest of them.
    """
    nid = lake.entity_nid(source, entity)
    if nid is None:
        raise LookupError(
            f"The source {source!r} has no single entity called {entity!r}"
        )
    versions = list_table_versions(lake.catalog(), nid)
    version_columns = ("schema_version", "table_name")
    version_dfs = [
        lake.stored_rows(table).withColumns(
            {name: F.lit(version[name]) for name in version_columns}
        )
        for version in versions
        if (
            table := lake.typed_table(source, version.table_name, version.version_nid)
        ).schemas()
    ]
    if not version_dfs:
        raise LookupError(f"Nothing has been loaded into {source}.{entity} yet")
    loads = _get_finished_loads(lake.ledger(), versions)
    by_delivery = loads.groupBy("delivery_key").agg(
        F.collect_set("schema_version").alias("holders")
    )
    stale = by_delivery.selectExpr(
        "delivery_key",
        "explode(array_remove(holders, array_max(holders))) AS schema_version",
    )
    return lookup_join(
        union_with_merged_schema(version_dfs), stale, stale.columns, "left_anti"
    )


def _build_initial_version(nid: int) -> dict:
    return {
        "first_nid": nid,
        "version_nid": nid,
        "schema_version": 1,
        "first_key": "",
        "is_interim": False,
    }


def _get_finished_loads(ledger_df: DataFrame, versions: list[Row]) -> DataFrame:
    """Return the ``schema_version`` and ``delivery_key`` of every load of these versions that ever finished."""
    nids = [version.version_nid for version in versions]
    finished = ledger_df.where(
        F.col("entity_nid").isin(nids) & (F.col("load_status") == FINISHED)
    )
    version_number = F.array_position(F.lit(nids), F.col("entity_nid")).cast("int")
    return finished.select(version_number.alias("schema_version"), "delivery_key")


def _find_effective_version(
    lake: Lake, versions: list[Row], delivery_key: str
) -> tuple[Row, bool]:
    """Return the version last created or loaded as of ``delivery_key``, and whether the delivery is late-arriving."""
    load = F.struct("delivery_key", "schema_version")
    as_of_load = F.max(F.when(F.col("delivery_key") <= delivery_key, load))
    latest_loads = (
        _get_finished_loads(lake.ledger(), versions)
        .agg(as_of_load, F.max(load))
        .first()
    )
    events = [(version.first_key, version.schema_version) for version in versions] + [
        tuple(row) for row in latest_loads if row
    ]
    _, version_number = max(event for event in events if event[0] <= delivery_key)
    return versions[version_number - 1], max(events)[0] > delivery_key


def _widen_fields(
    lake: Lake, catalog: Catalog, version: Row, schema: StructType
) -> None:
    """Widen INTEGER fields whose columns are now DECIMAL, so validation does not quarantine fractional values."""
    types = (
        (field.nid, field.data_type, to_catalog_type(column.dataType))
        for field, column in zip(version.layout, schema)
    )
    if nids_to_widen := [
        nid for nid, *type_change in types if type_change == ["INTEGER", "DECIMAL"]
    ]:
        data_type = F.when(F.col("nid").isin(nids_to_widen), "DECIMAL").otherwise(
            F.col("data_type")
        )
        lake.commit(cat_fields=catalog.fields.withColumn("data_type", data_type))


def _register_next_version(
    lake: Lake,
    catalog: Catalog,
    versions: list[Row],
    previous: Row,
    columns: DataFrame,
    name: str,
    delivery_key: str,
    is_late: bool,
) -> str:
    """Register the successor of ``previous`` and apply any rename in a single commit. Return the new version's name."""
    version_number = len(versions) + 1
    dated_name = _generate_unique_name(
        catalog,
        previous.source_name,
        f"{name}_{delivery_key[:8]}" + (f"_v{version_number}" if is_late else ""),
    )
    new_name = dated_name if is_late else name
    template = catalog.entities.where(
        F.col("nid") == previous.version_nid
    ).withColumnRenamed("nid", "current_nid")
    successor = template.withColumns(
        {"sname": F.lit(new_name), "columns": columns.scalar()}
    )
    entities, fields = cataloguing.build_entity_rows(catalog, successor)
    metadata = {
        "first_nid": previous.first_nid,
        "schema_version": version_number,
        "first_key": delivery_key,
        "is_interim": is_late,
    }
    new_versions = entities.select(
        F.col("nid").alias("version_nid"),
        *[F.lit(v).alias(n) for n, v in metadata.items()],
    )
    if len(versions) == 1:
        initial_version = small_table(
            lake.spark,
            [_build_initial_version(previous.version_nid)],
            SCHEMAS["table_versions"],
        )
        new_versions = new_versions.unionByName(initial_version)
    additions = {
        "table_versions": new_versions,
        "cat_fields": cataloguing.inherit_field_metadata(catalog, entities, fields),
        "cat_properties": cataloguing.inherit_entity_properties(catalog, entities),
    }
    is_replaced = (F.col("nid") == previous.version_nid) & F.lit(not is_late)
    all_entities = cataloguing.append_catalog_rows(catalog, cat_entities=entities)[
        "cat_entities"
    ]
    renamed = all_entities.withColumn(
        "sname", F.when(is_replaced, dated_name).otherwise(F.col("sname"))
    )
    lake.commit(additions, cat_entities=renamed)
    return new_name


def _generate_unique_name(catalog: Catalog, source: str, base_name: str) -> str:
    """Return ``base_name``, suffixed with ``_2``, ``_3`` and so on if the source already has an entity of that name."""
    prefix_matches = catalog.named_entities().where(
        (F.col("source_name") == source) & F.col("entity_name").startswith(base_name)
    )
    existing_names = {
        name for (name,) in prefix_matches.select("entity_name").distinct().collect()
    }
    return next(
        name
        for suffix in count(1)
        if (name := f"{base_name}_{suffix}".removesuffix("_1")) not in existing_names
    )
