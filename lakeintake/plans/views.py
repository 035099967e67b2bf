"""User-defined views over lake entities."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeintake.operators import properties
from lakeintake.plans.catalog_updates import (
    RegistrationConfig,
    describe_tables,
    register_tables,
)
from lakeintake.sources import folders
from lakeintake.sources.lake import Lake
from lakeintake.sources.sql_catalog import ensure_database, identifier

VIEW_INPUTS = "view.input.entities"


class InvalidView(ValueError):
    """Raised when a view definition is rejected. Nothing is saved."""


def create_view(
    lake: Lake,
    inputs: Mapping[str, str],
    source: str,
    name: str,
    query: str,
    placement: RegistrationConfig = RegistrationConfig(),
) -> DataFrame:
    """Save ``query`` as the view ``source.name``, register it in the catalog and return its rows.

    ``inputs`` maps each entity referenced by the query to its Parquet folder. The view is not materialized
    and returns empty strings as null. Saving is idempotent; a different query requires a different name.
    """
    spark = lake.spark
    bindings = ", ".join(
        f"{identifier(entity)} AS (SELECT * FROM {identifier('parquet', folders.qualify_path(spark, folder))})"
        for entity, folder in inputs.items()
    )
    # Wrap the SQL in a subquery so that a DDL or DML command is a syntax error and never runs.
    bound_query = (
        f"({'WITH ' + bindings if bindings else ''} SELECT * FROM (\n{query}\n))"
    )
    schema = analyze_view_query(spark, source, name, bound_query).schema
    _check_definition_conflict(lake, source, name, query)

    view = define_view(lake, source, name, bound_query, schema)
    settings = F.create_map(
        *map(
            F.lit,
            [properties.SOURCE_QUERY, query, VIEW_INPUTS, json.dumps(dict(inputs))],
        )
    )
    table_metadata = describe_tables(spark, {name: schema}).withColumn(
        "settings", settings
    )
    register_tables(
        lake, source, "INTERNAL", table_metadata, placement, entity_type="USER"
    )
    return view


def analyze_view_query(
    spark: SparkSession, source: str, name: str, bound_query: str
) -> DataFrame:
    """Validate a parenthesized query as the definition of the view ``source.name`` and return its DataFrame."""
    try:
        df = spark.sql(f"SELECT * FROM {bound_query}")
    except AnalysisException as error:
        raise InvalidView(
            f"The query of {source}.{name} is not valid: {error}"
        ) from error
    if len({column.lower() for column in df.columns}) < len(df.columns):
        raise InvalidView(
            f"The query of {source}.{name} has two columns of the same name"
        )
    return df


def define_view(
    lake: Lake, source: str, name: str, bound_query: str, schema: StructType
) -> DataFrame:
    """Register a parenthesized query as the Spark SQL view ``source.name``, converting empty strings to null."""
    view = identifier(source, name)
    ensure_database(lake.spark, source, lake.path("databases", source))
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(map(_empty_as_null_sql, schema))} FROM {bound_query}"
    )
    return lake.spark.table(view)


def _empty_as_null_sql(column: StructField) -> str:
    name = identifier(column.name)
    return (
        f"nullif({name}, '') AS {name}"
        if isinstance(column.dataType, StringType)
        else name
    )


def _check_definition_conflict(lake: Lake, source: str, name: str, query: str) -> None:
    catalog = lake.catalog()
    matching_entities = catalog.named_entities().where(
        (F.col("source_name") == source)
        & (F.col("source_type") == "INTERNAL")
        & (F.col("entity_name") == name)
    )
    queries = properties.pivot_properties(
        catalog.properties, "entity", query=properties.SOURCE_QUERY
    )
    if not matching_entities.join(
        queries.where(F.col("query") == query), "entity_nid", "left_anti"
    ).isEmpty():
        raise InvalidView(f"{source}.{name} already exists with another definition")
