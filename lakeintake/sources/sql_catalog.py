"""Registers lake folders and queries as tables and views in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeintake.sources import folders
from lakeintake.sources.formats import PARQUET, StorageFormat

PARTITIONS_PER_STATEMENT = 500


def identifier(*names: str) -> str:
    """Build a multipart SQL identifier with each part quoted."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create ``database`` if it does not exist."""
    location_clause = f" LOCATION {_text(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}{location_clause}")


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table or view if it exists. Raises ``ValueError`` for a managed table to avoid data loss."""
    if spark.catalog.tableExists(table):
        table_type = spark.catalog.getTable(table).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{table} is a managed table; drop it yourself or choose another name"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create view ``name`` from ``query``, replacing any definition. An existing view stays readable throughout."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "VIEW"
    ):
        drop_external_table(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def register_table(
    spark: SparkSession,
    table: str,
    folder: str,
    schema: str | StructType,
    stored_as: StorageFormat = PARQUET,
    partitioned_by: Sequence[str] = (),
) -> None:
    """Register ``table`` as an external table over ``folder``, replacing any existing definition.

    A partitioned table starts without partitions; see ``add_partitions``.
    """
    drop_external_table(spark, table)
    options = ", ".join(
        f"{_text(name)} = {_text(value)}"
        for name, value in stored_as.read_options.items()
    )
    clauses = [
        f"CREATE TABLE {table} ({schema if isinstance(schema, str) else schema.toDDL()}) USING {stored_as.source}",
        f"OPTIONS ({options})" if options else "",
        f"PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else "",
        f"LOCATION {_text(folders.qualify_path(spark, folder))}",
    ]
    spark.sql(" ".join(clauses))


def add_partitions(
    table: str,
    folder: str,
    schema: str,
    new: DataFrame,
    existing: DataFrame,
    stored_as: StorageFormat = PARQUET,
) -> None:
    """Add the ``new`` partitions under ``folder`` to ``table``, which stays readable throughout.

    The ``existing`` partitions are read and added only if the table has to be created or recreated first.
    """
    spark = new.sparkSession
    if not _matches_table_definition(spark, table, folder, schema):
        register_table(spark, table, folder, schema, stored_as, new.columns)
        new = new.unionByName(existing).distinct()
    clauses = (
        f"PARTITION ({', '.join(f'{name} = {_text(str(value))}' for name, value in partition.asDict().items())})"
        for partition in new.toLocalIterator()
    )
    while chunk := list(islice(clauses, PARTITIONS_PER_STATEMENT)):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(chunk)}")
    spark.catalog.refreshTable(table)


def _matches_table_definition(
    spark: SparkSession, table: str, folder: str, schema: str
) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    locations = (details.get("Location", ""), folders.qualify_path(spark, folder))
    if len({urlsplit(unquote(unquote(path)))[:3] for path in locations}) > 1:
        return False
    return (
        spark.table(table).schema.simpleString()
        == StructType.fromDDL(schema).simpleString()
    )


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
