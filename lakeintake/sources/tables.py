"""Reads lake metadata tables from a folder of ``<name>.parquet`` tables or from the lake's own state."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakeintake.schemas import SCHEMAS
from lakeintake.sources import folders
from lakeintake.sources.versions import VersionedStore

# Lake-relative paths of the catalog, the ledger, and the pointer to the seed folder that holds the other tables.
CATALOG_FOLDER = "catalog"
LEDGER_FOLDER = "ledger"
SEED_METADATA_FILE = f"{CATALOG_FOLDER}/_seed.json"
# Columns that identify a work order's entity.
ENTITY_IDENTITY_COLUMNS = (
    "source_name",
    "entity_name",
    "entity_nid",
    "source_nid",
    "source_type",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``, skipping schema inference if its schema is known.

    If ``data_dir`` is a lake, ``work_orders`` is read from its ledger and catalog tables from the latest
    commit. Tables that the lake has not written fall back to its seed folder.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    if folders.exists(spark, table_path(data_dir, name)) or not is_lake(
        spark, data_dir
    ):
        return reader.parquet(table_path(data_dir, name))
    if name == "work_orders" and folders.exists(spark, f"{data_dir}/{LEDGER_FOLDER}"):
        return reader.parquet(f"{data_dir}/{LEDGER_FOLDER}")
    if parts := get_table_parts(
        VersionedStore(spark, f"{data_dir}/{CATALOG_FOLDER}").current(), name
    ):
        return reader.parquet(*parts.values())
    seed_dir = folders.read_json_file(spark, f"{data_dir}/{SEED_METADATA_FILE}")
    if name in SCHEMAS:
        return read_seed_table(spark, seed_dir, name)
    return reader.parquet(table_path(seed_dir or data_dir, name))


def is_lake(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a lake catalog or ledger."""
    return any(
        folders.exists(spark, f"{folder}/{name}")
        for name in (CATALOG_FOLDER, LEDGER_FOLDER)
    )


def get_table_parts(committed_paths: Mapping[str, str], name: str) -> dict[str, str]:
    """Return the catalog folders for table ``name``: its base folder and any appended ``name+...`` parts."""
    return {
        part: path
        for part, path in committed_paths.items()
        if part.partition("+")[0] == name
    }


def read_seed_table(spark: SparkSession, seed_dir: str | None, name: str) -> DataFrame:
    """Read a table with a known schema from ``seed_dir``. The result is empty if the folder or table is missing."""
    if seed_dir and (
        folders.exists(spark, table_path(seed_dir, name)) or is_lake(spark, seed_dir)
    ):
        return read_table(spark, seed_dir, name)
    return empty_table(spark, SCHEMAS[name])


def conform_to_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        ]
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(1).limit(0).drop("id"), schema)


def small_table(spark: SparkSession, rows: Sequence[Mapping], schema: str) -> DataFrame:
    """Create a single-partition DataFrame from a few parameter or status rows without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows))), ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


class Catalog:
    """The catalog tables, each loaded lazily with ``read(table_name)``.

    A *source* groups *entities* (tables), which have *fields* (columns). *Relations* link a
    parent field to a child field, and *properties* are the settings of sources and entities.
    """

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self.table = read

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Create a catalog backed by the tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @cached_property
    def sources(self) -> DataFrame:
        return self.table("cat_sources")

    @cached_property
    def entities(self) -> DataFrame:
        return self.table("cat_entities")

    @cached_property
    def fields(self) -> DataFrame:
        return self.table("cat_fields")

    @cached_property
    def relations(self) -> DataFrame:
        return self.table("field_relations")

    @cached_property
    def properties(self) -> DataFrame:
        return self.table("cat_properties")

    def named_entities(self, how: str = "inner") -> DataFrame:
        """Return entities with their source's name and type; ``how="left"`` keeps those whose source is missing."""
        entities = self.entities.selectExpr(
            "nid AS entity_nid", "sname AS entity_name", "entity_type", "source_nid"
        )
        sources = self.sources.selectExpr(
            "nid AS source_nid", "sname AS source_name", "source_type"
        )
        return entities.join(sources, "source_nid", how)

    def unique_entities(self, source: str, names: Collection[str]) -> DataFrame:
        """Return ``ENTITY_IDENTITY_COLUMNS`` for each name that resolves unambiguously in ``source``.

        A name resolves to its only external entity or, failing that, to its only entity of any type.
        """
        matches = self.named_entities().where(
            (F.col("source_name") == source) & F.col("entity_name").isin(*names)
        )
        is_external = F.col("entity_type") == "EXTERNAL"
        resolved = F.when(
            F.count_if(is_external) == 1,
            F.max(F.when(is_external, F.struct(*ENTITY_IDENTITY_COLUMNS))),
        )
        resolved = resolved.when(
            F.count("*") == 1, F.max(F.struct(*ENTITY_IDENTITY_COLUMNS))
        )
        return (
            matches.groupBy("entity_name")
            .agg(resolved.alias("only"))
            .where("only IS NOT NULL")
            .select("only.*")
        )
