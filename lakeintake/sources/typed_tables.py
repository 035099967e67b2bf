"""Storage layout and schema registry for an entity's typed rows.

An entity's ``home`` is its relative storage path, derived from the source and entity names at first
load. A registered entity claims that path by nid, so its data survives renames, and another entity
that reuses those names gets a separate path.

Each distinct schema is registered once. A delivery's work order records its schema id, so columns
are resolved by name on read even if they were added, dropped or changed type.

A table keeps the storage format that its entity had at first load. Text formats are read by position,
so a text table's columns are recorded with its format, and only their types may change.

The first load also determines whether deliveries get a folder each or share files; see ``packs``.
"""

from __future__ import annotations

import hashlib
import operator
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from lakeintake.functions.digests import row_hash
from lakeintake.functions.widening import merge_schemas, align_to_schema
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import latest, with_previous_value
from lakeintake.runtime import materialize_counted
from lakeintake.sources import folders
from lakeintake.sources.formats import PARQUET, StorageFormat, get_table_format
from lakeintake.sources.sql_catalog import register_table

GOOD = "good"
QUARANTINE = "quarantine"
ARCHIVE = "archive"
# Rows without a delivery key are stored under this prefix, followed by a hyphen and their schema id.
REJECTED_KEY = "rejected"
DEFAULT_FORMAT = "PARQUET"

_SCHEMA_REGISTRY_FOLDER = "table_schemas"


def schema_id(schema: StructType) -> str:
    """Return a short fingerprint of the column names, order and types in ``schema``."""
    columns = [(field.name, field.dataType.simpleString()) for field in schema]
    return hashlib.sha256(repr(columns).encode()).hexdigest()[:16]


def add_delivery_key_field(schema: StructType) -> StructType:
    """Return a copy of ``schema`` with ``delivery_key`` appended."""
    return StructType(list(schema)).add("delivery_key", "string")


def get_rejects_key(schema: StructType) -> str:
    """Return the placeholder delivery key for keyless rows of ``schema``."""
    return f"{REJECTED_KEY}-{schema_id(schema)}"


@dataclass(frozen=True)
class TypedTable:
    """One entity's typed rows in the lake at ``root``."""

    spark: SparkSession
    root: str
    home: str

    @classmethod
    def of(
        cls, spark: SparkSession, root: str, source: str, entity: str, nid: int | None
    ) -> TypedTable:
        """Return the table owned by ``nid``, or else the first table with these names that no other entity owns."""
        if nid is not None and (
            location := folders.read_json_file(
                spark, _location_metadata_path(root, nid)
            )
        ):
            return cls(spark, root, location)
        base_path = f"{folders.folder_name(source)}/{folders.folder_name(entity)}"
        candidates = (
            cls(spark, root, f"{base_path}+{suffix}".removesuffix("+1"))
            for suffix in count(1)
        )
        return next(table for table in candidates if table.owner() in (None, nid))

    @staticmethod
    def any_claimed(spark: SparkSession, root: str) -> bool:
        """Return whether any registered entity owns a table in the lake."""
        return folders.exists(spark, f"{root}/{_SCHEMA_REGISTRY_FOLDER}/_homes")

    def owner(self) -> int | None:
        """Return the nid of the entity that owns this table, if any."""
        return folders.read_json_file(self.spark, self._owner_note)

    def claim(self, nid: int | None) -> None:
        """Record entity ``nid`` as the owner of this table and its existing data. No-op for unregistered entities."""
        for path, content in {
            self._owner_note: nid,
            _location_metadata_path(self.root, nid): self.home,
        }.items():
            if nid is not None and not folders.exists(self.spark, path):
                folders.write_json_file(self.spark, path, content)

    def settle_format(self, name: str, schema: StructType) -> None:
        """Set a new table's format to ``name``. Raises ``ValueError`` if it conflicts with the table or ``schema``."""
        requested = {
            "format": name,
            "columns": [column.lower() for column in schema.names],
        }
        layout = self._text_layout()
        current_format = layout["format"] if layout else DEFAULT_FORMAT
        if name != current_format and (
            layout or self.is_packed() or folders.exists(self.spark, self.folder())
        ):
            raise ValueError(
                f"The entity's format is {name}, but its deliveries are stored as {current_format}"
            )
        if get_table_format(name, len(schema)) is PARQUET:
            return
        if unsupported := [
            field.name for field in schema if not _is_text_serializable(field)
        ]:
            raise ValueError(
                f"{name} cannot hold the binary or nested columns {', '.join(unsupported)}"
            )
        if not layout:
            folders.write_json_file(self.spark, self._format_note, requested)
        elif layout != requested:
            raise ValueError(
                f"The deliveries are stored as text with the columns {','.join(layout['columns'])}"
            )

    def settle_packing(self) -> None:
        """Mark a new table as packed. Raises ``ValueError`` if it already has per-delivery folders."""
        if not self.is_packed():
            if folders.exists(self.spark, self.folder()):
                raise ValueError(
                    "The entity has a folder per delivery and cannot be packed; allow more max_folders"
                )
            folders.write_json_file(self.spark, self._packing_note, True)

    def is_packed(self) -> bool:
        """Return whether deliveries share files. If so, the zone folders contain only keyless rows."""
        return folders.exists(self.spark, self._packing_note)

    def stored_as(self) -> StorageFormat:
        """Return the storage format used by all zones."""
        layout = self._text_layout()
        return (
            get_table_format(layout["format"], len(layout["columns"]))
            if layout
            else PARQUET
        )

    def folder(self, area: str = "tables") -> str:
        """Return this table's path in the given area of the lake."""
        return f"{self.root}/{area}/{self.home}"

    def zone(self, zone: str) -> str:
        """Return the path of the good, quarantine or archive zone."""
        return f"{self.folder()}/lake_zone={zone}"

    def register(self, schema: StructType) -> None:
        """Add ``schema`` to the schema registry unless it is already registered."""
        registered = self._schema_notes()
        if schema_id(schema) not in registered:
            path = f"{self.folder(_SCHEMA_REGISTRY_FOLDER)}/{len(registered):06d}-{schema_id(schema)}.json"
            folders.write_json_file(self.spark, path, schema.jsonValue())

    def schemas(self) -> dict[str, StructType]:
        """Return the registered schemas by id, oldest first."""
        schema_files = self._schema_notes().items()
        return {
            name: StructType.fromJson(folders.read_json_file(self.spark, path))
            for name, path in schema_files
        }

    def read(self, schema: StructType, zone: str = GOOD) -> DataFrame:
        """Read the columns in ``schema`` plus ``delivery_key``. No delivery may store them with a wider type."""
        layout = self._text_layout()
        if not layout:
            return PARQUET.read(
                self.spark, self.zone(zone), add_delivery_key_field(schema)
            )
        scan_schema = add_delivery_key_field(
            _build_positional_schema(schema, layout["columns"])
        )
        return align_to_schema(
            self.stored_as().read(self.spark, self.zone(zone), scan_schema),
            add_delivery_key_field(schema),
        )

    def text_relation(self) -> str | None:
        """Register a session table over a text table's good rows and return its name, or ``None`` for Parquet.

        This is needed because Spark SQL cannot read the text files by path alone.
        """
        layout = self._text_layout()
        if not layout:
            return None
        name = f"stored_{hashlib.sha256(self.folder().encode()).hexdigest()[:16]}"
        schema = add_delivery_key_field(
            _build_positional_schema(
                merge_schemas(self.schemas().values()), layout["columns"]
            )
        )
        register_table(
            self.spark,
            name,
            self.zone(GOOD),
            schema,
            self.stored_as(),
            ["delivery_key"],
        )
        self.spark.catalog.recoverPartitions(name)
        return name

    def read_all(self, ledger: DataFrame, zone: str = GOOD) -> DataFrame:
        """Read ``zone`` with the merged schema: every column ever stored, cast to its widest type.

        A single scan is enough unless a column changed type. In that case each schema is scanned
        separately, pruned to the key ranges that ``ledger`` records for it.
        """
        schemas = self.schemas() or {
            "": self.spark.read.parquet(self.zone(zone)).drop("delivery_key").schema
        }
        merged_schema = merge_schemas(schemas.values())
        column_types = {
            (field.name.lower(), field.dataType.simpleString())
            for s in schemas.values()
            for field in s
        }
        if len(column_types) == len(merged_schema):
            return self.read(merged_schema, zone)
        filters = {
            name: [F.col("delivery_key") == get_rejects_key(schema)]
            for name, schema in schemas.items()
        }
        for name, in_range in self._key_ranges(ledger):
            filters[name].append(in_range)
        scans = [
            self.read(schema, zone).where(reduce(operator.or_, filters[name]))
            for name, schema in schemas.items()
        ]
        return reduce(
            DataFrame.union,
            [
                align_to_schema(scan, add_delivery_key_field(merged_schema))
                for scan in scans
            ],
        )

    def has_keyless(self, schema: StructType) -> bool:
        """Return whether the quarantine zone contains keyless rows of ``schema``."""
        return folders.exists(self.spark, self._rejects(QUARANTINE, schema))

    def keyless(self, schema: StructType, zone: str = QUARANTINE) -> DataFrame:
        """Read the keyless rows of ``schema`` in ``zone``, with their placeholder ``delivery_key``."""
        rows = self.stored_as().read(self.spark, self._rejects(zone, schema), schema)
        return rows.withColumn("delivery_key", F.lit(get_rejects_key(schema)))

    def add_keyless(self, rows: DataFrame, zone: str = QUARANTINE) -> None:
        """Append the keyless ``rows`` that are missing from ``zone``, using ``EXCEPT ALL`` semantics.

        If a row occurs three times in the input and is already stored twice, one copy is appended.
        """

        def with_row_hash(df: DataFrame) -> DataFrame:
            return df.select(row_hash(df).alias("hash"), F.struct("*").alias("row"))

        folder = self._rejects(zone, rows.schema)
        storage_format = self.stored_as()
        incoming = with_row_hash(rows)
        existing = with_row_hash(storage_format.read(self.spark, folder, rows.schema))
        missing, n_missing = materialize_counted(
            incoming.select("hash").exceptAll(existing.select("hash"))
        )
        if n_missing:
            new_rows = lookup_join(
                missing, incoming.dropDuplicates(["hash"]), ["hash"]
            ).select("row.*")
            storage_format.writer(new_rows).save(folder, mode="append")
            self.register(rows.schema)

    def _key_ranges(self, ledger: DataFrame) -> list[tuple[str, Column]]:
        """Return a (schema id, key predicate) pair for each range of consecutive deliveries with the same schema.

        Collects one row per schema change to the driver.
        """
        key = F.col("delivery_key")
        stored = ledger.where(
            (F.col("stored_in") == self.home) & F.isnotnull("schema_id")
        )
        order_by = ["last_upd_time", "order_version"]
        current = latest(
            stored.select(key, "schema_id", *order_by), ["delivery_key"], order_by
        )
        lagged = with_previous_value(
            current,
            [],
            ["delivery_key"],
            F.col("schema_id"),
            "before",
            block=key.substr(1, 8),
        )
        starts = sorted(
            lagged.where("before IS DISTINCT FROM schema_id")
            .select(key, "schema_id")
            .collect()
        )
        ends = [start for start, _ in starts[1:]] + [REJECTED_KEY]
        return [
            (name, (key >= start) & (key < end))
            for (start, name), end in zip(starts, ends)
        ]

    def _schema_notes(self) -> dict[str, str]:
        folder = self.folder(_SCHEMA_REGISTRY_FOLDER)
        names = [
            name
            for name in folders.children(self.spark, folder)
            if name[0].isdigit() and name.endswith(".json")
        ]
        return {
            name.removesuffix(".json").partition("-")[2]: f"{folder}/{name}"
            for name in names
        }

    def _rejects(self, zone: str, schema: StructType) -> str:
        return f"{self.zone(zone)}/delivery_key={get_rejects_key(schema)}"

    def _text_layout(self) -> dict | None:
        return folders.read_json_file(self.spark, self._format_note)

    @property
    def _format_note(self) -> str:
        return f"{self.folder(_SCHEMA_REGISTRY_FOLDER)}/_format.json"

    @property
    def _packing_note(self) -> str:
        return f"{self.folder(_SCHEMA_REGISTRY_FOLDER)}/_packed.json"

    @property
    def _owner_note(self) -> str:
        return f"{self.folder(_SCHEMA_REGISTRY_FOLDER)}/_owner.json"


def _location_metadata_path(root: str, nid: int | None) -> str:
    return f"{root}/{_SCHEMA_REGISTRY_FOLDER}/_homes/{nid}.json"


def _is_text_serializable(field: StructField) -> bool:
    return isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, BinaryType
    )


def _build_positional_schema(schema: StructType, columns: list[str]) -> StructType:
    """Build a schema for a text file's ``columns`` in order, using types from ``schema`` and defaulting to string."""
    fields_by_name = {
        field.name.lower(): StructField(field.name, field.dataType) for field in schema
    }
    return StructType(
        [fields_by_name.get(name, StructField(name, StringType())) for name in columns]
    )
