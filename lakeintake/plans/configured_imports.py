"""Config-driven imports that read all their options and their high-water mark from entity properties."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import properties
from lakeintake.operators.properties import ImportOptions
from lakeintake.plans.catalog_updates import set_properties
from lakeintake.plans.imports import override_types
from lakeintake.plans.range_imports import RUN_COLUMN, ImportTarget
from lakeintake.runtime import run_in_parallel
from lakeintake.sources.database import DEFAULT_SPLITS, Database
from lakeintake.sources.formats import (
    PARQUET,
    StorageFormat,
    delimited_text,
    drop_row_delimiters,
)
from lakeintake.sources.lake import Lake
from lakeintake.sources.table_folder import TableFolder
from lakeintake.sources.tables import small_table

# Maps Java type names in configured overrides to Spark types. Other names are treated as Spark types.
JAVA_TYPES = {
    "String": "string",
    "Integer": "int",
    "Long": "bigint",
    "Float": "float",
    "Double": "double",
}


def import_as_configured(
    lake: Lake, origin: Database | TableFolder, entities: DataFrame, destination: str
) -> None:
    """Run the configured query for each ``entity_nid`` in ``entities`` against ``origin``, writing one folder per entity.

    An incremental import appends only rows above its high-water mark that no previous run has covered,
    so the mark can safely be rewound. The new marks are committed together after the rows are written.
    A failed import keeps its mark and does not block the others; all errors are raised at the end.
    """
    spark = lake.spark
    watermark_updates, errors = [], []

    def run_import(job: _EntityImport) -> None:
        try:
            if (watermark := job.run(origin)) is not None:
                watermark_updates.append(
                    {
                        "entity_nid": job.entity_nid,
                        "prop_name": properties.LAST_VALUE,
                        "prop_value": watermark,
                    }
                )
        except Exception as error:
            error.add_note(f"While importing the entity {job.entity_nid}")
            errors.append(error)

    run_in_parallel(
        spark,
        *[
            partial(run_import, job)
            for job in _collect_entity_imports(lake, entities, destination)
        ],
    )
    if watermark_updates:
        set_properties(
            lake, small_table(spark, watermark_updates, properties.SETTINGS_SCHEMA)
        )
    if errors:
        raise ExceptionGroup("Some imports failed", errors)


def read_imported_rows(lake: Lake, entity_nid: int, destination: str) -> DataFrame:
    """Read the rows written by an entity's completed imports. The entity must have been imported at least once."""
    return (
        ImportTarget(lake.spark, f"{destination}/{entity_nid}").rows().drop(RUN_COLUMN)
    )


@dataclass(frozen=True)
class _EntityImport:
    """Import job for a single entity."""

    entity_nid: int
    settings: Mapping[str, str]
    target: ImportTarget

    def run(self, origin: Database | TableFolder) -> str | None:
        """Import the rows and return the new high-water mark, or None if it needs no update."""
        options = self._options
        query = self._required(properties.IMPORT_QUERY)
        rows = origin.query(self.target.spark, query, options.mappers or DEFAULT_SPLITS)
        if not options.incremental_mode:
            self.target.add(
                self._shaped(rows), self._stored_as, replaces_all=not options.append
            )
            return None
        check_column = self._required(properties.CHECK_COLUMN)
        self.target.add_range(
            rows,
            check_column,
            (options.last_value, None),
            self._shaped,
            self._stored_as,
        )
        if not self.target.runs():
            self.target.add(self._shaped(rows.limit(0)), self._stored_as)
        return self.target.mark_beyond(rows, check_column, options.last_value)

    def _shaped(self, rows: DataFrame) -> DataFrame:
        spark_types = {
            name.lower(): JAVA_TYPES.get(type_name, type_name)
            for name, type_name in self._options.type_overrides.items()
        }
        rows = override_types(
            rows,
            {
                name: spark_types[name.lower()]
                for name in rows.columns
                if name.lower() in spark_types
            },
        )
        return drop_row_delimiters(rows) if self._options.drop_delimiters else rows

    @property
    def _options(self) -> ImportOptions:
        return ImportOptions.from_properties(self.settings)

    @property
    def _stored_as(self) -> StorageFormat:
        if self._options.as_parquet or self._options.layout == "PARQUET":
            return PARQUET
        escaped_delimiter = (self._options.field_terminator or ",").replace(r"\t", "\t")
        return delimited_text(
            re.sub(
                r"\\([0-7]{3})",
                lambda octal_match: chr(int(octal_match[1], 8)),
                escaped_delimiter,
            )
        )

    def _required(self, name: str) -> str:
        if name not in self.settings:
            raise ValueError(f"The property {name} is not set")
        return self.settings[name]


def _collect_entity_imports(
    lake: Lake, entities: DataFrame, destination: str
) -> list[_EntityImport]:
    """Build one import per entity. Settings are collected to the driver because each entity needs its own Spark job."""
    entity_properties = properties.filter_by_scope(
        lake.catalog().properties, "entity"
    ).where("prop_value IS NOT NULL")
    entity_properties = entity_properties.where(
        F.col("prop_name").isin(*properties.IMPORT_PROPERTIES)
    )
    settings_agg = F.collect_list(
        F.when(F.isnotnull("prop_name"), F.struct("prop_name", "prop_value"))
    )
    entity_settings = (
        entities.select("entity_nid")
        .distinct()
        .join(entity_properties, "entity_nid", "left")
    )
    return [
        _EntityImport(
            entity_nid,
            dict(settings),
            ImportTarget(lake.spark, f"{destination}/{entity_nid}"),
        )
        for entity_nid, settings in entity_settings.groupBy("entity_nid")
        .agg(settings_agg)
        .collect()
    ]
