"""Helpers for building and inspecting small test tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeintake.schemas import SCHEMAS
from lakeintake.sources.tables import Catalog, empty_table

DELIVERY_KEY = "20240101000000"


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts; missing columns are null. ``schema`` is DDL or a known table name."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    if not records:
        return empty_table(spark, struct_type)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_catalog(spark: SparkSession, **tables: Iterable) -> Catalog:
    """Build a catalog from the given rows; unspecified tables are empty."""
    return Catalog(lambda name: table(spark, name, tables.get(name, [])))


def populate_catalog(lake, **tables: Iterable) -> Catalog:
    """Commit rows to a lake's catalog tables."""
    return lake.commit(
        **{name: table(lake.spark, name, rows) for name, rows in tables.items()}
    )


def layout(entity_nid: int, **field_types: str | None) -> list[dict]:
    """Build an entity's field rows. Each nid is ``entity_nid * 100`` plus the field's 1-based position."""
    return [
        {
            "nid": entity_nid * 100 + position,
            "entity_nid": entity_nid,
            "sname": name,
            "data_type": data_type,
            "field_position": position,
        }
        for position, (name, data_type) in enumerate(field_types.items(), start=1)
    ]


def make_landed_lines(
    *lines: str,
    entity: int = 1,
    key: str = DELIVERY_KEY,
    name: str = "a.csv",
    first: int = 1,
) -> list[tuple]:
    """Build one row per line of a file in the landing zone."""
    return [
        (entity, key, name, line_no, line)
        for line_no, line in enumerate(lines, start=first)
    ]


def make_property_rows(
    entity_nid: int, properties: Mapping[str, str | None]
) -> list[tuple]:
    """Build an entity's property rows."""
    return [(entity_nid, "entity", name, value) for name, value in properties.items()]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=_nulls_first)


def _nulls_first(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (True, [_nulls_first(item) for item in value])
    return (value is not None, value)


def list_data_files(lake, *path_parts: str) -> set[Path]:
    """Recursively list the data and log files in a lake or one of its folders."""
    folder = Path(lake.path(*path_parts).removeprefix("file:"))
    return {*folder.rglob("part-*"), *folder.rglob("log_*.gz")}
