"""Storage for records loaded from feeds, partitioned as ``STORED_FORMAT/entity_nid=N/delivery_key=K/``.

A single job writes all entities that share a format, even though their schemas differ. In Parquet, a record
is an array of *cells*: structs with one member per data type, where only the member for the field's type is set.
In text formats, a record is a plain delimited line that any reader of that format can parse.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import (
    SPARK_TYPES,
    VALUE_PATTERNS,
    is_valid_for_type,
    cast_to_spark_type,
)
from lakeintake.functions.text import matches
from lakeintake.schemas import DELIVERY_KEY_COLUMNS
from lakeintake.sources.formats import (
    PARQUET,
    STORAGE_FORMATS,
    TEXT_ROWS_PER_FILE,
    StorageFormat,
)

_KEY_SCHEMA = "entity_nid bigint, delivery_key string"
_CELL_FIELDS = ", ".join(
    f"{name}: {spark_type}"
    for name, spark_type in (SPARK_TYPES | {"STRING": "string"}).items()
)
TYPED_SCHEMA = f"file_name string, line_no bigint, cells array<struct<{_CELL_FIELDS}>>, {_KEY_SCHEMA}"
_LINE_FORMAT = StorageFormat("text", {"maxRecordsPerFile": str(TEXT_ROWS_PER_FILE)})


@dataclass(frozen=True)
class FeedStore:
    """Reads and writes feed records under the ``root`` folder."""

    spark: SparkSession
    root: str

    def folder(self, format_name: str) -> str:
        """Return the folder that holds records in the given storage format."""
        return f"{self.root}/{format_name}"

    def write(self, records: DataFrame, format_name: str) -> None:
        """Overwrite the deliveries in ``records`` in the given format. Requires ``field_values`` and ``field_types``."""
        if STORAGE_FORMATS[format_name] is PARQUET:
            cells = F.zip_with("field_values", "field_types", _to_typed_cell).alias(
                "cells"
            )
            storage_format = PARQUET
            df = records.select(*DELIVERY_KEY_COLUMNS, "file_name", "line_no", cells)
        else:
            line = F.array_join(
                F.transform("field_values", _quote_value),
                STORAGE_FORMATS[format_name].options["sep"],
            )
            storage_format = _LINE_FORMAT
            df = records.select(*DELIVERY_KEY_COLUMNS, line.alias("value"))
        storage_format.write_partitions(
            df, self.folder(format_name), DELIVERY_KEY_COLUMNS
        )

    def empty(self, deliveries: DataFrame, format_name: str) -> None:
        """Truncate the partitions for ``deliveries`` in the given format."""
        storage_format = (
            PARQUET if STORAGE_FORMATS[format_name] is PARQUET else _LINE_FORMAT
        )
        storage_format.empty_partitions(
            deliveries.select(*DELIVERY_KEY_COLUMNS), self.folder(format_name)
        )

    def values(self, num_fields: int) -> DataFrame:
        """Return each record's ``stored_format`` and first ``num_fields`` ``field_values`` as strings, padded with nulls."""
        column_names = [f"value_{index}" for index in range(num_fields)]

        def read_format(format_name: str) -> DataFrame:
            storage_format = STORAGE_FORMATS[format_name]
            folder = self.folder(format_name)
            if storage_format is PARQUET:
                df = PARQUET.read(self.spark, folder, TYPED_SCHEMA)
                field_values = F.transform(
                    F.sequence(F.lit(0), F.lit(num_fields - 1)),
                    lambda i: _text(F.get("cells", i)),
                )
            else:
                df = storage_format.read(
                    self.spark,
                    folder,
                    f"{' string, '.join(column_names)} string, {_KEY_SCHEMA}",
                )
                field_values = F.array(*column_names)
            return df.select(
                *DELIVERY_KEY_COLUMNS,
                F.lit(format_name).alias("stored_format"),
                field_values.alias("field_values"),
            )

        return reduce(DataFrame.union, map(read_format, STORAGE_FORMATS))


def _to_typed_cell(value: Column, data_type: Column) -> Column:
    """Build a typed cell. Values invalid for their type, possible only in unvalidated loads, are stored as strings."""
    typed_fields = [
        F.when(
            (data_type == name) & matches(value, VALUE_PATTERNS[name]),
            cast_to_spark_type(value, name),
        ).alias(name)
        for name in SPARK_TYPES
    ]
    is_typed = data_type.isin(*SPARK_TYPES) & is_valid_for_type(value, data_type)
    return F.struct(
        *typed_fields, F.when(is_typed, None).otherwise(value).alias("STRING")
    )


def _text(cell: Column) -> Column:
    return F.coalesce(
        cell["STRING"], *[cell[name].cast("string") for name in SPARK_TYPES]
    )


def _quote_value(value: Column) -> Column:
    return F.concat_ws(
        "", F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
    )
