"""Validation and casting of string values for the catalog's data types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
)

from lakeintake.functions.text import matches
from lakeintake.functions.times import date_pattern

NUMERIC_TYPES = ("INTEGER", "DECIMAL")
DECIMAL_TYPE = "decimal(20,2)"

SPARK_TYPES = {
    "INTEGER": "bigint",
    "DECIMAL": DECIMAL_TYPE,
    "DATE": "date",
    "BOOLEAN": "boolean",
}

# Validation regex for each type. Unlisted types accept any string.
VALUE_PATTERNS = {
    "INTEGER": "-?[0-9]{1,18}+",
    "DECIMAL": r"-?[0-9]{1,18}+(?:\.[0-9]{1,2})?",
    "DATE": date_pattern("-"),
    "BOOLEAN": "true|false",
}


def is_valid_for_type(value: Column, data_type: Column) -> Column:
    """Check whether ``value`` is valid for ``data_type``. Null is always valid; unknown types accept any value."""
    is_valid = F.when(value.isNull(), True)
    for name, pattern in VALUE_PATTERNS.items():
        is_valid = is_valid.when(data_type == name, matches(value, pattern))
    return is_valid.otherwise(True)


def parse_number(
    value: Column, data_type: Column, target_type: str = DECIMAL_TYPE
) -> Column:
    """Parse ``value`` as a number. Return null unless ``data_type`` is numeric and the value is valid for it."""
    is_integer, is_decimal = (
        (data_type == name) & matches(value, VALUE_PATTERNS[name])
        for name in NUMERIC_TYPES
    )
    return F.when(is_integer | is_decimal, value.try_cast(target_type))


def cast_to_spark_type(value: Column, data_type: str | None) -> Column:
    """Cast a valid ``data_type`` value to the corresponding Spark type."""
    return value.try_cast(SPARK_TYPES.get(data_type, "string"))


def to_catalog_type(spark_type: DataType) -> str:
    """Return the catalog type name for a Spark type."""
    for type_class, name in (
        (IntegralType, "INTEGER"),
        (FractionalType, "DECIMAL"),
        (DateType, "DATE"),
        (BooleanType, "BOOLEAN"),
    ):
        if isinstance(spark_type, type_class):
            return name
    return "STRING"
