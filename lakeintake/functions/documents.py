"""Strict parsing of JSON documents.

By default, ``from_json`` ignores content after the first value, accepts single quotes and
coerces any value to a string when the schema asks for one. A loader must detect all three cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeintake.functions.times import parse_time

# Accepted JSON types for each supported field type, as reported by schema_of_variant.
_ACCEPTED_VARIANT_TYPES = {
    "string": "STRING",
    "timestamp_ntz": "STRING",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
}
_CORRUPT_RECORD_COLUMN = "_unreadable"


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one standard JSON object, optionally surrounded by whitespace."""

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    # Input that closes the wrapper array itself yields the same length with both suffixes.
    is_single_value = (wrapped_array_length("]") == 1) & (
        ~text.contains("]") | (wrapped_array_length(",0]") == 2)
    )
    # That check allows single quotes and unescaped control characters, so reparse text containing either.
    strict_parse = F.from_json(
        text,
        f"{_CORRUPT_RECORD_COLUMN} string",
        {
            "allowSingleQuotes": "false",
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        },
    )
    is_standard = (
        ~text.rlike(r"['\x00-\x1F]") | strict_parse[_CORRUPT_RECORD_COLUMN].isNull()
    )
    return F.coalesce(
        text.rlike(r"\A[ \t\r\n]*+\{") & is_single_value & is_standard, F.lit(False)
    )


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` using ``schema``, or return null if it is not a single JSON object."""
    return F.from_json(F.when(is_json_object(text), text), schema)


@dataclass(frozen=True)
class JsonField:
    """One member of a JSON message. A ``timestamp_ntz`` is written as ``yyyy-MM-dd HH:mm:ss``."""

    name: str
    data_type: str = "string"
    required: bool = False
    choices: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.data_type not in _ACCEPTED_VARIANT_TYPES:
            raise ValueError(
                f"Unknown member type {self.data_type!r}; use one of {sorted(_ACCEPTED_VARIANT_TYPES)}"
            )

    def value(self, variant: Column) -> Column:
        """Return the field's typed value, or null if it is missing, null or invalid."""
        if self.data_type == "timestamp_ntz":
            value = parse_time(variant.try_cast("string"))
        else:
            value = variant.try_cast(self.data_type)
        has_valid_type = F.schema_of_variant(variant).rlike(
            f"^(?:{_ACCEPTED_VARIANT_TYPES[self.data_type]})"
        )
        return F.when(
            (
                has_valid_type & value.isin(*self.choices)
                if self.choices
                else has_valid_type
            ),
            value,
        )

    def is_valid(self, variant: Column, value: Column) -> Column:
        """Check whether the field has a parsed ``value``, or is optional and either missing or null."""
        if self.required:
            return value.isNotNull()
        return value.isNotNull() | variant.isNull() | F.is_variant_null(variant)


def parse_json_fields(text: Column, fields: Sequence[JsonField]) -> Column:
    """Parse ``fields`` from ``text`` into a struct of variants, preserving their JSON types."""
    return parse_json_object(
        text, ", ".join(f"`{field.name}` variant" for field in fields)
    )
