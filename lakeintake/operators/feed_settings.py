"""Resolve file naming and format settings for raw files into one typed row per entity.

A *setting* comes from the entity's property, then its source's property, then a default. Raw file
operators join these rows to the data, so a single job can process entities with any number of formats.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.text import (
    checked_regex,
    matches,
    regex_with_group,
    parse_integer,
)
from lakeintake.functions.times import TIME_FORMATS
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.properties import SOURCE_QUERY, filter_by_scope
from lakeintake.sources.tables import Catalog

# Accepted setting values and what they map to.
CHARSETS = {
    "UTF_8": "UTF-8",
    "UTF_16LE": "UTF-16LE",
    "UTF_16BE": "UTF-16BE",
    "ISO_8859_1": "ISO-8859-1",
}
TERMINATORS = {r"\r\n": "\r\n", r"\n": "\n", r"\r": "\r"}
FROM_NAME, FROM_MANIFEST = METHODS = ("FILENAME_REGEX", "MANIFEST_REGEX")


class Setting(NamedTuple):
    """A property name, its default value and its parser. The parser returns null for invalid input."""

    name: str
    default: str | None = None
    read: Callable[[Column], Column] = lambda text: text


def _make_choice_parser(
    choices: Mapping[str, str] | tuple[str, ...],
) -> Callable[[Column], Column]:
    value_by_choice = (
        choices if isinstance(choices, Mapping) else dict(zip(choices, choices))
    )
    return lambda text: F.coalesce(
        *[F.when(text == choice, value) for choice, value in value_by_choice.items()]
    )


def _parse_character(text: Column) -> Column:
    """Parse a literal character, ``\\t`` or a three-digit octal escape. Spaces and line breaks return null."""
    code_unit = F.unhex(F.lpad(F.conv(text.substr(2, 3), 8, 16), 4, "0"))
    character = F.when(text == r"\t", "\t").when(
        matches(text, r"\\[0-7]{3}"), F.decode(code_unit, "UTF-16BE")
    )
    return F.nullif(
        F.regexp_extract(character.otherwise(text), r"\A[^ \r\n]\z", 0), F.lit("")
    )


def _parse_count(text: Column) -> Column:
    return parse_integer(text, 9)


def _parse_flag(text: Column) -> Column:
    return text == "true"


RECORD_SETTINGS = {
    "charset": Setting("record.characterset", "UTF_8", _make_choice_parser(CHARSETS)),
    "delimiter": Setting("record.field.delimiter", ",", _parse_character),
    "open_quote": Setting("record.open.quote", '"', _parse_character),
    "close_quote": Setting("record.close.quote", None, _parse_character),
    "terminator": Setting(
        "record.record.terminator", r"\r\n", _make_choice_parser(TERMINATORS)
    ),
    "trailing_delimiter": Setting(
        "record.last.field.has.delimiter", "false", _parse_flag
    ),
    "max_bytes": Setting("record.max.byte.count", "262144", _parse_count),
    "min_bytes": Setting("record.min.byte.count", "1", _parse_count),
    "record_regex": Setting("record.validation.regex", None, checked_regex),
}
SETTINGS = RECORD_SETTINGS | {
    "header_bytes": Setting("header.byte.count", "0", _parse_count),
    "header_lines": Setting("header.line.count", "1", _parse_count),
    "header_records": Setting("header.record.count", "0", _parse_count),
    "header_pattern": Setting("header.validation.pattern"),
    "header_is_regex": Setting("header.validation.pattern.is.regex"),
    "names_in_header": Setting("header.defines.field.names", "false", _parse_flag),
    "trailer_bytes": Setting("trailer.byte.count", "0", _parse_count),
    "trailer_lines": Setting("trailer.line.count", "0", _parse_count),
    "trailer_records": Setting("trailer.record.count", "0", _parse_count),
    "trailer_pattern": Setting("trailer.validation.pattern"),
    "trailer_is_regex": Setting("trailer.validation.pattern.is.regex"),
    "fixed_bytes": Setting("record.fixed.byte.count", "0"),
    "file_glob": Setting(SOURCE_QUERY, "*"),
    "manifest_glob": Setting("dataset.manifest.file.glob"),
    "count_method": Setting(
        "dataset.expected.record.count.extraction.method",
        None,
        _make_choice_parser(METHODS),
    ),
    "count_regex": Setting(
        "dataset.expected.record.count.extraction.argument", None, regex_with_group
    ),
    "time_method": Setting(
        "dataset.date.time.extraction.method", None, _make_choice_parser(METHODS)
    ),
    "time_regex": Setting(
        "dataset.date.time.extraction.argument", None, regex_with_group
    ),
    "time_layout": Setting(
        "dataset.date.time.pattern",
        "yyyyMMddHHmmss",
        _make_choice_parser(tuple(TIME_FORMATS)),
    ),
}


def resolve_settings(
    catalog: Catalog,
    entities: DataFrame,
    setting_specs: Mapping[str, Setting] = SETTINGS,
) -> DataFrame:
    """Return one column per requested setting for each ``entity_nid`` in ``entities``, even if not in the catalog.

    ``problem`` identifies the invalid setting and is null when all of an entity's settings are valid.
    """

    def build_property_map(scope: str) -> DataFrame:
        scoped_props = filter_by_scope(catalog.properties, scope).where(
            F.col("prop_name").isin([s.name for s in setting_specs.values()])
        )
        deduplicated = scoped_props.groupBy(f"{scope}_nid", "prop_name").agg(
            F.max("prop_value").alias("prop_value")
        )
        property_map = F.map_from_entries(
            F.collect_list(F.struct("prop_name", "prop_value"))
        )
        return deduplicated.groupBy(f"{scope}_nid").agg(
            property_map.alias(f"of_{scope}")
        )

    entity_sources = catalog.entities.selectExpr("nid AS entity_nid", "source_nid")
    requested_entities = (
        entities.select("entity_nid")
        .distinct()
        .join(entity_sources, "entity_nid", "left")
    )
    raw_values = [
        F.coalesce(
            F.col("of_entity")[name], F.col("of_source")[name], F.lit(default)
        ).alias(f"{column}_text")
        for column, (name, default, _) in setting_specs.items()
    ]
    parse_errors = [
        F.when(
            F.isnull(column),
            F.concat(F.lit(f"The setting {setting.name} cannot be "), f"{column}_text"),
        )
        for column, setting in setting_specs.items()
    ]
    delimiter_error = F.when(
        F.expr("delimiter IN (open_quote, close_quote)"),
        "The delimiter cannot be a quote",
    )
    return (
        lookup_join(
            requested_entities.join(build_property_map("entity"), "entity_nid", "left"),
            build_property_map("source"),
            ["source_nid"],
            "left",
        )
        .select("entity_nid", F.inline(F.array(F.struct(*raw_values))))
        .withColumns(
            {
                column: setting.read(F.col(f"{column}_text"))
                for column, setting in setting_specs.items()
            }
        )
        .withColumn("problem", F.coalesce(*parse_errors, delimiter_error))
        .withColumn("close_quote", F.coalesce("close_quote", "open_quote"))
        .select("entity_nid", *setting_specs, "problem")
    )
