"""Validate landed lines using entity properties: manifests, framing, delimiters, cleaning and field rules."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.delimited import TextFormat
from lakeintake.functions.digests import content_digest
from lakeintake.functions.text import matches, regex_literal
from lakeintake.operators import feed_settings, framing, ledger, manifests, records
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.properties import filter_by_scope
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, FILE_KEY_COLUMNS, LINE_KEY_COLUMNS
from lakeintake.sources.tables import Catalog

TRAILER_MISMATCH_MESSAGE = "A trailer misses its pattern"
FIXED_LENGTH_MESSAGE = "Records of a fixed length cannot be loaded as delimited text"
# Name prefixes of all properties that affect line validation.
RULE_PREFIXES = ("dataset.", "default.field.", "header.", "record.", "trailer.")
# In the landing zone, a delimiter or quote must be a character that cannot appear in a number or word.
_SYNTAX_CHAR_PATTERN = r"[^\p{L}\p{N}.-]"
_SYNTAX_COLUMNS = ("delimiter", "quote", "trailing_delimiter")
_MAX_LIMIT = 999_999_999


def compute_rule_digests(catalog: Catalog, with_properties: bool) -> DataFrame:
    """Compute a ``rules`` digest per entity from its layout and, optionally, its entity and source rule properties."""
    rule_hashes = catalog.fields.selectExpr(
        "entity_nid", "xxhash64(nid, sname, data_type, field_position) AS rule"
    )
    if with_properties:
        is_rule = F.col("prop_name").rlike(
            f"^(?:{'|'.join(map(regex_literal, RULE_PREFIXES))})"
        )
        rule_props = catalog.properties.where(is_rule)
        entity_sources = catalog.entities.selectExpr("nid entity_nid", "source_nid")
        for scope, scoped_props in enumerate(
            [
                filter_by_scope(rule_props, "entity"),
                entity_sources.join(
                    filter_by_scope(rule_props, "source"), "source_nid"
                ),
            ]
        ):
            rule_hashes = rule_hashes.union(
                scoped_props.select(
                    "entity_nid", F.xxhash64("prop_name", "prop_value", F.lit(scope))
                )
            )
    return rule_hashes.groupBy("entity_nid").agg(
        content_digest(F.col("rule")).alias("rules")
    )


def resolve_entity_formats(
    catalog: Catalog, entities: DataFrame, default_format: TextFormat
) -> DataFrame:
    """Resolve each entity's record settings, falling back to ``default_format``, and any ``problem`` blocking a line-based load."""
    defaults = {
        "delimiter": default_format.delimiter,
        "open_quote": default_format.quote,
        "trailing_delimiter": str(default_format.trailing_delimiter).lower(),
        "max_bytes": str(default_format.max_record_bytes),
        "fixed_bytes": "0",
    }
    overrides = {
        name: feed_settings.SETTINGS[name]._replace(default=value)
        for name, value in defaults.items()
    }
    problem = (
        F.when(F.isnotnull("problem"), F.col("problem"))
        .when(F.col("fixed_bytes") != "0", FIXED_LENGTH_MESSAGE)
        .when(
            F.expr("open_quote != close_quote"),
            "Files with two different quotes must be loaded as feeds",
        )
        .when(
            ~matches(F.concat("delimiter", "open_quote"), _SYNTAX_CHAR_PATTERN * 2),
            "Files with such marks must be loaded as feeds",
        )
    )
    resolved = feed_settings.resolve_settings(
        catalog, entities, feed_settings.RECORD_SETTINGS | overrides
    )
    formats = resolved.withColumns({"problem": problem, "quote": F.col("open_quote")})
    return formats.select(
        "entity_nid",
        *_SYNTAX_COLUMNS,
        "min_bytes",
        "max_bytes",
        "record_regex",
        "problem",
    )


def label_file_parts(
    lines: DataFrame, catalog: Catalog, text_format: TextFormat
) -> DataFrame:
    """Label lines with ``framing.split_parts``, using ``unlisted`` for files absent from their delivery's manifests.

    A delivery without a manifest has no unlisted files.
    """
    entries = manifests.parse_manifest_entries(lines).select(*FILE_KEY_COLUMNS)
    files = (
        records.filter_data_lines(lines, text_format)
        .select(*FILE_KEY_COLUMNS)
        .distinct()
    )
    unlisted = files.join(entries, DELIVERY_KEY_COLUMNS, "left_semi").join(
        entries, FILE_KEY_COLUMNS, "left_anti"
    )
    parts = framing.split_parts(lines, catalog.properties, text_format)
    flagged = lookup_join(
        parts,
        unlisted.withColumn("left_out", F.lit("unlisted")),
        FILE_KEY_COLUMNS,
        "left",
    )
    return flagged.select(
        *LINE_KEY_COLUMNS, F.coalesce("left_out", "part").alias("part"), "line_text"
    )


def find_rejected_deliveries(
    deliveries: DataFrame, parts: DataFrame, formats: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the ``load_status`` and ``info_message`` of the ``deliveries`` that cannot be loaded.

    A delivery is rejected if its entity has a ``problem`` in ``formats``, or if a header or trailer
    in ``parts`` does not match its pattern.
    """
    invalid_files = framing.summarize_parts(parts, catalog.properties).where(
        "NOT header_ok OR NOT trailer_ok"
    )
    mismatch = F.when(
        F.bool_or(~F.col("header_ok")), ledger.HEADER_MISMATCH_MESSAGE
    ).otherwise(TRAILER_MISMATCH_MESSAGE)
    return (
        lookup_join(
            deliveries.select(*DELIVERY_KEY_COLUMNS),
            formats.select("entity_nid", "problem"),
            ["entity_nid"],
        )
        .join(
            invalid_files.groupBy(*DELIVERY_KEY_COLUMNS).agg(
                mismatch.alias("mismatch")
            ),
            DELIVERY_KEY_COLUMNS,
            "left",
        )
        .select(
            *DELIVERY_KEY_COLUMNS,
            F.coalesce("problem", "mismatch").alias("info_message"),
        )
        .dropna()
        .withColumn("load_status", ledger.status_from_error(F.col("info_message")))
    )


def validate_records(
    parts: DataFrame,
    should_validate: Column,
    formats: DataFrame,
    catalog: Catalog,
    default_format: TextFormat,
) -> DataFrame:
    """Parse the output of ``label_file_parts`` and classify it with ``classify_parsed_lines``.

    Where ``should_validate`` is not true, every record is classified as ``good``.
    Entities with the same delimiter and quote settings share a query plan.
    """
    rules = formats.where("problem IS NULL").join(
        records.get_value_rules(catalog.properties), "entity_nid", "left"
    )
    parts_with_rules = lookup_join(parts, rules, ["entity_nid"])
    layouts = records.get_entity_layouts(
        catalog.fields, parts, default_format.max_fields
    )
    dialects = [
        row.asDict()
        for row in formats.where("problem IS NULL")
        .select(*_SYNTAX_COLUMNS)
        .distinct()
        .collect()
    ]

    def classify_for_dialect(dialect: dict) -> DataFrame:
        dialect_lines = reduce(
            DataFrame.where,
            [F.col(name) == value for name, value in dialect.items()],
            parts_with_rules,
        )
        parsed_lines = _parse_lines(
            dialect_lines,
            replace(default_format, max_record_bytes=_MAX_LIMIT, **dialect),
        )
        return classify_parsed_lines(
            parsed_lines, layouts, should_validate, should_validate
        )

    return reduce(DataFrame.union, map(classify_for_dialect, dialects or [{}]))


def classify_parsed_lines(
    parsed_lines: DataFrame,
    layouts: DataFrame,
    check_structure: Column,
    check_values: Column,
) -> DataFrame:
    """Classify lines against their entity's layout, returning the ``records.classify`` columns plus ``field_values``.

    ``layouts`` comes from ``records.get_entity_layouts``. ``parsed_lines`` must include ``framing``,
    ``flaw``, ``field_values`` and the columns from ``records.get_value_rules``.
    The reason for an ``ugly`` record is the first rule violated by its first invalid field.
    """

    def find_first_violation(value: Column, data_type: Column) -> Column:
        return F.coalesce(
            *[
                F.when(is_violated, rule)
                for rule, is_violated in records.build_violation_checks(
                    value, data_type
                ).items()
            ]
        )

    structural_error = F.coalesce(
        "flaw", F.when(F.isnull("field_types"), "field_count")
    )
    violations = F.when(
        check_values & F.isnull("flaw"),
        F.zip_with("field_values", "field_types", find_first_violation),
    )
    return (
        records.with_layout(parsed_lines, "field_values", layouts, "left")
        .withColumn("flaw", F.when(check_structure, structural_error))
        .withColumn("broken", violations)
        .withColumn(
            "reason", F.expr("coalesce(framing, flaw, get(array_compact(broken), 0))")
        )
        .selectExpr(
            *LINE_KEY_COLUMNS,
            "line_text",
            """CASE WHEN framing IS NOT NULL THEN 'chaff' WHEN flaw IS NOT NULL THEN 'bad'
                    WHEN reason IS NOT NULL THEN 'ugly' ELSE 'good' END AS record_class""",
            "reason",
            "coalesce(filter(field_names, (name, place) -> broken[place] IS NOT NULL), array()) AS unfit_fields",
            "field_values",
        )
    )


def _parse_lines(parts: DataFrame, text_format: TextFormat) -> DataFrame:
    line, part = F.col("line_text"), F.col("part")
    has_valid_size = F.octet_length(line).between(
        F.col("min_bytes"), F.col("max_bytes")
    )
    is_parseable = (
        F.isnull("framing") & has_valid_size & text_format.is_well_formed(line)
    )
    cleaned = F.transform(
        F.transform(text_format.fields(line), records.trimmed), records.unless_marker
    )
    structural_error = text_format.flaw(line).when(
        F.regexp_instr(line, F.col("record_regex")) == 0, "pattern"
    )
    return (
        parts.withColumn(
            "framing",
            F.when(part != "body", part).otherwise(
                text_format.framing(F.lit(None), line)
            ),
        )
        .withColumn("field_values", F.when(is_parseable, cleaned))
        .withColumn(
            "flaw",
            F.when(~has_valid_size, "size").otherwise(
                structural_error.when(F.isnull("field_values"), "quoting")
            ),
        )
    )
