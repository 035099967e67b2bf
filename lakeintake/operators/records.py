"""Parsing, cleaning and validating the lines of delimited files.

Each line is judged on its own, from its text and its entity's catalog rows, so a large dock
is never shuffled here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import is_valid_for_type
from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.functions.digests import line_digest
from lakeintake.functions.text import (
    checked_regex,
    empty_as_null,
    matches_rule,
    parse_integer,
)
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.properties import pivot_properties
from lakeintake.runtime import materialize_unless_small
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, LINE_KEY_COLUMNS

RECORD_CLASSES = ("good", "bad", "ugly", "chaff")
CLASS_COUNT_COLUMNS = [f"{name}_count" for name in RECORD_CLASSES]
# Layouts up to this width are also compiled into one pattern; wider ones are only checked value by value.
MAX_PATTERN_FIELDS = 250


def filter_data_lines(
    lines: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """The lines of the delimited files among all that landed."""
    return lines.where(F.col("file_name").endswith(text_format.file_suffix))


def is_record(text_format: TextFormat = QUOTED_CSV) -> Column:
    """Whether a line holds a record, as opposed to a header, a trailer or nothing."""
    return text_format.framing(F.col("line_no"), F.col("line_text")).isNull()


def filter_record_lines(
    lines: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """The lines of delimited files that hold a record, well formed or not."""
    return filter_data_lines(lines, text_format).where(is_record(text_format))


def count_records(lines: DataFrame, text_format: TextFormat = QUOTED_CSV) -> DataFrame:
    """The ``record_count``, ``order_size`` and ``content_digest`` of every delivery that has delimited files."""
    deliveries = filter_data_lines(lines, text_format).groupBy(*DELIVERY_KEY_COLUMNS)
    record_count = F.count_if(is_record(text_format)).alias("record_count")
    return deliveries.agg(
        record_count, order_size(text_format), line_digest().alias("content_digest")
    )


def order_size(text_format: TextFormat = QUOTED_CSV) -> Column:
    """The bytes of some lines with their terminators, as an aggregate."""
    return F.sum(
        F.octet_length("line_text") + len(text_format.terminator.encode())
    ).alias("order_size")


def parse_records(lines: DataFrame, text_format: TextFormat = QUOTED_CSV) -> DataFrame:
    """Every record with its ``field_values``, which are null if it is not well formed."""
    values = text_format.values(F.col("line_text"))
    return filter_record_lines(lines, text_format).withColumn("field_values", values)


def width(values: str) -> Column:
    """The length of an array, or -1 for null. Being never null, it gives joins no filter to push into the parse."""
    return F.coalesce(F.array_size(values), F.lit(-1))


def filter_by_entities(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of a catalog ``table`` that concerns the entities in ``rows``; usually a small part."""
    return lookup_join(
        table, rows.select("entity_nid").distinct(), ["entity_nid"], "left_semi"
    )


def get_entity_layouts(
    fields: DataFrame, rows: DataFrame, max_fields: int | None = QUOTED_CSV.max_fields
) -> DataFrame:
    """For each entity in ``rows``: its ``field_count``, ``field_nids``, ``field_names`` and ``field_types``.

    An entity with more than ``max_fields`` fields can match no line, so its lists are not built.
    """
    entities = rows.select("entity_nid").distinct()
    if max_fields:
        widths = fields.groupBy("entity_nid").count()
        entities = widths.where(F.col("count") <= max_fields).join(
            entities, "entity_nid"
        )
    in_order = F.expr(
        "sort_array(collect_list(struct(field_position, nid, sname, data_type))) AS layout"
    )
    return materialize_unless_small(
        lookup_join(fields, entities, ["entity_nid"], "left_semi")
        .groupBy("entity_nid")
        .agg(in_order)
        .selectExpr(
            "entity_nid",
            "size(layout) AS field_count",
            "layout.nid AS field_nids",
            "layout.sname AS field_names",
            "layout.data_type AS field_types",
        )
    )


def with_layout(
    rows: DataFrame, values: str, shapes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to its entity's row of ``layouts``, provided that the array ``values`` has as many fields.

    The width is part of the key, so no line is ever joined to lists that are longer than itself.
    """
    keyed = rows.withColumn("field_count", width(values))
    return lookup_join(
        keyed, shapes, ["entity_nid", "field_count"], how, hot_by=["entity_nid"]
    )


def classify(
    lines: DataFrame, fields: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """Every line of the delimited files with its ``record_class``, its ``reason`` and its ``unfit_fields``.

    *Chaff* holds no record. A *bad* record has the wrong size, encoding, pattern, quoting or number of
    fields. An *ugly* one has a value that does not fit its field's type. The rest are *good*.

    Most records are good, and one match against their layout's pattern proves it. Only the others
    are cut into values, to find out what is wrong with them.
    """
    line = F.col("line_text")
    shapes = get_entity_layouts(fields, lines, text_format.max_fields)
    patterns = shapes.where(F.col("field_count") <= MAX_PATTERN_FIELDS).select(
        "entity_nid",
        text_format.good_record_pattern(F.col("field_types")).alias("good_pattern"),
    )
    unfit = F.filter(
        "field_names",
        lambda _, place: ~is_valid_for_type(
            F.get("field_values", place), F.get("field_types", place)
        ),
    )
    closer_look = F.expr("""CASE WHEN field_values IS NULL THEN 'quoting'
                WHEN field_types IS NULL THEN 'field_count'
                WHEN size(unfit_fields) > 0 THEN 'type'
                ELSE 'good' END""")
    first_look = text_format.flaw(line).when(
        F.regexp_instr(line, F.col("good_pattern")) > 0, "good"
    )
    finding = text_format.framing(F.col("line_no"), line).otherwise(first_look)
    # A pattern is compiled whenever it differs from that of the line before, so each entity's lines go together.
    screened = (
        lookup_join(
            filter_data_lines(lines, text_format), patterns, ["entity_nid"], "left"
        )
        .sortWithinPartitions("entity_nid")
        .select(*lines.columns, finding.alias("finding"))
        .withColumn(
            "field_values", F.when(F.isnull("finding"), text_format.values(line))
        )
    )
    return (
        with_layout(screened, "field_values", shapes, "left")
        .withColumn("unfit_fields", F.coalesce(unfit, F.array()))
        .withColumn("finding", F.coalesce("finding", closer_look))
        .selectExpr(
            *lines.columns,
            """CASE WHEN finding = 'good' THEN 'good'
                    WHEN finding = 'type' THEN 'ugly'
                    WHEN finding IN ('header', 'trailer', 'blank') THEN 'chaff'
                    ELSE 'bad' END AS record_class""",
            "nullif(finding, 'good') AS reason",
            "unfit_fields",
        )
    )


def accept_all(lines: DataFrame, text_format: TextFormat = QUOTED_CSV) -> DataFrame:
    """The columns of ``classify`` without validation: every record is good."""
    framing = text_format.framing(F.col("line_no"), F.col("line_text"))
    return filter_data_lines(lines, text_format).withColumns(
        {
            "record_class": F.when(framing.isNull(), "good").otherwise("chaff"),
            "reason": framing,
            "unfit_fields": F.array().cast("array<string>"),
        }
    )


def is_rejected() -> Column:
    """Whether a classified line is a bad or an ugly record."""
    return F.col("record_class").isin("bad", "ugly")


def class_count_aggregates() -> list[Column]:
    """Aggregates that count classified lines, one for each of ``CLASS_COUNTS``."""
    return [
        F.expr(f"count_if(record_class = '{name}') AS {name}_count")
        for name in RECORD_CLASSES
    ]


def field_values(
    lines: DataFrame, fields: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """One row per value of every complete record: its delivery, ``field_nid``, ``data_type`` and ``field_value``.

    A record is complete if it is well formed and has one value for each of its entity's fields.
    """
    line = F.col("line_text")
    well_formed = filter_record_lines(lines, text_format).where(
        text_format.is_well_formed(line)
    )
    cut = well_formed.select(
        *DELIVERY_KEY_COLUMNS, text_format.cut(line).alias("raw_fields")
    )
    cells = with_layout(
        cut, "raw_fields", get_entity_layouts(fields, lines, text_format.max_fields)
    ).select(
        *DELIVERY_KEY_COLUMNS,
        "field_nids",
        "field_types",
        F.posexplode_outer("raw_fields").alias("place", "raw_field"),
    )
    trimmed = cells.withColumn(
        "trimmed", F.trim(text_format.unquoted(F.col("raw_field")))
    )
    return trimmed.select(
        *DELIVERY_KEY_COLUMNS,
        F.expr("field_nids[place] AS field_nid"),
        F.expr("field_types[place] AS data_type"),
        empty_as_null(F.col("trimmed")).alias("field_value"),
    )


def cells(parsed: DataFrame, shapes: DataFrame) -> DataFrame:
    """The rows of ``field_values`` for records that have been cut already, given their entities' ``layouts``."""
    complete = with_layout(
        parsed.select(*DELIVERY_KEY_COLUMNS, "field_values"), "field_values", shapes
    )
    placed = complete.select(
        "*", F.posexplode_outer("field_values").alias("place", "field_value")
    )
    return placed.selectExpr(
        *DELIVERY_KEY_COLUMNS,
        "field_nids[place] field_nid",
        "field_types[place] data_type",
        "field_value",
    )


def build_text_rule(pattern: str, is_regex: str) -> tuple[Column, Column]:
    """The ``literal`` and the ``regex`` that ``matches_rule`` needs, from a pattern and its switch."""
    as_regex = F.col(is_regex).eqNullSafe("true")
    return F.when(~as_regex, F.col(pattern)), checked_regex(
        F.when(as_regex, F.col(pattern))
    )


def get_value_rules(properties: DataFrame) -> DataFrame:
    """Each entity's rules for cleaning and checking values, in the columns that the functions below refer to."""
    literal, regex = build_text_rule("pattern", "is_regex")
    stored = pivot_properties(
        properties,
        "entity",
        trim_left="default.field.trim.left",
        trim_right="default.field.trim.right",
        pattern="default.field.nullif.pattern",
        is_regex="default.field.nullif.pattern.is.regex",
        longest="default.field.max.legal.char.length",
        shortest="default.field.min.legal.char.length",
        allow_non_ascii="default.field.allow.non.ascii.chars",
        allow_control="default.field.allow.control.chars",
    )
    limits = {
        limit: F.nullifzero(parse_integer(F.col(limit), 9))
        for limit in ("longest", "shortest")
    }
    return stored.withColumns({"literal": literal, "regex": regex, **limits}).drop(
        "pattern", "is_regex"
    )


def trimmed(field: Column) -> Column:
    """An unquoted field without spaces on the sides that its entity's ``value_rules`` have trimmed."""
    left = F.when(F.col("trim_left") == "false", field).otherwise(F.ltrim(field))
    return F.when(F.col("trim_right") == "false", left).otherwise(F.rtrim(left))


def unless_marker(value: Column) -> Column:
    """``value``, or null if it is empty or the null marker of its entity's ``value_rules``."""
    return F.when(
        (value != "") & ~matches_rule(value, F.col("literal"), F.col("regex")), value
    )


def build_violation_checks(value: Column, data_type: Column) -> dict[str, Column]:
    """Whether ``value`` breaks its type and each of its entity's ``value_rules``. A length limit of 0 is no limit."""
    return {
        "type": ~is_valid_for_type(value, data_type),
        "too_long": F.length(value) > F.col("longest"),
        "too_short": F.length(value) < F.col("shortest"),
        "non_ascii": (F.col("allow_non_ascii") == "false")
        & (F.octet_length(value) > F.length(value)),
        "control": (F.col("allow_control") == "false")
        & value.rlike(r"[\x00-\x1F\x7F]"),
    }


def clean_records(
    lines: DataFrame, properties: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """Well-formed records trimmed and cleared of null markers by their entity's own rules.

    ``marker_count`` tells how many of a record's values the entity's null pattern removed.
    """
    line = F.col("line_text")
    well_formed = filter_record_lines(lines, text_format).where(
        text_format.is_well_formed(line)
    )
    rules = get_value_rules(properties).select(
        "entity_nid", "trim_left", "trim_right", "literal", "regex"
    )
    markers = "size(array_remove(trimmed, '')) - size(array_compact(field_values)) AS marker_count"
    return (
        lookup_join(
            well_formed, filter_by_entities(rules, lines), ["entity_nid"], "left"
        )
        .select(
            *LINE_KEY_COLUMNS,
            "literal",
            "regex",
            F.transform(text_format.fields(line), trimmed).alias("trimmed"),
        )
        .withColumn("field_values", F.transform("trimmed", unless_marker))
        .selectExpr(*LINE_KEY_COLUMNS, "field_values", markers)
    )


def count_rule_violations(
    lines: DataFrame,
    fields: DataFrame,
    properties: DataFrame,
    text_format: TextFormat = QUOTED_CSV,
) -> DataFrame:
    """Per field, delivery and rule, how many values of complete records break it."""
    rules = get_value_rules(properties).select(
        "entity_nid", "longest", "shortest", "allow_non_ascii", "allow_control"
    )
    broken = build_violation_checks(F.col("field_value"), F.col("data_type"))
    place = ["field_nid", "delivery_key", "entity_nid"]
    return (
        lookup_join(
            field_values(lines, fields, text_format),
            filter_by_entities(rules, lines),
            ["entity_nid"],
            "left",
        )
        .groupBy(*place)
        .agg(*[F.count_if(test).alias(rule) for rule, test in broken.items()])
        .unpivot(place, list(broken), "rule_name", "violation_count")
        .where("violation_count > 0")
        .select(
            "field_nid", "delivery_key", "rule_name", "entity_nid", "violation_count"
        )
    )
