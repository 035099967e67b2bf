"""Tests for line parsing and validation. The malformed lines are synthetic test data."""

import random
import re
from datetime import date

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import is_valid_for_type
from lakeintake.functions.delimited import TextFormat
from lakeintake.operators import records
from lakeintake.operators.fixed_length import FixedField, parse_fixed_length_records
from tests.building import (
    make_landed_lines,
    layout,
    collect_sorted,
    make_property_rows,
    table,
)

TYPES = {
    "id": "INTEGER",
    "amount": "DECIMAL",
    "day": "DATE",
    "flag": "BOOLEAN",
    "note": None,
}
VALID_VALUES = (
    ["7", "-12"],
    ["1.5", "3"],
    ["2024-02-29"],
    ["true"],
    ["a b", "\\", "x\ry", "é\n"],
)
EDGE_CASE_FRAGMENTS = [
    "",
    " ",
    '"',
    '""',
    ",",
    "+7",
    "1.234",
    "9" * 19,
    "2023-02-29",
    "0000-01-01",
    "TRUE",
    "7\n",
    "\t7",
    "٣",
]


def modelled_values(line):
    """Reference parser: split a line into values character by character, or return None if it is malformed."""
    values = []
    text = ""
    state = "start"
    for char in line + ",":
        if char == "," and state != "quoted":
            values.append(text.strip(" ") or None)
            text = ""
            state = "start"
        elif char == '"' and state != "plain":
            text += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            text = text + char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else values


def is_date(text):
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def modelled_verdict(line):
    values = modelled_values(line)
    if values is None or len(values) != len(TYPES):
        return "bad", "quoting" if values is None else "field_count", []
    checks = [
        re.compile(p).fullmatch
        for p in ("-?[0-9]{1,18}", r"-?[0-9]{1,18}(\.[0-9]{1,2})?")
    ]
    checks += [is_date, re.compile("true|false").fullmatch, bool]
    invalid = [
        name
        for name, value, check in zip(TYPES, values, checks)
        if value is not None and not check(value)
    ]
    return ("ugly", "type", invalid) if invalid else ("good", None, [])


def random_lines(count):
    rng = random.Random(1)

    def make_field(valid_values):
        text = (
            rng.choice(valid_values)
            if rng.random() < 0.8
            else "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 2)))
        )
        return rng.choice(
            ["{}", "{}", '"{}"', " {} ", '" {} "'] * 9 + [' "{}"', '"{}" ']
        ).format(text)

    return [",".join(map(make_field, VALID_VALUES)) for _ in range(count)]


def make_lines_df(spark, *texts, **kwargs):
    return table(spark, "landed_lines", make_landed_lines("header", *texts, **kwargs))


def collect_in_line_order(df, *columns):
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in collect_sorted(df, "line_no", *columns)
    ]


def test_parsed_values_match_reference_parser(spark):
    texts = random_lines(3000)
    assert collect_in_line_order(
        records.parse_records(make_lines_df(spark, *texts)), "field_values"
    ) == list(map(modelled_values, texts))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.text(), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_quoted_text_round_trips(spark, rows):
    texts = [
        ",".join('"' + value.replace('"', '""') + '"' for value in row) for row in rows
    ]
    parsed_df = make_lines_df(spark, *texts).withColumn(
        "fields", TextFormat().fields(F.col("line_text"))
    )
    assert collect_in_line_order(parsed_df, "fields")[1:] == rows


@pytest.mark.parametrize("max_pattern_fields", [0, records.MAX_PATTERN_FIELDS])
def test_classification_is_identical_with_and_without_layout_regex(
    spark, monkeypatch, max_pattern_fields
):
    monkeypatch.setattr(records, "MAX_PATTERN_FIELDS", max_pattern_fields)
    texts = random_lines(3000)
    classified_df = records.classify(
        make_lines_df(spark, *texts), table(spark, "cat_fields", layout(1, **TYPES))
    )
    assert collect_in_line_order(
        classified_df, "record_class", "reason", "unfit_fields"
    )[1:] == list(map(modelled_verdict, texts))


def test_date_pattern_accepts_only_valid_calendar_dates(spark):
    years = (0, 1, 4, 100, 400, 1582, 1900, 2000, 2023, 2024, 9996, 9999)
    texts = [
        f"{year:04d}-{month:02d}-{day:02d}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    validated_df = table(spark, "text string", [(text,) for text in texts]).select(
        "text", is_valid_for_type(F.col("text"), F.lit("DATE"))
    )
    assert dict(validated_df.collect()) == {text: is_date(text) for text in texts}


def test_classifies_non_data_lines_oversized_lines_and_entities_without_fields(spark):
    texts = [
        "TRAILER|3",
        " \x1a",
        "",
        "é" * 131_073,
        '"' + '""' * 131_071 + '"',
        "," * 262_144,
    ]
    rows = (
        make_landed_lines("header", *texts)
        + make_landed_lines("x", entity=2, first=20)
        + make_landed_lines("other", name="a.tmp", first=30)
    )
    classified_df = records.classify(
        table(spark, "landed_lines", rows),
        table(spark, "cat_fields", layout(1, note="STRING")),
    )
    assert collect_in_line_order(classified_df, "reason") == [
        "header",
        "trailer",
        "blank",
        "blank",
        "size",
        None,
        "field_count",
        "field_count",
    ]


def test_custom_delimiter_quote_and_record_pattern(spark):
    text_format = TextFormat(
        delimiter="|", quote="'", trailing_delimiter=True, record_pattern="[^#]*"
    )
    lines_df = make_lines_df(spark, "1|'a|''b'|", '2|"|', "3|c", "4|#|", "x||")
    assert collect_in_line_order(
        records.parse_records(lines_df, text_format), "field_values"
    )[:3] == [["1", "a|'b"], ["2", '"'], None]
    classified_df = records.classify(
        lines_df,
        table(spark, "cat_fields", layout(1, id="INTEGER", note="STRING")),
        text_format,
    )
    assert collect_in_line_order(classified_df, "reason") == [
        "header",
        None,
        None,
        "quoting",
        "pattern",
        "type",
    ]
    with pytest.raises(ValueError, match="delimiter"):
        TextFormat(delimiter="-")


@pytest.mark.parametrize(
    "rules, expected",
    [
        ({}, (["N/A", "--", None, "(a"], 0)),
        (
            {"nullif.pattern": "N/A", "trim.right": "false"},
            (["N/A ", "--", None, "(a"], 0),
        ),
        (
            {"nullif.pattern": "N/A|-*", "nullif.pattern.is.regex": "true"},
            ([None, None, None, "(a"], 2),
        ),
        (
            {"nullif.pattern": "(a", "nullif.pattern.is.regex": "true"},
            (["N/A", "--", None, "(a"], 0),
        ),
        (
            {"nullif.pattern": "(a", "trim.left": "false"},
            ([" N/A", "--", None, None], 1),
        ),
    ],
)
def test_cleaning_applies_entity_rules(spark, rules, expected):
    properties_df = table(
        spark,
        "cat_properties",
        make_property_rows(1, {f"default.field.{k}": v for k, v in rules.items()}),
    )
    cleaned_df = records.clean_records(
        make_lines_df(spark, '" N/A ",--, ,(a', '"unclosed'), properties_df
    )
    assert collect_sorted(cleaned_df, "field_values", "marker_count") == [expected]


def test_value_can_violate_multiple_rules(spark):
    rules = {
        "max.legal.char.length": "2",
        "min.legal.char.length": "0",
        "allow.non.ascii.chars": "false",
        "allow.control.chars": "false",
    }
    violations_df = records.count_rule_violations(
        make_lines_df(spark, "é\x07x", "😀😀", "123", '""'),
        table(spark, "cat_fields", layout(1, id="INTEGER")),
        table(
            spark,
            "cat_properties",
            make_property_rows(1, {f"default.field.{k}": v for k, v in rules.items()}),
        ),
    )
    assert dict(collect_sorted(violations_df, "rule_name", "violation_count")) == {
        "type": 2,
        "too_long": 2,
        "non_ascii": 2,
        "control": 1,
    }


def test_fixed_length_fields_are_split_by_byte_offset(spark):
    fields = [
        FixedField("name", 3),
        FixedField("day", 8, "DATE"),
        FixedField("cents", 3, "INTEGER"),
    ]
    block = "é 20240229-07\n" + "abé2023022 +1\n" + "   20230229   \n" + "short"
    blocks_df = table(spark, "block int, content string", [(1, block), (2, "")])
    assert collect_sorted(
        parse_fixed_length_records(blocks_df, "content", 15, fields)
    ) == [
        (1, 1, False, "é", date(2024, 2, 29), -7),
        (1, 2, False, None, None, None),
        (1, 3, False, None, None, None),
        (1, 4, True, None, None, None),
    ]
    with pytest.raises(ValueError, match="bytes"):
        parse_fixed_length_records(blocks_df, "content", 13, fields)
