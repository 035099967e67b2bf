"""Split files into header, body and trailer according to their entity's properties.

The header size can be specified in lines (``header.line.count``), records, meaning non-blank
lines (``header.record.count``), or bytes (``header.byte.count``); the same applies to ``trailer``.
A positive byte count overrides a positive record count, which overrides the line count. By
default, a file has one header line and no trailer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.functions.text import (
    BYTE_ORDER_MARK,
    CONTROL_Z,
    has_text,
    matches_rule,
    parse_integer,
    remove_prefix,
)
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import with_running_totals
from lakeintake.operators.properties import pivot_properties
from lakeintake.operators.records import filter_data_lines, build_text_rule
from lakeintake.schemas import FILE_KEY_COLUMNS, LINE_KEY_COLUMNS

_DEFAULT_LINE_COUNTS = {"header": 1, "trailer": 0}
_UNITS = ("byte", "record", "line")


def split_parts(
    lines: DataFrame, properties: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """Label each line with its ``part``: ``header``, ``body``, ``trailer``, or ``eof`` for a final Ctrl-Z.

    If a byte count ends mid-line, the line is assigned to the body and keeps only the body's bytes.
    """
    lines = filter_data_lines(lines, text_format)
    last_line_numbers = lines.groupBy(*FILE_KEY_COLUMNS).agg(
        F.max("line_no").alias("last_line")
    )
    is_eof = (F.col("line_no") == F.col("last_line")) & (
        F.col("line_text") == CONTROL_Z
    )
    with_sizes = (
        lookup_join(
            lines,
            last_line_numbers.join(_get_part_sizes(properties), "entity_nid", "left"),
            FILE_KEY_COLUMNS,
        )
        .fillna({f"{part}_size": size for part, size in _DEFAULT_LINE_COUNTS.items()})
        .withColumn("is_eof", is_eof)
        .withColumns(
            {
                f"{part}_weight": _line_size(F.col(f"{part}_unit"), text_format)
                for part in _DEFAULT_LINE_COUNTS
            }
        )
    )
    with_totals = with_running_totals(
        with_sizes,
        FILE_KEY_COLUMNS,
        "line_no",
        head=F.col("header_weight"),
        tail=F.col("trailer_weight"),
    )
    # Header size remaining at the start of the line, and trailer size remaining at its end (counting backwards).
    with_remaining = with_totals.withColumns(
        {
            "header_left": F.expr("greatest(header_size - (head - header_weight), 0)"),
            "trailer_left": F.expr("greatest(trailer_size - (tail_total - tail), 0)"),
        }
    )
    part = F.expr("""CASE WHEN is_eof THEN 'eof'
                WHEN header_left >= greatest(header_weight, 1) THEN 'header'
                WHEN trailer_left >= greatest(trailer_weight, 1) THEN 'trailer'
                ELSE 'body' END""")
    text = _extract_part_text(len(text_format.terminator.encode()))
    return with_remaining.withColumn("part", part).select(
        *LINE_KEY_COLUMNS, "part", text.alias("line_text")
    )


def summarize_parts(parts: DataFrame, properties: DataFrame) -> DataFrame:
    """Summarize ``split_parts`` output per file: body line count and range, and header and trailer pattern checks."""
    body_line = F.expr("if(part = 'body', line_no, NULL)")
    files = parts.groupBy(*FILE_KEY_COLUMNS).agg(
        F.count(body_line).alias("body_lines"),
        F.min(body_line).alias("first_body_line"),
        F.max(body_line).alias("last_body_line"),
        F.expr("min_by(line_text, line_no) FILTER (WHERE part = 'header') AS header"),
        F.expr("max_by(line_text, line_no) FILTER (WHERE part = 'trailer') AS trailer"),
    )
    for part in _DEFAULT_LINE_COUNTS:
        line = remove_prefix(F.col(part), BYTE_ORDER_MARK)
        is_match = F.when(
            F.isnotnull(part) & F.isnotnull("pattern"),
            matches_rule(line, F.col("literal"), F.col("regex")),
        )
        files = files.join(
            _get_part_patterns(properties, part), "entity_nid", "left"
        ).withColumn(f"{part}_ok", is_match)
        files = files.drop(part, "pattern", "literal", "regex")
    return files


def _get_part_sizes(properties: DataFrame) -> DataFrame:
    """Return the unit and size of each entity's header and trailer."""
    property_names = {
        f"{part}_{unit}": f"{part}.{unit}.count"
        for part in _DEFAULT_LINE_COUNTS
        for unit in _UNITS
    }
    counts = pivot_properties(properties, "entity", **property_names).withColumns(
        {c: parse_integer(F.col(c), 9) for c in property_names}
    )
    select_exprs = []
    for part in _DEFAULT_LINE_COUNTS:
        select_exprs.append(
            f"CASE WHEN {part}_byte > 0 THEN 'byte' WHEN {part}_record > 0 THEN 'record' END AS {part}_unit"
        )
        select_exprs.append(
            f"coalesce(nullifzero({part}_byte), nullifzero({part}_record), {part}_line) AS {part}_size"
        )
    return counts.selectExpr("entity_nid", *select_exprs)


def _line_size(unit: Column, text_format: TextFormat) -> Column:
    """Return a line's size in ``unit``. A null unit means lines."""
    line = F.col("line_text")
    return (
        F.when(F.col("is_eof"), 0)
        .when(
            unit == "byte", F.octet_length(line) + len(text_format.terminator.encode())
        )
        .when(unit == "record", has_text(line).cast("int"))
        .otherwise(1)
    )


def _extract_part_text(terminator_bytes: int) -> Column:
    """Return the line text, stripping any header or trailer bytes from body lines."""
    body_length_sql = f"octet_length(line_text) - header_left - greatest(trailer_left - {terminator_bytes}, 0)"
    return F.expr(f"""if(part = 'body' AND header_left + trailer_left > 0,
               make_valid_utf8(string(substring(binary(line_text), int(header_left) + 1, int({body_length_sql})))),
               line_text)""")


def _get_part_patterns(properties: DataFrame, part: str) -> DataFrame:
    """Return each entity's validation rule for ``part``. Stored patterns may end in an escaped CRLF, which is stripped."""
    property_name = f"{part}.validation.pattern"
    literal, regex = build_text_rule("pattern", "is_regex")
    return (
        pivot_properties(
            properties,
            "entity",
            pattern=property_name,
            is_regex=f"{property_name}.is.regex",
        )
        .withColumn("pattern", F.regexp_replace("pattern", r"\\r\\n\z", ""))
        .select("entity_nid", "pattern", literal.alias("literal"), regex.alias("regex"))
    )
