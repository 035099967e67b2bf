"""Parse numbered lines into delimited records whose quoted values may contain line breaks.

The result matches a sequential parser: the next record is the run of lines that forms a valid field list within
the size limits. If no record starts at a line, only that line is malformed and parsing resumes at the next, so an
unclosed quote invalidates one line. This module computes that result in parallel:

1. Classify each line independently: whether it *opens* a quote at the start of a record and whether, inside a
   quote, it *closes* the record, continues the quote or is invalid. Lines that do not continue it are *stops*.
2. A multiline record spans from an opening line to the first stop after it. A running count of stops
   provides the join key for the two, and a running size is used to enforce the limits.
3. A line that both closes and opens can start a record only if no record ends on it. The outcome alternates
   along a chain of such lines, so the parity of the distance from the chain's start determines it.

Each row is joined to its entity's ``feed_settings`` columns, from which the regex patterns are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.text import CONTROL_Z
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import (
    PrefixScan,
    with_running_totals,
    with_prefix_scans,
)
from lakeintake.runtime import materialize, materialize_with_metric
from lakeintake.schemas import FILE_KEY_COLUMNS, LINE_KEY_COLUMNS

HEADER = "header"
TRAILER = "trailer"
BLANK = "blank"
BODY = "body"

# Template arguments: 1 = delimiter, 2 = open quote, 3 = close quote. Possessive quantifiers avoid stack overflows.
_OPEN_FIELD_PATTERN = "%2$s[^%3$s]*+(?:%3$s%3$s[^%3$s]*+)*+"
_FIELD_PATTERN = f"{_OPEN_FIELD_PATTERN}%3$s|[^%1$s%2$s%3$s]*+"
_PATTERN_TEMPLATES = {
    "complete_pattern": rf"\A(?:(?:{_FIELD_PATTERN})%1$s)*+(?:{_FIELD_PATTERN})\z",
    "open_pattern": rf"\A(?:(?:{_FIELD_PATTERN})%1$s)*+{_OPEN_FIELD_PATTERN}\z",
    "field_pattern": f"({_FIELD_PATTERN})%1$s",
}


def with_syntax_patterns(settings: DataFrame) -> DataFrame:
    """Add the regex pattern columns used by this module to ``settings``."""
    escaped_chars = [
        F.format_string(r"\x{%x}", F.ascii(name))
        for name in ("delimiter", "open_quote", "close_quote")
    ]
    return settings.withColumns(
        {
            name: F.format_string(template, *escaped_chars)
            for name, template in _PATTERN_TEMPLATES.items()
        }
    )


def is_delimited(text: Column) -> Column:
    """Check that each field in ``text`` has no delimiters or quotes, or is fully quoted with inner close quotes doubled."""
    has_valid_ending = ~F.col("trailing_delimiter") | F.endswith(text, "delimiter")
    return has_valid_ending & (F.regexp_instr(text, F.col("complete_pattern")) > 0)


def fields(text: Column) -> Column:
    """Split text that satisfies ``is_delimited`` into fields, unquoted but otherwise unchanged."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2),
            F.repeat("close_quote", 2),
            "close_quote",
        )
        return F.when(F.startswith(field, "open_quote"), unescaped).otherwise(field)

    terminated = F.when(F.col("trailing_delimiter"), text).otherwise(
        F.concat(text, "delimiter")
    )
    return F.transform(
        F.regexp_extract_all(terminated, F.col("field_pattern"), 1), unquote
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """Count each file's lines as ``n_lines``, excluding a final line that contains only Ctrl-Z."""
    adjusted_line_no = F.col("line_no") - F.col("line_text").eqNullSafe(CONTROL_Z).cast(
        "int"
    )
    return lines.groupBy(*FILE_KEY_COLUMNS).agg(
        F.max(adjusted_line_no).alias("n_lines")
    )


def assemble_records(
    lines: DataFrame, line_counts: DataFrame, syntax: DataFrame
) -> DataFrame:
    """Assemble the output of ``raw_lines.split_lines`` into records, with every line in exactly one row.

    ``line_counts`` and ``syntax`` are the materialized results of ``count_lines`` and ``with_syntax_patterns``.
    Each row has its first ``line_no``, ``line_count``, ``line_text`` and ``part``: header, trailer, blank or
    body. The header and trailer include the configured number of header and trailer records. Each body row
    is a record with either an error in ``flaw`` (encoding, size or quoting) or its parsed ``field_values``.
    """
    labeled_lines = _label_line_parts(lines, line_counts, syntax)
    transitions, has_open_quotes = materialize_with_metric(
        _compute_quote_transitions(labeled_lines.where(F.col("part") == BODY), syntax),
        F.bool_or("opens"),
    )
    rows = labeled_lines.withColumn("line_count", F.lit(1).cast("bigint"))
    if has_open_quotes:
        rows = _joined(rows, materialize(_explode_spans(_spans(transitions))), syntax)
    text = F.col("line_text")
    is_record = F.col("part") == BODY
    rows = rows.withColumn(
        "part", F.when(is_record & F.col("is_blank"), BLANK).otherwise(F.col("part"))
    )
    error_type = (
        F.when(text.isNull(), "encoding")
        .when(
            ~F.octet_length(text).between(F.col("min_bytes"), F.col("max_bytes")),
            "size",
        )
        .when(~is_delimited(text), "quoting")
    )
    return (
        lookup_join(_label_header_trailer_records(rows, syntax), syntax, ["entity_nid"])
        .withColumn("flaw", F.when(is_record, error_type))
        .withColumn("field_values", F.when(is_record & F.isnull("flaw"), fields(text)))
        .select(
            *LINE_KEY_COLUMNS, "line_count", "part", "line_text", "flaw", "field_values"
        )
    )


def _label_line_parts(
    lines: DataFrame, line_counts: DataFrame, syntax: DataFrame
) -> DataFrame:
    """Label each line's ``part`` using the configured header and trailer line counts, dropping a final Ctrl-Z line."""
    settings = syntax.select("entity_nid", "header_lines", "trailer_lines")
    part = F.when(F.expr("line_no <= header_lines"), HEADER).when(
        F.expr("line_no > n_lines - trailer_lines"), TRAILER
    )
    lines_with_counts = lookup_join(
        lookup_join(lines, line_counts, FILE_KEY_COLUMNS), settings, ["entity_nid"]
    ).where("line_no <= n_lines")
    return lines_with_counts.select(*lines.columns, part.otherwise(BODY).alias("part"))


def _compute_quote_transitions(body_lines: DataFrame, syntax: DataFrame) -> DataFrame:
    """Compute each line's quote state transitions and drop its text. Prepending an open quote tests the in-quote case."""

    def has_unclosed_quote(text: Column) -> Column:
        return F.coalesce(F.regexp_instr(text, F.col("open_pattern")) > 0, F.lit(False))

    text = F.col("line_text")
    continuation = F.when(F.contains(text, "close_quote"), F.concat("open_quote", text))
    return lookup_join(body_lines, syntax, ["entity_nid"]).select(
        *LINE_KEY_COLUMNS,
        "min_bytes",
        "max_bytes",
        F.zeroifnull(F.octet_length(text)).alias("size"),
        F.length("terminator").alias("gap"),
        has_unclosed_quote(F.when(F.contains(text, "open_quote"), text)).alias("opens"),
        F.coalesce(is_delimited(continuation), F.lit(False)).alias("closes"),
        (
            text.isNull() | continuation.isNotNull() & ~has_unclosed_quote(continuation)
        ).alias("stops"),
    )


def _spans(transitions: DataFrame) -> DataFrame:
    """Find the ``first_line`` and ``last_line`` of each multiline record."""
    scans = {
        "start": PrefixScan(F.expr("bigint(size + gap)")),
        "stop_no": PrefixScan(F.expr("bigint(stops)")),
    }
    boundaries = materialize(
        with_prefix_scans(transitions, FILE_KEY_COLUMNS, "line_no", **scans)
        .where("opens OR closes")
        .fillna(0, list(scans))
    )
    closing_lines = boundaries.where("closes").selectExpr(
        *FILE_KEY_COLUMNS,
        "stop_no",
        "line_no AS last_line",
        "start + size AS reach",
        "min_bytes",
        "max_bytes",
    )
    opening_lines = boundaries.where("opens").selectExpr(
        *FILE_KEY_COLUMNS,
        "stop_no + bigint(stops) AS stop_no",
        "line_no",
        "start",
        "closes",
    )
    within_size_limits = "reach - start BETWEEN min_bytes AND max_bytes"
    candidate_spans = (
        closing_lines.join(opening_lines, [*FILE_KEY_COLUMNS, "stop_no"], "left")
        .groupBy(*FILE_KEY_COLUMNS, "stop_no", "last_line")
        .agg(
            F.expr(
                f"min(line_no) FILTER (WHERE {within_size_limits} AND NOT closes) AS sure"
            ),
            F.expr(
                f"min(line_no) FILTER (WHERE {within_size_limits} AND closes) AS contested"
            ),
        )
    )
    # A stop anchors a chain when whether a record ends on it is independent of the previous stop.
    chain_anchor = F.expr(
        "if(sure IS NOT NULL OR contested IS NULL, struct(stop_no, sure IS NOT NULL AS is_used), NULL)"
    )
    previous_stop_ends_record = (
        "settled.is_used = ((stop_no - 1 - settled.stop_no) % 2 = 0)"
    )
    return (
        with_prefix_scans(
            candidate_spans,
            FILE_KEY_COLUMNS,
            "stop_no",
            settled=PrefixScan.greatest(chain_anchor),
        )
        .selectExpr(
            *FILE_KEY_COLUMNS,
            f"coalesce(if({previous_stop_ends_record}, NULL, contested), sure) AS first_line",
            "last_line",
        )
        .where("first_line IS NOT NULL")
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        *FILE_KEY_COLUMNS,
        "explode(sequence(first_line, last_line)) AS line_no",
        "first_line",
    )


def _joined(lines: DataFrame, span_lines: DataFrame, syntax: DataFrame) -> DataFrame:
    """Merge each multiline record into one row, keeping other lines as is. The size limit bounds ``collect_list``."""
    sorted_texts = F.expr(
        "sort_array(collect_list(struct(line_no, line_text))).line_text"
    )
    records = (
        lookup_join(
            lines.join(span_lines, LINE_KEY_COLUMNS),
            syntax.select("entity_nid", "terminator"),
            ["entity_nid"],
        )
        .groupBy(*FILE_KEY_COLUMNS, "first_line", "part", "terminator")
        .agg(F.count("*").alias("line_count"), sorted_texts.alias("texts"))
        .selectExpr(
            "*",
            "first_line AS line_no",
            "array_join(texts, terminator) AS line_text",
            "false AS is_blank",
        )
    )
    return lines.join(span_lines, LINE_KEY_COLUMNS, "left_anti").unionByName(
        materialize(records.select(*lines.columns))
    )


def _label_header_trailer_records(rows: DataFrame, syntax: DataFrame) -> DataFrame:
    """Relabel the configured number of leading and trailing records in each file as header and trailer."""
    settings = syntax.select("entity_nid", "header_records", "trailer_records")
    settings = settings.where("header_records + trailer_records > 0")
    if settings.isEmpty():
        return rows
    candidates = lookup_join(
        rows.where(F.col("part") == BODY).select(*LINE_KEY_COLUMNS),
        settings,
        ["entity_nid"],
    )
    new_part = F.when(F.expr("n <= header_records"), HEADER).when(
        F.expr("n > n_total - trailer_records"), TRAILER
    )
    part_overrides = (
        with_running_totals(candidates, FILE_KEY_COLUMNS, "line_no", n=F.lit(1))
        .select(*LINE_KEY_COLUMNS, new_part.alias("moved"))
        .dropna()
    )
    return (
        rows.join(materialize(part_overrides), LINE_KEY_COLUMNS, "left")
        .withColumn("part", F.coalesce("moved", "part"))
        .drop("moved")
    )
