"""Search and parse server logs stored as ``(file_path, line_no, line_text)`` rows.

The input may contain duplicate rows and gaps in line numbers. A single file can account for most
of the data, so order-dependent operations partition by block of lines rather than by file to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeintake.functions.text import extract_first_group, contains_any, remove_prefix
from lakeintake.functions.times import TIME_PATTERN
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import (
    latest,
    with_running_totals,
    top_n_per_group,
    with_previous_value,
)
from lakeintake.runtime import run_in_parallel, materialize_unless_small

APPLICATION_LOG = "catalina.out"
AUXILIARY_LOG_PREFIXES = ("localhost", "gc.")
RESTART_MARKER = "Schema upgrade"
CAUSE_PREFIX = "Caused by: "

LINES_AFTER_ERROR = 500
RESTART_CONTEXT_LINES = 50
TAIL_BYTES = 2 * 1024 * 1024

_LINE_KEYS = ["file_path", "line_no"]
_LINE_COLUMNS = [*_LINE_KEYS, "line_text"]
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_SERVER_LOG_PATTERN = r"\A/servers/([^/]+)/logs/[^/]+\z"
_NUMERIC_TIME_PATTERN = f"{TIME_PATTERN},[0-9]{{3}}"
_ENGLISH_TIME_PATTERN = f"(?:{'|'.join(_MONTHS)}) [0-9]{{1,2}}, (?!0000)[0-9]{{4}} [0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9] [AP]M"
_MIN_CONTEXT_BLOCK = 256


def filter_application_logs(lines: DataFrame) -> DataFrame:
    """Return only the lines from application log files."""
    return lines.where(F.col("file_path").endswith(f"/{APPLICATION_LOG}")).select(
        *_LINE_COLUMNS
    )


def host() -> Column:
    """Extract the host from a ``/servers/HOST/logs/NAME`` file path, or null for any other path."""
    return extract_first_group(F.col("file_path"), _SERVER_LOG_PATTERN)


def mentions_minute(timestamp: datetime) -> Column:
    """Check whether a line contains ``timestamp``, truncated to the minute, in either log timestamp format."""
    english_minute = f"{_MONTHS[timestamp.month - 1]} {timestamp.day}, {timestamp.year} {timestamp.hour % 12 or 12}:{timestamp:%M}"
    return contains_any(
        F.col("line_text"), [f"{timestamp:%Y-%m-%d %H:%M}", english_minute]
    )


def context(
    lines: DataFrame, is_match: Column, radius: int, output_filter: Column | None = None
) -> DataFrame:
    """Return the distinct lines within ``radius`` line numbers of a match, with the ``distance`` to the nearest one.

    The block size is at least ``radius``, so a line's nearest match is either in its own block or is
    the closest match in an adjacent block. All other blocks are filtered out before sorting.
    """
    block_size = max(radius, _MIN_CONTEXT_BLOCK)
    lines_with_block = lines.select(
        *_LINE_COLUMNS,
        F.expr(f"(line_no - pmod(line_no, {block_size})) DIV {block_size} AS block"),
    )
    adjacent_matches = (
        lines_with_block.where(is_match)
        .selectExpr(
            "file_path",
            "line_no",
            "block AS own",
            "explode(array(block - 1, block, block + 1)) AS block",
        )
        .groupBy("file_path", "block")
        .agg(
            F.expr("max(if(own < block, line_no, NULL)) AS match_before"),
            F.expr("min(if(own > block, line_no, NULL)) AS match_after"),
        )
    )
    line_no = F.col("line_no")
    match_line_no = F.when(is_match, line_no)
    running_window = Window.partitionBy("file_path", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    distance = F.least(
        line_no
        - F.coalesce(
            F.max(match_line_no).over(running_window.orderBy(line_no)), "match_before"
        ),
        F.coalesce(
            F.min(match_line_no).over(running_window.orderBy(line_no.desc())),
            "match_after",
        )
        - line_no,
    )
    candidates = lookup_join(
        lines_with_block, adjacent_matches, ["file_path", "block"]
    ).distinct()
    context_lines = candidates.select(*_LINE_COLUMNS, distance.alias("distance")).where(
        F.col("distance") <= radius
    )
    return (
        context_lines if output_filter is None else context_lines.where(output_filter)
    )


def get_lines_after_first_match(
    lines: DataFrame, is_match: Column, count: int
) -> DataFrame:
    """Return up to ``count`` lines following the first match in each file."""
    first_matches = (
        lines.where(is_match)
        .groupBy("file_path")
        .agg(F.min("line_no").alias("first_match"))
    )
    following_lines = (
        lookup_join(lines, first_matches, ["file_path"])
        .where("line_no > first_match")
        .select(*_LINE_KEYS)
        .distinct()
    )
    return _select_line_range(
        lines, top_n_per_group(following_lines, ["file_path"], ["line_no"], count)
    )


def tail(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Return the last complete lines of each file that fit in ``max_bytes``, including line terminators."""
    line_sizes = lines.selectExpr(
        *_LINE_KEYS, "octet_length(line_text) + 1 AS size"
    ).distinct()
    cumulative_sizes = with_running_totals(
        line_sizes, ["file_path"], "line_no", through=F.col("size")
    )
    return _select_line_range(
        lines,
        cumulative_sizes.where(F.expr("through_total - through + size") <= max_bytes),
    )


def filter_latest_files(lines: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return the lines of the most recently flushed file for each folder and file name prefix."""
    file_name = F.substring_index("file_path", "/", -1)
    files = (
        lines.groupBy("file_path")
        .agg(F.max("flushed_at").alias("flushed_at"))
        .withColumn("folder", F.regexp_extract("file_path", "(?s).*/", 0))
        .withColumn("family", F.explode(F.lit(list(prefixes))))
        .where(file_name.startswith(F.col("family")))
    )
    latest_files = latest(files, ["folder", "family"], ["flushed_at", "file_path"])
    return (
        lookup_join(lines, latest_files, ["file_path"], "left_semi")
        .select(*_LINE_COLUMNS)
        .distinct()
    )


def build_support_extracts(lines: DataFrame, error_time: datetime) -> DataFrame:
    """Build log extracts from every server for support staff, labelled by ``section``.

    The sections are ``after_error`` (lines following the error), ``restarts`` (INFO lines near restarts),
    ``tail`` (the end of the application log) and ``newest`` (the latest auxiliary logs).
    """
    server_lines = lines.where(
        F.col("file_path").startswith("/servers/")
        & F.col("file_path").rlike(_SERVER_LOG_PATTERN)
    )
    app_lines = filter_application_logs(server_lines)
    text = F.col("line_text")
    section_builders = {
        "after_error": lambda: get_lines_after_first_match(
            app_lines, mentions_minute(error_time), LINES_AFTER_ERROR
        ),
        "restarts": lambda: context(
            app_lines,
            text.contains(RESTART_MARKER),
            RESTART_CONTEXT_LINES,
            text.contains("INFO"),
        ),
        "tail": lambda: tail(app_lines, TAIL_BYTES),
        "newest": lambda: filter_latest_files(server_lines, AUXILIARY_LOG_PREFIXES),
    }
    extracts = run_in_parallel(lines.sparkSession, *section_builders.values())
    labelled_extracts = [
        rows.select(F.lit(name).alias("section"), *_LINE_COLUMNS)
        for name, rows in zip(section_builders, extracts)
    ]
    return reduce(DataFrame.union, labelled_extracts)


def parse_error_entries(lines: DataFrame) -> DataFrame:
    """Return one row per ERROR entry. An entry spans from a header (timestamp and log level) to the next header.

    ``root_cause`` is the exception in the entry's last ``Caused by:`` line, falling back to its second line.
    """
    text = F.col("line_text")
    header = F.regexp_substr(
        text, F.lit(rf"\A(?:{_NUMERIC_TIME_PATTERN}|{_ENGLISH_TIME_PATTERN}) [A-Z]++ ")
    )
    parsed_lines = materialize_unless_small(
        lines.withColumn("opening", header)
        .withColumn("logged_at", _parse_entry_timestamp(F.col("opening")))
        .select(
            *_LINE_KEYS,
            "logged_at",
            F.col("opening").endswith(" ERROR ").alias("is_error"),
            text.startswith(CAUSE_PREFIX).alias("is_cause"),
            F.when(
                F.isnull("logged_at"),
                F.substring_index(remove_prefix(text, CAUSE_PREFIX), ":", 1),
            ).alias("head"),
        )
        .distinct()
    )
    entry_start = F.when(
        F.isnotnull("logged_at"), F.struct("line_no", "logged_at", "is_error")
    )
    return (
        with_previous_value(
            parsed_lines, ["file_path"], ["line_no"], entry_start, "continued"
        )
        .withColumn("entry", F.coalesce(entry_start, "continued"))
        .where("entry.is_error")
        .groupBy("file_path", "entry")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("max_by(head, line_no) FILTER (WHERE is_cause) AS last_cause"),
            F.expr(
                "min_by(head, line_no) FILTER (WHERE logged_at IS NULL) AS second_line"
            ),
        )
        .withColumn("root_cause", F.coalesce("last_cause", "second_line"))
        .select(
            "file_path", "entry.line_no", "entry.logged_at", "line_count", "root_cause"
        )
    )


def summarize_delivery_errors(lines: DataFrame) -> DataFrame:
    """Aggregate ERROR lines by ``delivery_id``: error count, file count and location of the first occurrence."""
    text = F.col("line_text")
    delivery_errors = lines.where(
        text.contains(" ERROR ") & text.contains("delivery=[")
    ).select(
        extract_first_group(text, r"delivery=\[([^\]]*+)\]").alias("delivery_id"),
        *_LINE_KEYS,
    )
    return (
        delivery_errors.distinct()
        .groupBy("delivery_id", "file_path")
        .agg(F.count("*").alias("errors"), F.min("line_no").alias("line_no"))
        .groupBy("delivery_id")
        .agg(
            F.sum("errors").alias("error_count"),
            F.count("*").alias("file_count"),
            F.min("file_path").alias("first_file_path"),
            F.min_by("line_no", "file_path").alias("first_line_no"),
        )
    )


def _select_line_range(lines: DataFrame, line_range: DataFrame) -> DataFrame:
    """Return the distinct lines in each file's contiguous ``line_range``. Only their text is shuffled."""
    bounds = line_range.groupBy("file_path").agg(
        F.min("line_no").alias("first_no"), F.max("line_no").alias("last_no")
    )
    lines_in_range = lookup_join(lines, bounds, ["file_path"]).where(
        "line_no BETWEEN first_no AND last_no"
    )
    return lines_in_range.select(*_LINE_COLUMNS).distinct()


def _parse_entry_timestamp(header: Column) -> Column:
    """Parse the timestamp in a log entry header, returning null if it is missing or invalid."""
    timestamp_text = F.regexp_replace(header, r" [A-Z]+ \z", "")
    # Tokens of an English-format timestamp: month, day, year, hour, minute, second, and AM or PM.
    tokens = F.split(timestamp_text, ",? |:")
    day, year, hour, minute, second = (
        F.get(tokens, index).try_cast("int") for index in range(1, 6)
    )
    month = F.find_in_set(F.get(tokens, 0), F.lit(",".join(_MONTHS)))
    hour_of_day = F.when(
        hour.between(1, 12),
        hour % 12 + F.when(timestamp_text.endswith("PM"), 12).otherwise(0),
    )
    english_timestamp = F.try_make_timestamp_ntz(
        year, month, day, hour_of_day, minute, second
    )
    numeric_timestamp = F.replace(timestamp_text, F.lit(","), F.lit(".")).try_cast(
        "timestamp_ntz"
    )
    return F.when(timestamp_text.endswith("M"), english_timestamp).otherwise(
        numeric_timestamp
    )
