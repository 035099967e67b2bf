"""Reconcile deliveries against their file trailers or manifest entries (``file name|records|time``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.functions.text import parse_integer, remove_prefix
from lakeintake.functions.times import parse_time
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import latest
from lakeintake.operators.properties import pivot_properties
from lakeintake.operators.records import filter_data_lines, is_record
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, FILE_KEY_COLUMNS

MANIFEST_SUFFIX = ".mf"


def parse_manifest_entries(lines: DataFrame) -> DataFrame:
    """Return the latest manifest entry for each file. Unparseable counts and timestamps become null."""
    fields = F.split("line_text", r"\|")
    entries = lines.where(
        F.col("file_name").endswith(MANIFEST_SUFFIX) & (F.size(fields) == 3)
    ).select(
        *DELIVERY_KEY_COLUMNS,
        F.col("file_name").alias("manifest"),
        "line_no",
        F.get(fields, 0).alias("file_name"),
        parse_integer(F.get(fields, 1), 12).alias("expected_count"),
        parse_time(F.get(fields, 2)).alias("extracted_at"),
    )
    return latest(entries, FILE_KEY_COLUMNS, ["manifest", "line_no"]).drop(
        "manifest", "line_no"
    )


def compute_file_states(lines: DataFrame) -> DataFrame:
    """Classify files as ``picked`` (listed and delivered), ``missing`` (only listed) or ``unlisted`` (only delivered)."""
    delivered_files = (
        lines.where(~F.col("file_name").endswith(MANIFEST_SUFFIX))
        .groupBy(*FILE_KEY_COLUMNS)
        .count()
    )
    return (
        parse_manifest_entries(lines)
        .withColumn("listed", F.lit(True))
        .join(delivered_files, FILE_KEY_COLUMNS, "full")
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "CASE WHEN count IS NULL THEN 'missing' WHEN listed THEN 'picked' ELSE 'unlisted' END AS file_state",
            "expected_count",
            "extracted_at",
            "coalesce(count, 0) AS line_count",
        )
    )


def filter_listed_lines(lines: DataFrame) -> DataFrame:
    """Return only the lines of files listed in their delivery's manifests."""
    return lookup_join(
        lines, parse_manifest_entries(lines), FILE_KEY_COLUMNS, "left_semi"
    )


def reconcile_record_counts(
    lines: DataFrame, properties: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """Compare each delivery's expected and actual record counts and report the result in ``verdict``."""
    count_rules = pivot_properties(
        properties,
        "entity",
        adjustment="dataset.expected.record.count.adjustment",
        excludes_chaff="dataset.expected.record.count.excludes.chaff",
    ).withColumn("adjustment", parse_integer(F.col("adjustment"), 9, signed=True))
    is_data_file = F.col("file_name").endswith(text_format.file_suffix)
    actual_counts = lines.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        F.count_if(is_data_file).alias("line_count"),
        F.count_if(is_data_file & is_record(text_format)).alias("record_count"),
    )
    expected_counts = (
        parse_manifest_entries(lines)
        .groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(F.sum("expected_count").alias("announced"))
    )
    counts = (
        actual_counts.join(expected_counts, DELIVERY_KEY_COLUMNS, "left")
        .join(count_rules, "entity_nid", "left")
        .selectExpr(
            *DELIVERY_KEY_COLUMNS,
            "announced + coalesce(adjustment, 0) AS expected_count",
            "if(excludes_chaff = 'false', line_count, record_count) AS actual_count",
        )
    )
    return _with_verdict(counts)


def reconcile_trailers(
    lines: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """Compare each delimited file's record count with its last trailer and report the result in ``verdict``."""
    line = F.col("line_text")
    prefix = text_format.trailer_prefix
    trailer_line_no = F.when(line.startswith(prefix), F.col("line_no"))
    expected_count = F.when(
        line.startswith(prefix), parse_integer(remove_prefix(line, prefix), 12)
    )
    lines_by_file = filter_data_lines(lines, text_format).groupBy(*FILE_KEY_COLUMNS)
    counts = lines_by_file.agg(
        F.max_by(expected_count, trailer_line_no).alias("expected_count"),
        F.count_if(is_record(text_format)).alias("actual_count"),
    )
    return _with_verdict(counts)


def _with_verdict(counts: DataFrame) -> DataFrame:
    difference = F.col("actual_count") - F.col("expected_count")
    verdict = (
        F.when(difference == 0, "match")
        .when(difference < 0, "short")
        .when(difference > 0, "over")
    )
    return counts.withColumns(
        {"difference": difference, "verdict": verdict.otherwise("unknown")}
    )
