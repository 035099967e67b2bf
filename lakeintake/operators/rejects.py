"""Reject logs: one tab-separated line per bad or ugly record, with the reject reason in the second field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeintake.runtime import materialize_unless_small
from lakeintake.schemas import LINE_KEY_COLUMNS
from lakeintake.sources.folders import unescape_name

LOG_FILE_GLOB = "log/log_*.gz"

_ENTITY_NAME_COLUMNS = ["source_name", "entity_name"]
DELIVERY_NAME_COLUMNS = [*_ENTITY_NAME_COLUMNS, "delivery_key"]
_LOG_PATH = r"(?:/[^/]++){3}/log/log_[^/]*\.gz\z"


def format_reject_log_line() -> Column:
    """Format a classified record as a reject log line: line key, reason, invalid fields and line text."""
    parts = [
        F.concat_ws("/", *LINE_KEY_COLUMNS),
        "reason",
        F.array_join("unfit_fields", ","),
        "line_text",
    ]
    return F.concat_ws("\t", *[F.translate(part, "\t\r\n", "   ") for part in parts])


def filter_reject_logs(lines: DataFrame) -> DataFrame:
    """Keep only log lines from files matching ``/receiving/SOURCE/ENTITY/KEY/log/log_*.gz``."""
    path = F.col("file_path")
    return lines.where(
        path.startswith("/receiving/") & path.rlike(rf"\A/receiving{_LOG_PATH}")
    )


def delivery() -> list[Column]:
    """Extract the source, entity and delivery key from the trailing segments of a reject log's ``file_path``."""
    indexed_columns = enumerate(DELIVERY_NAME_COLUMNS, -5)
    return [
        F.split_part("file_path", F.lit("/"), F.lit(index)).alias(name)
        for index, name in indexed_columns
    ]


def extract_reject_reason() -> Column:
    """Extract the second tab-separated field of a line, or the whole line if it has no tab."""
    text = F.col("line_text")
    return F.substring_index(F.substring_index(text, "\t", 2), "\t", -1).alias("reason")


def get_distinct_reasons(logs: DataFrame) -> DataFrame:
    """Return the distinct reject reasons for each delivery, sorted."""
    file_reasons = logs.select("file_path", extract_reject_reason()).distinct()
    delivery_reasons = file_reasons.select(*delivery(), "reason").withColumns(
        {name: unescape_name(name) for name in DELIVERY_NAME_COLUMNS}
    )
    return delivery_reasons.distinct().orderBy(*DELIVERY_NAME_COLUMNS, "reason")


def rank_reject_reasons(logs: DataFrame) -> DataFrame:
    """Compute the share and frequency rank of each entity's reject reasons across all deliveries; ties share a rank.

    The window runs over distinct line counts to keep it small: n lines have at most sqrt(2n) distinct counts.
    """
    reason_counts = materialize_unless_small(
        logs.select("file_path", "line_no", extract_reject_reason())
        .distinct()
        .groupBy(*delivery(), "reason")
        .count()
        .groupBy(*_ENTITY_NAME_COLUMNS, "reason")
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("delivery_count"),
            F.max("delivery_key").alias("last_delivery_key"),
        )
    )
    entity_window = Window.partitionBy(*_ENTITY_NAME_COLUMNS)
    cumulative_count = F.sum("count").over(entity_window.orderBy(F.desc("line_count")))
    ranks = (
        reason_counts.groupBy(*_ENTITY_NAME_COLUMNS, "line_count")
        .count()
        .select(
            *_ENTITY_NAME_COLUMNS,
            "line_count",
            (
                F.col("line_count")
                / F.sum(F.expr("line_count * count")).over(entity_window)
            ).alias("reason_share"),
            (cumulative_count - F.col("count") + 1).cast("int").alias("reason_rank"),
        )
    )
    return reason_counts.join(ranks, [*_ENTITY_NAME_COLUMNS, "line_count"]).select(
        *reason_counts.columns, "reason_share", "reason_rank"
    )
