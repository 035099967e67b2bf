"""Detect schema drift by comparing landed file headers with their entity's catalog fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.operators import records
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import (
    PrefixScan,
    with_prefix_scans,
    with_previous_value,
)
from lakeintake.runtime import materialize
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, FILE_KEY_COLUMNS


def headers(lines: DataFrame, text_format: TextFormat = QUOTED_CSV) -> DataFrame:
    """Return the ``header_names`` of each file that has a first line, or null if that line is malformed."""
    first_lines = records.filter_data_lines(lines, text_format).where("line_no = 1")
    return first_lines.select(
        *FILE_KEY_COLUMNS,
        text_format.header_names(F.col("line_text")).alias("header_names"),
    )


def check_header_layout(
    df: DataFrame,
    fields: DataFrame,
    text_format: TextFormat = QUOTED_CSV,
    layout_of: str = "entity_nid",
) -> DataFrame:
    """Add ``matches_layout``: whether ``header_names`` are exactly the field names of the entity in ``layout_of``."""
    keyed = df.select(F.struct("*").alias("row"), F.col(layout_of).alias("entity_nid"))
    layouts = records.get_entity_layouts(fields, keyed, text_format.max_fields)
    return records.with_layout(keyed, "row.header_names", layouts, "left").selectExpr(
        "row.*", "coalesce(row.header_names = field_names, false) AS matches_layout"
    )


def resolve_entity_versions(df: DataFrame, history: DataFrame) -> DataFrame:
    """Replace ``entity_nid`` with the entity version in effect as of each row's delivery key, per ``history``."""
    changes = history.where("reloaded")
    if changes.isEmpty():
        return df
    delivery_keys = (
        df.select(*DELIVERY_KEY_COLUMNS)
        .distinct()
        .join(changes, "entity_nid", "left_semi")
    )
    versions = with_last_loaded(delivery_keys, history).selectExpr(
        *DELIVERY_KEY_COLUMNS, "last.version_nid AS in_effect"
    )
    versions = versions.where("in_effect != entity_nid")
    joined = lookup_join(df, materialize(versions), DELIVERY_KEY_COLUMNS, "left")
    return joined.withColumn(
        "entity_nid", F.coalesce("in_effect", "entity_nid")
    ).select(*df.columns)


def with_last_loaded(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join delivery keys to ``history``: ``last`` is the entity's latest row at or before the key, or null."""
    lookup_keys = deliveries.selectExpr(*DELIVERY_KEY_COLUMNS, "true AS asks")
    entries = history.selectExpr(
        *DELIVERY_KEY_COLUMNS, "struct(*) AS entry", "false AS asks"
    ).join(lookup_keys, "entity_nid", "left_semi")
    combined = entries.unionByName(lookup_keys, allowMissingColumns=True)
    order_cols = ["delivery_key", "asks"]
    filled = with_previous_value(
        combined,
        ["entity_nid"],
        order_cols,
        F.col("entry"),
        "last",
        block=delivery_day(),
    )
    return filled.where("asks").select(*DELIVERY_KEY_COLUMNS, "last")


def restore_landing_entities(df: DataFrame, history: DataFrame) -> DataFrame:
    """Restore the ``entity_nid`` that each row's files land under. Inverse of ``resolve_entity_versions``."""
    landing_nids = history.where("version_nid != entity_nid").selectExpr(
        "version_nid AS entity_nid", "entity_nid AS first"
    )
    joined = lookup_join(df, landing_nids.distinct(), ["entity_nid"], "left")
    return joined.withColumn("entity_nid", F.coalesce("first", "entity_nid")).select(
        *df.columns
    )


def detect(
    lines: DataFrame,
    fields: DataFrame,
    text_format: TextFormat = QUOTED_CSV,
    history: DataFrame | None = None,
) -> DataFrame:
    """Classify each file's schema drift and list its added and dropped columns.

    ``drift`` is one of ``none``, ``reordered``, ``changed`` or ``unreadable``. If the lake's schema ``history``
    is given, each file is compared with the entity version in effect for its delivery.
    """
    if history is not None:
        return restore_landing_entities(
            detect(resolve_entity_versions(lines, history), fields, text_format),
            history,
        )
    files = (
        records.filter_data_lines(lines, text_format)
        .select(*FILE_KEY_COLUMNS)
        .distinct()
    )
    observed = headers(lines, text_format).selectExpr(
        *FILE_KEY_COLUMNS, "transform(header_names, n -> coalesce(n, '')) AS observed"
    )
    # Disable the field limit: the output lists every field missing from a header, so all layouts are needed.
    expected = records.get_entity_layouts(fields, lines, max_fields=None)
    return (
        files.join(observed, FILE_KEY_COLUMNS, "left")
        .join(expected, "entity_nid", "left")
        .withColumn("expected", F.coalesce("field_names", F.array()))
        .withColumns(
            {
                "added_columns": F.sort_array(F.array_except("observed", "expected")),
                "dropped_columns": F.sort_array(F.array_except("expected", "observed")),
            }
        )
        .selectExpr(
            *FILE_KEY_COLUMNS,
            """CASE WHEN observed IS NULL THEN 'unreadable'
                    WHEN observed = expected THEN 'none'
                    WHEN size(added_columns) + size(dropped_columns) = 0 THEN 'reordered'
                    ELSE 'changed' END AS drift""",
            "added_columns",
            "dropped_columns",
        )
    )


def get_delivery_headers(
    lines: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """Return each delivery's ``header_names``, taken from its first file with a well-formed header, if any."""
    first_valid = F.expr(
        "min_by(header_names, if(header_names IS NULL, NULL, file_name)) AS header_names"
    )
    return (
        headers(lines, text_format)
        .groupBy(*DELIVERY_KEY_COLUMNS)
        .agg(first_valid)
        .where("header_names IS NOT NULL")
    )


def delivery_day() -> Column:
    """Return the ``yyyyMMdd`` prefix of ``delivery_key``. An entity has at most 86,400 keys per day."""
    return F.substring("delivery_key", 1, 8)


def detect_schema_changes(deliveries: DataFrame) -> DataFrame:
    """Detect header changes in new deliveries, partitioned by entity and preceding loaded delivery (``after_key``).

    ``reloaded`` is true if a header differs from the previous one, or is the first and fails ``matches_layout``.
    ``earlier_changes`` counts the entity's preceding changes, and ``follows_change`` indicates whether
    any of them falls between the loaded delivery and the current one.
    """
    day, key = delivery_day(), F.col("delivery_key")
    partition_cols = ["entity_nid", "after_key"]
    lagged = with_previous_value(
        deliveries,
        partition_cols,
        ["delivery_key"],
        F.col("header_names"),
        "previous",
        block=day,
    )
    flagged = lagged.withColumn(
        "reloaded", F.expr("coalesce(header_names != previous, NOT matches_layout)")
    )
    is_change = F.col("reloaded")
    scans = {
        "earlier_changes": PrefixScan(is_change.cast("int")),
        "last_change": PrefixScan.greatest(F.when(is_change, key)),
    }
    cumulative = with_prefix_scans(
        flagged, ["entity_nid"], "delivery_key", day, **scans
    ).fillna(0, "earlier_changes")
    follows_change = F.expr("coalesce(last_change >= after_key, false)")
    return cumulative.withColumn("follows_change", follows_change).drop(
        "previous", "last_change"
    )
