"""Compact per-delivery sketches for querying a field's history without rescanning its data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.operators import distributions, profiling, records
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import latest
from lakeintake.schemas import DELIVERY_KEY_COLUMNS
from lakeintake.sources.formats import PARQUET
from lakeintake.sources.lake import now_millis

_SUMMARY_SCHEMA = "field_nid bigint, delivery_key string, value_count bigint, sketch binary, summarized_at bigint"


def add_summaries(
    lines: DataFrame,
    fields: DataFrame,
    folder: str,
    text_format: TextFormat = QUOTED_CSV,
) -> None:
    """Append distinct-count sketches for ``lines``. A delivery's latest summary supersedes earlier ones."""
    sketches = profiling.build_distinct_sketches(
        records.field_values(lines, fields, text_format)
    )
    sketches.withColumn("summarized_at", F.lit(now_millis())).write.parquet(
        folder, mode="append"
    )


def estimate_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each field's delivery count, value count and approximate distinct count from the stored summaries."""
    summaries = PARQUET.read(spark, folder, _SUMMARY_SCHEMA)
    return profiling.estimate_distinct_counts(
        latest(summaries, ["field_nid", "delivery_key"], ["summarized_at"])
    )


def add_distributions(
    lines: DataFrame,
    fields: DataFrame,
    folder: str,
    text_format: TextFormat = QUOTED_CSV,
) -> None:
    """Append quantile sketches of the numeric values in ``lines``. Reloading a delivery supersedes all its sketches."""
    sketches = distributions.build_quantile_sketches(
        records.field_values(lines, fields, text_format)
    )
    # Add a marker row (null field) per delivery, so a reload with no numeric values still supersedes old sketches.
    delivery_markers = (
        records.filter_data_lines(lines, text_format)
        .select(*DELIVERY_KEY_COLUMNS)
        .distinct()
    )
    rows = sketches.unionByName(
        delivery_markers, allowMissingColumns=True
    ).sortWithinPartitions("delivery_key")
    rows.withColumn("summarized_at", F.lit(now_millis())).write.parquet(
        folder, mode="append"
    )


def range_quantiles(
    spark: SparkSession,
    folder: str,
    shares: Sequence[float],
    first_key: str = "",
    last_key: str | None = None,
) -> DataFrame:
    """Estimate each field's quantiles for deliveries ``first_key`` through ``last_key`` from the stored sketches."""
    sketches = _read_latest_distributions(spark, folder).where(
        F.col("delivery_key") >= first_key
    )
    return distributions.quantiles(
        sketches.where(F.col("delivery_key") <= last_key) if last_key else sketches,
        shares,
    )


def compute_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each delivery's numeric distribution drift against all earlier deliveries, using the stored sketches."""
    return distributions.compute_distribution_shifts(
        _read_latest_distributions(spark, folder)
    )


def _read_latest_distributions(spark: SparkSession, folder: str) -> DataFrame:
    sketches = PARQUET.read(spark, folder, f"entity_nid bigint, {_SUMMARY_SCHEMA}")
    latest_versions = sketches.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        F.max("summarized_at").alias("summarized_at")
    )
    return lookup_join(
        sketches.where("value_count > 0"),
        latest_versions,
        latest_versions.columns,
        "left_semi",
    )
