"""Profiles of landed fields, computed from ``records.field_values``, and preview samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import (
    DECIMAL_TYPE,
    NUMERIC_TYPES,
    parse_number,
    to_catalog_type,
)
from lakeintake.functions.digests import column
from lakeintake.operators.ordering import top_n_per_group
from lakeintake.runtime import materialize
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, LINE_KEY_COLUMNS

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Each HyperLogLog sketch has 2^14 registers: at most about 8 KB, for a standard error of 0.8%.
SKETCH_BITS = 14

MEASURES_SCHEMA = f"""
    record_count bigint, null_count bigint, distinct_count bigint, min_text string, max_text string,
    min_length int, max_length int, min_number {DECIMAL_TYPE}, max_number {DECIMAL_TYPE}"""
PROFILE_SCHEMA = (
    f"field_nid bigint, delivery_key string, entity_nid bigint, {MEASURES_SCHEMA}"
)


def field_profiles(
    values: DataFrame,
    place: Sequence[str] = ("field_nid", "delivery_key", "entity_nid"),
) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max values and lengths, grouped by the ``place`` columns.

    Pre-aggregating by value distributes a large field across the cluster.
    """
    return (
        values.groupBy(*place, "data_type", "field_value")
        .count()
        .withColumn("number", parse_number(F.col("field_value"), F.col("data_type")))
        .groupBy(*place)
        .agg(
            F.sum("count").alias("record_count"),
            F.expr("sum(if(field_value IS NULL, count, 0)) AS null_count"),
            F.count("field_value").alias("distinct_count"),
            F.min("field_value").alias("min_text"),
            F.max("field_value").alias("max_text"),
            F.min(F.length("field_value")).alias("min_length"),
            F.max(F.length("field_value")).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def profile_columns(rows: DataFrame, group_column: str) -> DataFrame:
    """Compute ``field_profiles`` for the other columns of a typed table, per ``field_name`` and ``group_column``."""
    field_structs = [
        F.struct(
            F.lit(field.name).alias("field_name"),
            F.lit(to_catalog_type(field.dataType)).alias("data_type"),
            column(field.name).cast("string").alias("field_value"),
        )
        for field in rows.drop(group_column).schema
    ]
    return field_profiles(
        rows.select(group_column, F.inline(F.array(*field_structs))),
        ["field_name", group_column],
    )


def get_top_values(values: DataFrame, limit: int) -> DataFrame:
    """Return each field's ``limit`` most frequent values and their share of its non-null values."""
    counts = values.groupBy("field_nid", "field_value").agg(
        F.count("field_value").alias("count")
    )
    counts = materialize(counts.where("count > 0"))
    totals = counts.groupBy("field_nid").agg(F.sum("count").alias("total"))
    top_values = top_n_per_group(
        counts,
        ["field_nid"],
        [F.desc("count"), "field_value"],
        limit,
        rank="value_rank",
    )
    return top_values.join(totals, "field_nid").selectExpr(
        "field_nid",
        "value_rank",
        "field_value",
        "count AS value_count",
        "count / total AS value_share",
    )


def build_distinct_sketches(values: DataFrame) -> DataFrame:
    """Compute the non-null count and a mergeable HyperLogLog sketch per field and delivery."""
    return values.groupBy("field_nid", "delivery_key").agg(
        F.count("field_value").alias("value_count"),
        F.hll_sketch_agg("field_value", SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each field's distinct count by merging its sketches from ``build_distinct_sketches``."""
    return sketches.groupBy("field_nid").agg(
        F.count("*").alias("delivery_count"),
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def quantiles(values: DataFrame) -> DataFrame:
    """Compute approximate ``QUANTILES`` for each numeric field, ignoring values that are invalid for its type."""
    number = parse_number(F.col("field_value"), F.col("data_type"), "double")
    numeric_values = values.where(F.col("data_type").isin(*NUMERIC_TYPES)).select(
        "field_nid", number.alias("number")
    )
    estimates = F.percentile_approx(
        "number", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        numeric_values.groupBy("field_nid")
        .agg(F.count("number").alias("value_count"), estimates.alias("estimates"))
        .where("value_count > 0")
        .selectExpr(
            "field_nid",
            "value_count",
            *[f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)],
        )
    )


def sample(records: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` records per delivery and add the delivery's ``record_count``.

    Selects the records with the lowest line key hashes, so the sample is uniform and
    does not depend on row order or partitioning.
    """
    sort_keys = [F.xxhash64(F.lit(seed), *LINE_KEY_COLUMNS), "file_name", "line_no"]
    counts = records.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        F.count("*").alias("record_count")
    )
    return (
        top_n_per_group(records, DELIVERY_KEY_COLUMNS, sort_keys, size)
        .drop("rank")
        .join(counts, DELIVERY_KEY_COLUMNS)
    )


def count_nulls(rows: DataFrame) -> DataFrame:
    """Return one row per column of a typed table, with its name, position, total row count and null count."""
    null_counts = F.array(
        *[F.count_if(rows[i].isNull()) for i in range(len(rows.columns))]
    )
    counts = rows.agg(F.count("*").alias("row_count"), null_counts.alias("nulls"))
    return counts.select(
        "row_count", F.posexplode("nulls").alias("place", "null_count")
    ).select(
        F.get(F.lit(rows.columns), F.col("place")).alias("field_name"),
        F.expr("place + 1 AS field_position"),
        "row_count",
        "null_count",
    )
