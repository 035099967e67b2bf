"""Summarise numeric field distributions as compact KLL sketches that can be merged across deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.datatypes import NUMERIC_TYPES, parse_number
from lakeintake.operators.drift import delivery_day
from lakeintake.operators.ordering import PrefixScan, with_prefix_scans

# KLL parameter k. A sketch retains about 3 * k values, with a rank error below 0.4% at 99% confidence.
SKETCH_SIZE = 800
# Number of evenly spaced quantiles used to compare distributions. Adds an error of at most 1 / GRID_POINTS.
GRID_POINTS = 100


def build_quantile_sketches(values: DataFrame) -> DataFrame:
    """Compute the ``value_count`` and KLL ``sketch`` of parsed values per numeric field and delivery."""
    number = parse_number(F.col("field_value"), F.col("data_type"), "double") + 0.0
    numeric_values = values.where(F.col("data_type").isin(*NUMERIC_TYPES)).withColumn(
        "number", number
    )
    return numeric_values.groupBy("entity_nid", "delivery_key", "field_nid").agg(
        F.count("number").alias("value_count"),
        F.kll_sketch_agg_double("number", SKETCH_SIZE).alias("sketch"),
    )


def quantiles(sketches: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return each field's ``delivery_count``, ``value_count`` and uninterpolated quantiles at ``probabilities``."""
    merged = sketches.groupBy("field_nid").agg(
        F.count("*").alias("delivery_count"),
        F.sum("value_count").alias("value_count"),
        _merged("sketch").alias("all"),
    )
    return merged.withColumn("quantiles", _get_quantiles("all", probabilities)).drop(
        "all"
    )


def compute_distribution_shifts(sketches: DataFrame) -> DataFrame:
    """Compare each delivery of a field with all earlier ones, returning counts, medians and ``shift``.

    ``shift`` is the Kolmogorov-Smirnov distance: the maximum difference between the two empirical CDFs.
    """
    scans = {
        "history_count": PrefixScan(F.col("value_count")),
        "history": PrefixScan(F.col("sketch"), _merged, F.kll_sketch_merge_double),
    }
    with_history = with_prefix_scans(
        sketches, ["field_nid"], "delivery_key", delivery_day(), **scans
    )
    return with_history.where("history_count > 0").select(
        "field_nid",
        "delivery_key",
        "value_count",
        "history_count",
        _get_quantiles("sketch", [0.5])[0].alias("delivery_median"),
        _get_quantiles("history", [0.5])[0].alias("history_median"),
        _ks_distance("sketch", "history").alias("shift"),
    )


def _merged(sketch: str) -> Column:
    return F.kll_merge_agg_double(sketch, SKETCH_SIZE)


def _get_quantiles(sketch: str, probabilities: Sequence[float]) -> Column:
    ranks = F.expr(f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})")
    return F.kll_sketch_get_quantile_double(sketch, ranks)


def _ks_distance(left: str, right: str) -> Column:
    """Approximate the Kolmogorov-Smirnov distance between two sketches.

    Scans both quantile grids in order, adding +1 or -1 per point, and measures the gap wherever the value changes.
    """

    def build_cdf_steps(sketch: str, step: int) -> Column:
        grid = _get_quantiles(
            sketch, [(point + 0.5) / GRID_POINTS for point in range(GRID_POINTS)]
        )
        return F.transform(
            grid,
            lambda value: F.struct(value.alias("value"), F.lit(step).alias("step")),
        )

    def update_gap(acc: Column, point: Column) -> Column:
        max_gap = F.greatest(
            acc["widest"], F.when(point["value"] > acc["value"], F.abs(acc["lead"]))
        )
        gap = acc["lead"] + point["step"]
        return F.struct(
            point["value"].alias("value"), gap.alias("lead"), max_gap.alias("widest")
        )

    initial = F.expr("struct(double(NULL) AS value, 0 AS lead, 0 AS widest)")
    return (
        F.aggregate(
            F.sort_array(
                F.concat(build_cdf_steps(left, 1), build_cdf_steps(right, -1))
            ),
            initial,
            update_gap,
        )["widest"]
        / GRID_POINTS
    )
