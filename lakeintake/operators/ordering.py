"""Skew-resistant, order-dependent operations that avoid processing a whole group in one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which becomes a straggler when
one file or entity holds a large share of the data. The cumulative operations here split each group
into *blocks* of consecutive rows instead. One window runs within each block, and a second, small
window over per-block aggregates carries the result across block boundaries. Rows are explicitly
repartitioned by block, because Spark would otherwise reuse an existing partitioning by key.

Key, block and order columns must not be null, and block IDs must be non-decreasing in sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeintake.runtime import materialize

BLOCK_BITS = 16
NUM_SALTS = 256
# Maximum number of leading rows merged in a single task for pagination; deeper pages use a distributed sort.
MAX_HEAD_ROWS = 100_000


def position_block(position_col: str) -> Column:
    """Bucket line numbers, offsets or other integers into blocks of 65,536 consecutive values."""
    return F.shiftright(position_col, BLOCK_BITS)


def with_range_blocks(rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Materialize ``rows`` in similarly sized blocks, range-partitioned by ``columns``, which may have ties or skew."""
    return materialize(
        rows.repartitionByRange(*columns).withColumn(name, F.spark_partition_id())
    )


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` for each key. Partial aggregation deduplicates before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order))
    return rows.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based row number in the column ``rank``.

    Up to ``windowGroupLimitThreshold``, Spark pushes the limit below the shuffle. For larger
    limits, first take the top rows of each salted subgroup to reduce skew from hot keys.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_keys: Sequence[Column | str]
    ) -> DataFrame:
        ranked = candidates.withColumn(
            rank,
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order)),
        )
        return ranked.where(F.col(rank) <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows, [*keys, F.pmod(F.xxhash64(*rows.columns), F.lit(NUM_SALTS))]
        )
    return rank_and_limit(rows, keys)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column | None = None,
    **measures: Column,
) -> DataFrame:
    """Add two columns for each of ``measures``: its inclusive running sum and its per-key total, ``<name>_total``."""
    rows_with_block = rows.withColumns(
        {"_block": position_block(order) if block is None else block, **measures}
    )
    group_window = Window.partitionBy(*keys)
    prior_blocks_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_prefixes = (
        rows_with_block.groupBy(*keys, "_block")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *keys,
            "_block",
            *[
                F.coalesce(F.sum(name).over(prior_blocks_window), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows_with_block.repartition(*keys, "_block")
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .join(block_prefixes, [*keys, "_block"])
        .withColumns(
            {name: F.col(name) + F.col(f"_before_{name}") for name in measures}
        )
        .drop("_block", *[f"_before_{name}" for name in measures])
    )


class PrefixScan(NamedTuple):
    """A prefix scan definition: an input ``value``, an associative ``aggregate`` and a ``merge`` for partial results."""

    value: Column
    aggregate: Callable[[str], Column] = F.sum
    merge: Callable[[Column, Column], Column] = lambda left, right: left + right

    @classmethod
    def greatest(cls, value: Column) -> PrefixScan:
        return cls(value, F.max, F.greatest)


def with_prefix_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column | None = None,
    **scans: PrefixScan,
) -> DataFrame:
    """Add a column for each of ``scans`` with its aggregate over the key's preceding rows, or null if there are none."""
    rows_with_block = rows.withColumn(
        "_block", position_block(order) if block is None else block
    )
    rows_with_block = rows_with_block.withColumns(
        {name: scan.value for name, scan in scans.items()}
    )
    agg_exprs = {name: scan.aggregate(name) for name, scan in scans.items()}
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        rows_with_block.groupBy(*keys, "_block")
        .agg(*[agg_expr.alias(name) for name, agg_expr in agg_exprs.items()])
        .select(
            *keys,
            "_block",
            *[
                agg_expr.over(prior_blocks_window).alias(f"_{name}")
                for name, agg_expr in agg_exprs.items()
            ],
        )
    )
    prior_rows_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_results = {name: (F.col(f"_{name}"), F.col(name)) for name in scans}
    return (
        rows_with_block.repartition(*keys, "_block")
        .withColumns(
            {
                name: agg_expr.over(prior_rows_window)
                for name, agg_expr in agg_exprs.items()
            }
        )
        .join(block_prefixes, [*keys, "_block"])
        .withColumns(
            {
                name: F.coalesce(scans[name].merge(*partials), *partials)
                for name, partials in partial_results.items()
            }
        )
        .drop("_block", *[f"_{name}" for name in scans])
    )


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add the column ``name`` with the last non-null ``value`` among the key's preceding rows."""
    rows_with_block = rows.withColumns(
        {"_block": position_block(order[0]) if block is None else block, name: value}
    )
    last_value = F.last(name, ignorenulls=True)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        rows_with_block.groupBy(*keys, "_block")
        .agg(F.max_by(name, F.when(F.isnotnull(name), F.struct(*order))).alias(name))
        .select(*keys, "_block", last_value.over(prior_blocks_window).alias("_carried"))
    )
    prior_rows_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows_with_block.repartition(*keys, "_block")
        .withColumn(name, last_value.over(prior_rows_window))
        .join(block_prefixes, [*keys, "_block"])
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_block", "_carried")
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the exact median of the integer column ``value`` per key, by rank rather than by buffering in memory."""
    value_counts = (
        rows.where(F.isnotnull(value))
        .groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = with_running_totals(
        value_counts, keys, value, up_to=F.col("copies")
    )
    middle_values = cumulative_counts.where(
        "2 * (up_to - copies) <= up_to_total AND up_to_total <= 2 * up_to"
    )
    return middle_values.groupBy(*keys).agg(F.avg(value).alias(name))


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Add consecutive 1-based row numbers in the current order. Only one summary row per partition is collected."""
    rows_with_ids = materialize(
        rows.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        rows_with_ids.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, first_id, _), start in zip(
        partition_stats, accumulate((size for _, _, size in partition_stats), initial=1)
    ):
        offsets[partition_id] = start - first_id
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return rows_with_ids.withColumn(name, F.col("_id") + partition_offset).drop(
        "_part", "_id"
    )


def page(rows: DataFrame, order: Sequence[Column], start: int, count: int) -> DataFrame:
    """Return up to ``count`` rows from offset ``start``, with ``list_position`` and the total row count as ``full_size``."""
    if start < 0 or count < 0:
        raise ValueError("A page's start and count cannot be negative")
    end = start + count
    if end <= MAX_HEAD_ROWS:
        position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered_rows = (
            rows.orderBy(*order).limit(end).withColumn("list_position", position)
        )
    else:
        numbered_rows = number_rows(rows.orderBy(*order), "list_position")
    page_rows = numbered_rows.where(F.col("list_position").between(start + 1, end))
    return page_rows.select(
        "list_position",
        *rows.columns,
        rows.select(F.count("*")).scalar().alias("full_size"),
    )
