"""Size partitions by row count or uncompressed text size, for data where compressed size is misleading."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.runtime import materialize_with_metric
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, FILE_KEY_COLUMNS

# Once split into values and counted, text takes tens of times its raw size in memory.
BYTES_PER_TASK = 4 * 1024 * 1024
# Work orders and index entries each take a few hundred bytes in a sort, ten times their compressed size.
ROWS_PER_TASK = 250_000
_BLOCK_BITS = 8


def repartition_by_key(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, targeting ``ROWS_PER_TASK`` rows per partition. Small inputs are unchanged.

    Assumes the keys are not skewed. Grouping the repartitioned rows by ``keys`` needs no further shuffle.
    """
    if row_count <= ROWS_PER_TASK:
        return rows
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // ROWS_PER_TASK + 1,
    )
    return rows.repartition(num_partitions, *keys)


def copartition_for_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition two DataFrames for a sort-merge join, assuming ``row_count`` rows in total and few per key."""
    # With fewer partitions than spark.sql.shuffle.partitions, Spark would add another shuffle.
    num_partitions = max(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        row_count // ROWS_PER_TASK + 1,
    )
    return left.repartition(num_partitions, *join_keys).hint(
        "merge"
    ), right.repartition(num_partitions, *join_keys)


def apply_per_delivery(
    lines: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must treat deliveries independently, in partitions of about ``BYTES_PER_TASK`` of text.

    Spark sizes tasks by compressed bytes, which are a poor estimate of the parsed data size. Each small
    delivery goes to a single partition, so grouping within it needs no further shuffle. Large deliveries
    are partitioned by block of lines, and Spark shuffles their groups as usual.
    """
    delivery_sizes = lines.groupBy(*DELIVERY_KEY_COLUMNS).agg(
        F.expr("sum(coalesce(octet_length(line_text), 0) + 1) AS bytes")
    )
    is_large = F.col("bytes") > BYTES_PER_TASK // 2
    byte_totals = [
        F.zeroifnull(F.sum(F.when(condition, F.col("bytes"))))
        for condition in (~is_large, is_large)
    ]
    delivery_sizes, (small_bytes, large_bytes) = materialize_with_metric(
        delivery_sizes, F.struct(*byte_totals)
    )
    if small_bytes + large_bytes <= BYTES_PER_TASK:
        return transform(lines)

    def get_num_partitions(size_bytes: int) -> int:
        return max(
            lines.sparkSession.sparkContext.defaultParallelism,
            size_bytes // BYTES_PER_TASK + 1,
        )

    if not large_bytes:
        return transform(
            lines.repartition(get_num_partitions(small_bytes), *DELIVERY_KEY_COLUMNS)
        )
    # There are at most two large deliveries per task, which bounds the broadcast size.
    large_delivery_keys = F.broadcast(
        delivery_sizes.where(is_large).select(*DELIVERY_KEY_COLUMNS)
    )
    small_delivery_lines = lines.join(
        large_delivery_keys, DELIVERY_KEY_COLUMNS, "left_anti"
    ).repartition(get_num_partitions(small_bytes), *DELIVERY_KEY_COLUMNS)
    block = F.shiftright("line_no", _BLOCK_BITS)
    large_delivery_lines = lines.join(
        large_delivery_keys, DELIVERY_KEY_COLUMNS, "left_semi"
    ).repartition(get_num_partitions(large_bytes), *FILE_KEY_COLUMNS, block)
    return transform(small_delivery_lines).unionByName(transform(large_delivery_lines))
