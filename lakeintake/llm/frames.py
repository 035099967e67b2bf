"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.runtime import materialize, removing_intermediates

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = 4 * 1024 * 1024
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**19
# Physical plan leaf nodes that return rows in the same order on every read.
_DETERMINISTIC_SCANS = {"FileSourceScanExec", "LocalTableScanExec", "RangeExec"}


class _RefCountedSetting:
    """A session setting that stays enabled while any concurrent job needs it, and is then restored."""

    def __init__(self, name: str) -> None:
        self._name, self._lock = name, Lock()
        self._holders: Counter[SparkSession] = Counter()
        self._earlier: dict[SparkSession, str] = {}

    @contextmanager
    def held_on(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._earlier.setdefault(spark, spark.conf.get(self._name))
            spark.conf.set(self._name, "true")
            self._holders[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._holders[spark] -= 1
                if not self._holders[spark]:
                    del self._holders[spark]
                    spark.conf.set(self._name, self._earlier.pop(spark))


_SHUFFLE_CLEANUP = _RefCountedSetting(SHUFFLE_CLEANUP_SETTING)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def distilled(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` in the shared directory and clean up all intermediate data.

    Each step's shuffle files are deleted as soon as the step is materialized, so the disk only has to
    hold the largest step rather than the sum of all steps.
    """
    outer_context = copy_context()
    with _SHUFFLE_CLEANUP.held_on(spark), removing_intermediates():
        return outer_context.run(materialize, build())


def text_bytes(text_column: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))


def valid_text(text_column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so that it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any column of the same name."""
    struct_column = unique_column_name(df, "fields")
    with_struct = df.withColumn(struct_column, struct)
    fields = with_struct.schema[struct_column].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_column)[field] for field in fields}
    ).drop(struct_column)


def ensure_deterministic_order(df: DataFrame, *keys: str) -> DataFrame:
    """Return ``df`` in a deterministic row order, so that a retried task produces the same blocks.

    File scans are already deterministic. Shuffled rows arrive in fetch order, as may rows from a
    cache, an RDD or a database, so these are sorted by ``keys`` within each partition.
    """
    return (
        df
        if _has_deterministic_order(df._jdf.queryExecution().executedPlan())
        else df.sortWithinPartitions(*keys)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, so the plan is the same at any data size."""
    return df.hint("merge")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys_df``, without shuffling ``df``. A join on the key must follow.

    Each key sets three bits in one word of a Bloom filter. The false positive rate rises as the filter fills up.
    """
    key_hash = F.xxhash64(key)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = F.pmod(key_hash, BLOOM_FILTER_WORDS)
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, name: str, **keys: Column
) -> DataFrame:
    """Left join ``lookup_df`` on ``keys``, adding the matching row as the struct column ``name`` (null if unmatched)."""
    struct_df = lookup_df.select(F.struct("*").alias(name))
    return df.join(
        struct_df, [F.col(name)[column] == key for column, key in keys.items()], "left"
    )


def _has_deterministic_order(plan: Any) -> bool:
    node_type = plan.getClass().getSimpleName()
    children = plan.children()
    if node_type == "AdaptiveSparkPlanExec":
        return _has_deterministic_order(plan.initialPlan())
    if children.isEmpty():
        return node_type in _DETERMINISTIC_SCANS
    return node_type != "ShuffleExchangeExec" and all(
        map(_has_deterministic_order, map(children.apply, range(children.size())))
    )
