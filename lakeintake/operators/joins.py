"""Joins that handle skewed (hot) keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.digests import row_hash
from lakeintake.runtime import fits_broadcast, materialize, materialize_counted

# Keys can compress to almost nothing on disk, so stored size alone does not guarantee that they fit in memory.
MAX_BROADCAST_ROWS = 1_000_000
# Approximate maximum number of table-side rows per task for a key that is hot on both sides of a join.
ROWS_PER_SLICE = 1000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot_by: Sequence[str] | None = None,
    table_rows: int = 0,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key. Supports inner and all left join types.

    The table is broadcast if its estimated size, or failing that its materialized size, is small enough,
    which avoids shuffling ``rows``. Otherwise hot keys are salted. They are detected by counting ``rows``
    by ``join_keys``, or by only the ``hot_by`` subset when the other keys are expensive to compute. Pass
    ``table_rows`` for a materialized table with a known row count: a table with too many rows is not
    broadcast, regardless of its reported size.
    """
    if how in ("left_semi", "left_anti"):
        table = table.select(*join_keys)
    if table_rows <= MAX_BROADCAST_ROWS and not fits_broadcast(table):
        table, table_rows = materialize_counted(table)
    if table_rows > MAX_BROADCAST_ROWS or not fits_broadcast(table):
        return _salted_join(
            rows, table, list(join_keys), how, list(hot_by or join_keys)
        )
    return rows.join(F.broadcast(table), list(join_keys), how)


@dataclass(frozen=True)
class FanOutTable:
    """A table prepared for many-to-many joins where a key may be hot on both sides; see ``fan_out``."""

    key: str
    calm: DataFrame
    sliced: DataFrame | None = None

    def join(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` to the table."""
        joined = rows.join(self.calm, self.key)
        if self.sliced is None:
            return joined
        partition_keys = [self.key, "_slice"]
        # Fix the partition count because Spark would size tasks by the input, and the output is much larger.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        replicated_rows = rows.join(
            self.sliced.select(*partition_keys).distinct(), self.key
        ).repartition(num_partitions, *partition_keys)
        slices = self.sliced.repartition(num_partitions, *partition_keys).hint("merge")
        return joined.unionByName(
            replicated_rows.join(slices, partition_keys).drop("_slice")
        )

    def plus(self, calm: DataFrame) -> FanOutTable:
        """Return the table with the ``calm`` rows appended. These should contain no hot keys."""
        return replace(self, calm=self.calm.unionByName(calm))

    def shuffled(self) -> FanOutTable:
        """Return the table with a sort-merge join hint. A broadcast hint on the other side takes precedence."""
        return replace(self, calm=self.calm.hint("merge"))


def fan_out(table: DataFrame, key: str) -> FanOutTable:
    """Split the rows of each hot ``key`` in a materialized ``table`` into slices, each joined by one task."""
    slice_counts = (
        table.groupBy(key)
        .agg(F.ceil(F.count("*") / ROWS_PER_SLICE).alias("_slices"))
        .where("_slices > 1")
    )
    if slice_counts.isEmpty():
        return FanOutTable(key, table)
    slice_counts = materialize(slice_counts)
    sliced = (
        table.join(slice_counts, key)
        .withColumn("_slice", F.pmod(row_hash(table), "_slices"))
        .drop("_slices")
    )
    return FanOutTable(
        key,
        materialize(table.join(slice_counts, key, "left_anti")),
        materialize(sliced),
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, join_keys: list[str], how: str, hot_by: list[str]
) -> DataFrame:
    """Join with one salt per shuffle partition that a key would fill, replicating its table rows for each salt."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(rows.groupBy(*hot_by).agg(F.count("*").alias("_rows")))
    rows_per_partition = (
        key_counts.agg(F.sum("_rows")).first()[0] or 1
    ) / num_partitions
    # The broadcast is bounded because fewer than num_partitions keys can exceed the average partition size.
    hot_keys = F.broadcast(
        key_counts.select(
            *hot_by, F.ceil(F.col("_rows") / rows_per_partition).alias("_salts")
        ).where("_salts > 1")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, hot_by, "left").withColumn("_salt", salt).drop("_salts")
        )

    salt_count = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(
        rows, F.pmod(F.xxhash64(row_hash(rows), F.spark_partition_id()), salt_count)
    )
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted_rows.join(
        replicated_table.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
