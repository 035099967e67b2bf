"""Upsert imported change records into a current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.runtime import run_in_parallel
from lakeintake.sources.folders import folder_name
from lakeintake.sources.versions import UpsertTable


def merge_changes(
    changes: DataFrame, table: UpsertTable, quarantine: str, run: str
) -> None:
    """Upsert one batch of ``changes``. A late-arriving row never overwrites a newer one.

    Rows with a null key or ordering column overwrite the ``run`` partition of the ``quarantine``
    directory, so the quarantine write is also idempotent.
    """
    is_complete = F.lit(True)
    for column in (*table.keys, *table.order):
        is_complete &= F.isnotnull(column)
    run_in_parallel(
        changes.sparkSession,
        lambda: table.merge(changes.where(is_complete)),
        lambda: changes.where(~is_complete).write.parquet(
            f"{quarantine}/run={folder_name(run)}", mode="overwrite"
        ),
    )
