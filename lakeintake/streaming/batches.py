"""Micro-batch stream execution and message deduplication across batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.runtime import run_in_parallel, removing_intermediates
from lakeintake.schemas import MESSAGE_KEY_COLUMNS
from lakeintake.sources import folders
from lakeintake.sources.formats import PARQUET
from lakeintake.sources.tables import empty_table

# Takes a micro-batch and its id. Must be idempotent because Spark replays an interrupted batch on restart.
BatchHandler = Callable[[DataFrame, int], None]

_SEEN_SCHEMA = "topic string, partition_no bigint, offset_no bigint, batch_id bigint"


@dataclass(frozen=True)
class Polling:
    """Poll for new input every ``interval_seconds``, for a total of ``duration_seconds``."""

    interval_seconds: float
    duration_seconds: float


def run(
    stream: DataFrame,
    handler: BatchHandler,
    destination: str,
    polling: Polling | None = None,
) -> None:
    """Process ``stream`` with ``handler`` for the ``polling`` duration, then drain the remaining input.

    The checkpoint is stored under ``destination``, so a later call resumes where this one ended or was interrupted.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with removing_intermediates():
            handler(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{destination}/progress"
    )
    if polling and polling.duration_seconds > 0:
        query = writer.trigger(
            processingTime=f"{int(polling.interval_seconds * 1000)} milliseconds"
        ).start()
        try:
            query.awaitTermination(polling.duration_seconds)
        finally:
            query.stop()
    writer.trigger(availableNow=True).start().awaitTermination()


def with_message_deduplication(handler: BatchHandler, destination: str) -> BatchHandler:
    """Wrap ``handler`` to deduplicate messages across batches, no matter how late a duplicate arrives.

    Doing this with streaming state would require unbounded state. Instead, each batch's offsets are
    written to an index partitioned by append date. Duplicates share the same append timestamp, so a
    batch is checked only against the partitions for the dates that it contains.
    """
    index_path = f"{destination}/seen_offsets"

    def handle_new_messages(batch: DataFrame, batch_id: int) -> None:
        offsets = batch.selectExpr(
            *MESSAGE_KEY_COLUMNS,
            f"{batch_id}L AS batch_id",
            "string(date(appended_at)) AS day",
        )
        seen = _prune_offset_index(offsets, index_path).where(
            F.col("batch_id") < batch_id
        )
        run_in_parallel(
            batch.sparkSession,
            lambda: handler(
                batch.dropDuplicates(MESSAGE_KEY_COLUMNS).join(
                    seen, MESSAGE_KEY_COLUMNS, "left_anti"
                ),
                batch_id,
            ),
            lambda: PARQUET.write_partitions(
                offsets.distinct(), index_path, ["day"], append=True
            ),
        )

    return handle_new_messages


def _prune_offset_index(offsets: DataFrame, index_path: str) -> DataFrame:
    """Read only the index partitions for the days in ``offsets``, starting from their minimum offset."""
    spark = offsets.sparkSession
    stored_days = set(folders.children(spark, index_path))
    daily_minimums = (
        offsets.groupBy("day").agg(F.min("offset_no")).collect() if stored_days else []
    )
    min_offsets = {
        f"{index_path}/day={day}": offset
        for day, offset in daily_minimums
        if f"day={day}" in stored_days
    }
    if not min_offsets:
        return empty_table(spark, _SEEN_SCHEMA)
    return (
        spark.read.schema(_SEEN_SCHEMA)
        .parquet(*min_offsets)
        .where(F.col("offset_no") >= min(min_offsets.values()))
    )
