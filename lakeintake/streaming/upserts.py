"""Streaming upserts into current-state tables.

The latest row per key is chosen by its ordering columns, never by arrival order, so redelivered
messages, late-arriving rows and replayed batches all produce the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeintake.operators.messages import ACCOUNT_CHANGE_MEMBERS
from lakeintake.sources.versions import UpsertTable
from lakeintake.streaming.batches import Polling, with_message_deduplication, run
from lakeintake.streaming.brokers import Broker
from lakeintake.streaming.captures import JsonLanding

_ACCOUNT_SCHEMA = ", ".join(
    f"{field.name} {field.data_type}" for field in ACCOUNT_CHANGE_MEMBERS
)


def follow_accounts(
    spark: SparkSession,
    broker: Broker,
    topic: str,
    destination: str,
    polling: Polling | None = None,
) -> DataFrame:
    """Merge a topic of account changes into the table in ``destination`` and return the non-deleted accounts.

    Deletes are stored as tombstones so that an older, late-arriving upsert cannot restore the account.
    """
    landing = JsonLanding(destination, ACCOUNT_CHANGE_MEMBERS)
    table = UpsertTable(
        f"{destination}/current",
        ["account"],
        ["changed_at", "partition_no", "offset_no"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing.land(batch_df, batch_id)
        changes_df = landing.valid(spark, batch_id)
        table.merge(
            changes_df.select(
                *[field.name for field in ACCOUNT_CHANGE_MEMBERS],
                "partition_no",
                "offset_no",
            )
        )

    run(
        broker.subscribe(spark, [topic]),
        with_message_deduplication(upsert_batch, destination),
        destination,
        polling,
    )
    return table.read(spark, _ACCOUNT_SCHEMA).where("op = 'upsert'").drop("op")


def upsert_order_states(
    states_df: DataFrame, destination: str, polling: Polling | None = None
) -> DataFrame:
    """Upsert streamed work-order states into the table in ``destination`` and return the latest state per order."""
    table = UpsertTable(f"{destination}/current", ["order_id"], ["order_version"])
    run(states_df, lambda batch_df, _: table.merge(batch_df), destination, polling)
    return table.read(states_df.sparkSession, states_df.schema)
