"""Ingest topics into the lake as raw bytes, text or parsed JSON.

Writes are idempotent: output is partitioned by batch ID, so a replayed micro-batch overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.functions.documents import JsonField
from lakeintake.functions.text import decode_utf8
from lakeintake.functions.times import to_naive_utc, time_literal, time_to_key
from lakeintake.operators.messages import ACCOUNT_CHANGE_MEMBERS, parse_json
from lakeintake.schemas import SCHEMAS
from lakeintake.sources import folders
from lakeintake.sources.formats import JSON_LINES, PARQUET
from lakeintake.sources.typed_tables import GOOD, QUARANTINE, REJECTED_KEY
from lakeintake.streaming.batches import Polling, with_message_deduplication, run
from lakeintake.streaming.brokers import Broker

LISTEN_INTERVAL_SECONDS = 5

_TEXT_SCHEMA = "partition_no bigint, offset_no bigint, appended_at timestamp_ntz, message_text string"


def capture_backlog(
    spark: SparkSession,
    broker: Broker,
    destination: str,
    topics: Sequence[str] | None = None,
    from_beginning: bool = True,
) -> DataFrame:
    """Ingest the backlog of ``topics`` (all if None) as raw bytes and return all messages ingested so far.

    If ``from_beginning`` is False, messages appended before the first call are skipped.
    """
    output_dir = f"{destination}/messages"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # No rebalance needed: deduplication has already distributed the messages evenly.
        output_df = batch_df.withColumn("batch_id", F.lit(batch_id))
        PARQUET.write_partitions(
            output_df, output_dir, ["topic", "batch_id"], rebalance=False
        )

    since = None if from_beginning else _get_initial_start_time(spark, destination)
    run(
        broker.subscribe(spark, topics, since),
        with_message_deduplication(write_batch, destination),
        destination,
    )
    return PARQUET.read(spark, output_dir, SCHEMAS["topic_messages"]).drop("batch_id")


def capture_interval(
    spark: SparkSession,
    broker: Broker,
    destination: str,
    topic: str,
    seconds: float,
    start: datetime | None = None,
) -> DataFrame:
    """Write the text of messages appended within ``seconds`` after ``start`` as JSON Lines and return the rows.

    The query polls until the interval ends and then stops automatically; a past interval is read
    from the broker without waiting. ``message_text`` is null for values that are not valid UTF-8.
    """
    start = to_naive_utc(start or _get_initial_start_time(spark, destination))
    end = start + timedelta(seconds=seconds)
    output_dir = f"{destination}/messages"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        message_text = decode_utf8(F.col("msg_value")).alias("message_text")
        output_df = batch_df.select(
            "partition_no", "offset_no", "appended_at", message_text
        )
        JSON_LINES.writer(output_df).save(
            f"{output_dir}/batch_id={batch_id}", mode="overwrite"
        )

    stream_df = broker.subscribe(spark, [topic], start).where(
        (F.col("appended_at") >= time_literal(start))
        & (F.col("appended_at") < time_literal(end))
    )
    remaining_seconds = (end - to_naive_utc(datetime.now(timezone.utc))).total_seconds()
    run(
        stream_df,
        with_message_deduplication(write_batch, destination),
        destination,
        Polling(LISTEN_INTERVAL_SECONDS, remaining_seconds),
    )
    return JSON_LINES.read(spark, output_dir, _TEXT_SCHEMA).drop("batch_id")


@dataclass(frozen=True)
class JsonLanding:
    """Sink for a JSON topic. Messages matching ``members`` are parsed; others are quarantined with their raw bytes.

    If set, ``hourly_by`` names an event-time field used to partition messages into one delivery per hour.
    Late-arriving messages are added to the partition for their event hour.
    """

    destination: str
    members: Sequence[JsonField] = ACCOUNT_CHANGE_MEMBERS
    hourly_by: str | None = None

    def land(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch and store its valid and invalid messages in a single write."""
        is_valid = F.col("is_valid")
        partition_cols = {"lake_zone": F.when(is_valid, GOOD).otherwise(QUARANTINE)}
        if self.hourly_by:
            hour_key = F.rpad(
                F.substring(time_to_key(F.col(self.hourly_by)), 1, 10), 14, "0"
            )
            partition_cols["delivery_key"] = F.coalesce(hour_key, F.lit(REJECTED_KEY))
        partition_cols["batch_id"] = F.lit(batch_id)
        output_df = parse_json(batch_df, self.members).withColumns(
            {**partition_cols, "msg_value": F.when(~is_valid, F.col("msg_value"))}
        )
        PARQUET.write_partitions(output_df, self._folder, list(partition_cols))

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages; ``is_valid`` distinguishes parsed rows from quarantined ones."""
        return PARQUET.read(spark, self._folder, self._schema)

    def valid(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Read the valid messages. Filtering by ``batch_id`` is only supported when ``hourly_by`` is unset."""
        batch_suffix = "" if batch_id is None else f"/batch_id={batch_id}"
        return PARQUET.read(
            spark, f"{self._folder}/lake_zone={GOOD}{batch_suffix}", self._schema
        )

    @property
    def _folder(self) -> str:
        return f"{self.destination}/messages"

    @property
    def _schema(self) -> str:
        payload_fields = [f"`{field.name}` {field.data_type}" for field in self.members]
        partition_fields = ["delivery_key string"] if self.hourly_by else []
        return ", ".join(
            [
                SCHEMAS["topic_messages"],
                "is_valid boolean",
                *payload_fields,
                *partition_fields,
            ]
        )


def capture_json(
    spark: SparkSession,
    broker: Broker,
    topic: str,
    landing: JsonLanding,
    polling: Polling | None = None,
) -> None:
    """Ingest a JSON topic for the ``polling`` duration, then drain the remaining backlog."""
    write_batch = with_message_deduplication(landing.land, landing.destination)
    run(broker.subscribe(spark, [topic]), write_batch, landing.destination, polling)


def _get_initial_start_time(spark: SparkSession, destination: str) -> datetime:
    """Return when the capture into ``destination`` first started, persisting the time so it survives restarts."""
    path = f"{destination}/first_started.json"
    if folders.read_json_file(spark, path) is None:
        folders.write_json_file(spark, path, datetime.now(timezone.utc).isoformat())
    return datetime.fromisoformat(folders.read_json_file(spark, path))
