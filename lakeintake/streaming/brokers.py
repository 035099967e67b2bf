"""Message brokers. Each broker returns a streaming DataFrame with the ``topic_messages`` schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.functions.times import to_epoch_millis, millis_to_time, time_literal
from lakeintake.schemas import SCHEMAS


class Broker(Protocol):
    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None,
        since: datetime | None = None,
    ) -> DataFrame:
        """Stream messages from ``topics`` (all if None), starting at ``since`` (the earliest offset if None)."""


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None,
        since: datetime | None = None,
    ) -> DataFrame:
        return from_kafka_columns(
            spark.readStream.format("kafka")
            .options(**self.reader_options(topics, since))
            .load()
        )

    def reader_options(
        self, topics: Sequence[str] | None, since: datetime | None
    ) -> dict[str, str]:
        """Build the Spark Kafka source options for a subscription."""
        topic_options = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        if since is None:
            offset_options = {"startingOffsets": "earliest"}
        else:
            offset_options = {
                "startingTimestamp": str(to_epoch_millis(since)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            **topic_options,
            **offset_options,
            **self.options,
        }


@dataclass(frozen=True)
class FolderBroker:
    """Broker backed by Parquet files that another process writes to ``folder`` or its subfolders."""

    folder: str
    files_per_batch: int | None = None

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str] | None,
        since: datetime | None = None,
    ) -> DataFrame:
        messages = watch_folder(
            spark, self.folder, SCHEMAS["topic_messages"], self.files_per_batch
        )
        if topics is not None:
            messages = messages.where(F.col("topic").isin(list(topics)))
        return (
            messages
            if since is None
            else messages.where(F.col("appended_at") >= time_literal(since))
        )


def watch_folder(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in ``folder`` or its subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the ``topic_messages`` schema, with timestamps in UTC."""
    return messages.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        millis_to_time(F.unix_millis("timestamp")).alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
