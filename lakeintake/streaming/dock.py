"""Streaming validation of landed lines, with cumulative data quality counts per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.operators import records
from lakeintake.sources import folders
from lakeintake.sources.formats import PARQUET
from lakeintake.sources.typed_tables import GOOD, QUARANTINE
from lakeintake.streaming.batches import Polling, run

_COUNTS_SCHEMA = ", ".join(
    [
        "entity_nid bigint",
        *[f"{name} bigint" for name in records.CLASS_COUNT_COLUMNS],
        "last_delivery_key string",
    ]
)


def validate_arrivals(
    lines: DataFrame,
    fields: DataFrame,
    destination: str,
    polling: Polling | None = None,
    text_format: TextFormat = QUOTED_CSV,
) -> DataFrame:
    """Route streamed lines to the good, quarantine or ``chaff`` zone and return cumulative counts per entity.

    Each micro-batch writes its lines, then adds its counts to the previous batch's totals. Both outputs
    are keyed by batch ID, so a replayed batch is neither stored nor counted twice.
    """
    spark = lines.sparkSession

    def get_counts_dir(batch_id: int) -> str:
        return f"{destination}/counts/{batch_id:012d}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        zone = (
            F.when(records.is_rejected(), QUARANTINE)
            .when(F.col("record_class") == "good", GOOD)
            .otherwise("chaff")
        )
        classified_df = records.classify(batch_df, fields, text_format).withColumn(
            "lake_zone", zone
        )
        output_dir = f"{destination}/lines/batch_id={batch_id}"
        classified_df.write.parquet(
            output_dir, mode="overwrite", partitionBy="lake_zone"
        )
        batch_counts = PARQUET.read(spark, output_dir, classified_df.schema).groupBy(
            "entity_nid"
        )
        batch_counts = batch_counts.agg(
            *records.class_count_aggregates(),
            F.max("delivery_key").alias("last_delivery_key"),
        )
        combined_counts = PARQUET.read(
            spark, get_counts_dir(batch_id - 1), _COUNTS_SCHEMA
        ).unionByName(batch_counts)
        totals = combined_counts.groupBy("entity_nid").agg(
            *[F.sum(name).alias(name) for name in records.CLASS_COUNT_COLUMNS],
            F.max("last_delivery_key").alias("last_delivery_key"),
        )
        totals.write.parquet(get_counts_dir(batch_id), mode="overwrite")

    run(lines, write_batch, destination, polling)
    last_batch_id = max(
        map(int, folders.children(spark, f"{destination}/counts")), default=0
    )
    reject_share = F.expr(
        "try_divide(bad_count + ugly_count, good_count + bad_count + ugly_count)"
    )
    return PARQUET.read(
        spark, get_counts_dir(last_batch_id), _COUNTS_SCHEMA
    ).withColumn("reject_share", reject_share)
