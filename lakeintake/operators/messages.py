"""Parse the JSON payloads of broker messages and audit captured messages for completeness."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.documents import JsonField, parse_json_fields
from lakeintake.functions.text import decode_utf8
from lakeintake.functions.times import key_to_time
from lakeintake.operators.ordering import with_previous_value
from lakeintake.runtime import materialize_unless_small

# Payload schema of an account change event on a change topic.
ACCOUNT_CHANGE_MEMBERS = (
    JsonField("op", required=True, choices=("upsert", "delete")),
    JsonField("account", required=True),
    JsonField("changed_at", "timestamp_ntz", required=True),
    JsonField("tier"),
    JsonField("cents", "bigint"),
)


def parse_json(messages: DataFrame, fields: Sequence[JsonField]) -> DataFrame:
    """Add ``is_valid`` and one column per field. Fields are null unless the payload is a JSON object matching the schema."""
    if conflicting_names := {field.name for field in fields} & set(messages.columns):
        raise ValueError(
            f"Members cannot be named like columns of the message: {sorted(conflicting_names)}"
        )
    variants = {field: F.col("_document")[field.name] for field in fields}
    checks = [
        field.is_valid(variant, F.col(field.name))
        for field, variant in variants.items()
    ]
    return (
        messages.withColumn("_text", decode_utf8(F.col("msg_value")))
        .withColumn("_document", parse_json_fields(F.col("_text"), fields))
        .withColumns(
            {field.name: field.value(variant) for field, variant in variants.items()}
        )
        .withColumn("is_valid", reduce(operator.and_, checks, F.isnotnull("_document")))
        .select(
            *messages.columns,
            "is_valid",
            *[
                F.when(F.col("is_valid"), F.col(field.name)).alias(field.name)
                for field in fields
            ],
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range, redelivery count and offset gaps for each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. A gap is then either a run of zeros
    within a bitmap, or lies between the last offset of one bitmap and the first offset of the next.
    """
    partition_keys = ["topic", "partition_no"]
    offset_bitmaps = messages.groupBy(
        *partition_keys, F.shiftright("offset_no", 6).alias("word")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(offset_no & 63))) AS bits"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.count("*").alias("row_count"),
    )
    inner_gaps = F.expr(
        "transform(regexp_extract_all(bin(bits), '(?<=1)0+(?=1)', 0), zeros -> bigint(length(zeros)))"
    )
    gap_before = F.expr("array_compact(array(nullifzero(first_offset - previous - 1)))")
    return (
        with_previous_value(
            materialize_unless_small(offset_bitmaps),
            partition_keys,
            ["word"],
            F.col("last_offset"),
            "previous",
        )
        .withColumn("gaps", F.concat(gap_before, inner_gaps))
        .groupBy(*partition_keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.expr("sum(bit_count(bits)) AS message_count"),
            F.expr("sum(row_count - bit_count(bits)) AS redelivered_count"),
            F.expr("sum(size(gaps)) AS gap_count"),
            F.expr(
                "max(last_offset) - min(first_offset) + 1 - sum(bit_count(bits)) AS missing_count"
            ),
            F.expr("coalesce(max(array_max(gaps)), 0) AS largest_gap"),
        )
    )


def summarize_hourly_changes(changes: DataFrame) -> DataFrame:
    """Count the changes, deletes, distinct accounts and late arrivals in each hourly delivery."""
    hour_end = key_to_time(F.col("delivery_key")) + F.expr("INTERVAL 1 HOUR")
    return changes.groupBy("delivery_key").agg(
        F.count("*").alias("change_count"),
        F.expr("count_if(op = 'delete') AS delete_count"),
        F.count_distinct("account").alias("account_count"),
        F.count_if(F.col("appended_at") >= hour_end).alias("late_count"),
    )
