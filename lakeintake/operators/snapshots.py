"""Change data capture between consecutive snapshot deliveries of an entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.delimited import QUOTED_CSV, TextFormat
from lakeintake.operators import records
from lakeintake.operators.drift import delivery_day
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import with_previous_value
from lakeintake.runtime import materialize
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, LINE_KEY_COLUMNS


def diff_snapshots(
    lines: DataFrame, fields: DataFrame, text_format: TextFormat = QUOTED_CSV
) -> DataFrame:
    """Return the records ``inserted``, ``updated`` and ``deleted`` by each delivery after an entity's first.

    Complete records are keyed by their first field; for duplicate keys within a delivery, the last record
    is used. Each record is joined to the one or two delivery pairs it belongs to, so a single
    aggregation by record key computes all the diffs.
    """
    layouts = records.get_entity_layouts(fields, lines, text_format.max_fields)
    parsed = records.with_layout(
        records.parse_records(lines, text_format), "field_values", layouts
    )
    keyed_records = materialize(
        parsed.selectExpr(
            *LINE_KEY_COLUMNS, "field_values", "field_values[0] AS record_key"
        )
    )
    keyed_records = keyed_records.where("record_key IS NOT NULL")
    deliveries = materialize(keyed_records.select(*DELIVERY_KEY_COLUMNS).distinct())
    delivery_pairs = with_previous_value(
        deliveries,
        ["entity_nid"],
        ["delivery_key"],
        F.col("delivery_key"),
        "previous_key",
        block=delivery_day(),
    ).where("previous_key IS NOT NULL")
    pair_sides = delivery_pairs.selectExpr(
        *DELIVERY_KEY_COLUMNS,
        "previous_key",
        "explode(array(previous_key, delivery_key)) AS side",
    )
    last_record_expr = "max_by(field_values, struct(file_name, line_no))"
    return (
        lookup_join(
            keyed_records.withColumnRenamed("delivery_key", "side"),
            pair_sides,
            ["entity_nid", "side"],
        )
        .groupBy(*DELIVERY_KEY_COLUMNS, "record_key", "previous_key")
        .agg(
            F.expr(f"{last_record_expr} FILTER (WHERE side = previous_key) AS old"),
            F.expr(f"{last_record_expr} FILTER (WHERE side = delivery_key) AS new"),
        )
        .where("old IS DISTINCT FROM new")
        .withColumn(
            "change_kind",
            F.when(F.isnull("old"), "inserted")
            .when(F.isnull("new"), "deleted")
            .otherwise("updated"),
        )
        .drop("old", "new")
    )
