"""Jobs that process raw feed files in entity-specific formats. ``feed_properties`` overrides catalog properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.operators import feed_settings, ledger, properties, records
from lakeintake.operators.feeds import FeedPipeline
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.quoted_records import BODY
from lakeintake.operators.raw_lines import CHUNK_BYTES
from lakeintake.plans import feed_loads
from lakeintake.runtime import new_temp_path
from lakeintake.schemas import DELIVERY_KEY_COLUMNS, LINE_KEY_COLUMNS
from lakeintake.sources.formats import QUOTED_TEXT
from lakeintake.sources.lake import Lake
from lakeintake.sources.tables import Catalog, read_table


def pick_files_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each delivery's files and extract their expected counts and timestamps using per-entity rules."""
    return _build_feeds(spark, data_dir).files


def scan_multiline_records(
    spark: SparkSession, data_dir: str, stretch_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse the selected files using each entity's encoding, quoting and terminator, allowing multiline values."""
    body = _build_feeds(spark, data_dir, stretch_bytes).rows.where(
        F.col("part") == BODY
    )
    return body.selectExpr(
        *LINE_KEY_COLUMNS, "line_count", "flaw IS NULL AS well_formed", "field_values"
    )


def onboard_from_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer schemas from file headers and values for entities with no registered fields, then load them."""
    lake = _open_configured_lake(spark, data_dir, out_dir)
    entities = feed_loads.onboard_from_headers(
        lake, read_table(spark, data_dir, "feed_blocks")
    )
    fields = lake.catalog().fields.join(entities, "entity_nid", "left_semi")
    stored_rows = feed_loads.get_feed_store(lake).values(
        fields.agg(F.max("field_position")).first()[0] or 1
    )
    exploded_values = lookup_join(
        stored_rows, entities, ["entity_nid"], "left_semi"
    ).selectExpr("entity_nid", "posexplode(field_values)")
    counts = exploded_values.groupBy(
        "entity_nid", F.expr("pos + 1 AS field_position")
    ).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.isnull("col")).alias("null_count"),
    )
    field_metadata = fields.selectExpr(
        "entity_nid", "field_position", "sname AS field_name", "data_type"
    )
    return field_metadata.join(counts, ["entity_nid", "field_position"], "left").fillna(
        0
    )


def load_feed_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each feed using its entity's settings and storage format, then reconcile ledger and stored row counts."""
    lake = _open_configured_lake(spark, data_dir, out_dir)
    feed_loads.load_feeds(lake, read_table(spark, data_dir, "feed_blocks"))
    columns = [
        *DELIVERY_KEY_COLUMNS,
        "load_status",
        "expected_count",
        *records.CLASS_COUNT_COLUMNS[:3],
    ]
    rows_by_delivery = (
        feed_loads.get_feed_store(lake)
        .values(1)
        .groupBy(*DELIVERY_KEY_COLUMNS, "stored_format")
    )
    orders = ledger.get_current_orders(lake.ledger(), *columns).select(*columns)
    return orders.join(
        rows_by_delivery.agg(F.count("*").alias("stored_count")),
        DELIVERY_KEY_COLUMNS,
        "left",
    ).fillna(0, "stored_count")


def quoted_text_round_trip(
    spark: SparkSession,
    data_dir: str,
    table: str = "solicitations",
    out_dir: str | None = None,
) -> DataFrame:
    """Write a table as fully quoted text, preserving line breaks, and read each file back in parallel chunks."""
    source_df = read_table(spark, data_dir, table)
    output_path = out_dir or new_temp_path(spark, "text")
    QUOTED_TEXT.writer(source_df).save(output_path)
    return feed_loads.read_quoted_text(
        spark, f"{output_path}/part-*", source_df.schema.toDDL()
    )


def _build_feeds(
    spark: SparkSession, data_dir: str, stretch_bytes: int = CHUNK_BYTES
) -> FeedPipeline:
    def read_with_overrides(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return (
            properties.apply_overrides(df, read_with_overrides("feed_properties"))
            if name == "cat_properties"
            else df
        )

    return FeedPipeline(
        read_with_overrides("feed_blocks"),
        feed_settings.resolve_settings(
            Catalog(read_with_overrides), read_with_overrides("feed_blocks")
        ),
        stretch_bytes,
    )


def _open_configured_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Lake:
    lake = Lake.open(spark, out_dir, data_dir)
    overrides = read_table(spark, data_dir, "feed_properties")
    lake.commit(
        cat_properties=properties.apply_overrides(lake.catalog().properties, overrides)
    )
    return lake
