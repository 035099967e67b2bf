"""Jobs that load landed files and the ``solicitations`` source table into a lake and report on the stored data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.functions.times import delivery_id, delivery_key_at, to_epoch_millis
from lakeintake.operators import catalog, ledger, records
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.partitions import Partitioning
from lakeintake.plans import dock_loads, evolution, exports, merges, table_loads
from lakeintake.plans.catalog_updates import RegistrationConfig
from lakeintake.plans.switches import AS_CONFIGURED, VALIDATION_ONLY, LoadSwitches
from lakeintake.runtime import run_in_parallel, materialize, new_temp_path
from lakeintake.schemas import DELIVERY_KEY_COLUMNS
from lakeintake.sources import sql_catalog
from lakeintake.sources.formats import PARQUET, STORAGE_FORMATS, stored_format
from lakeintake.sources.lake import Lake
from lakeintake.sources.packs import PackingPolicy
from lakeintake.sources.table_folder import TableFolder
from lakeintake.sources.tables import read_table, table_path
from lakeintake.sources.typed_tables import GOOD, QUARANTINE
from lakeintake.sources.versions import UpsertTable

SOURCE = "crm"
ENTITY = "solicitations"
SERVER_ZONE = "America/New_York"
# The source table's time column for each key format, and one delivery key per format to reload.
TIME_COLUMNS = {
    "BigInt": "close_ms",
    "Timestamp": "last_update_ts",
    "YYYYMM": "close_month",
    "YYYYMMDD": "close_day",
}
RELOAD_KEYS = {
    "BigInt": "20240628220000",
    "Timestamp": "20240310023000",
    "YYYYMM": "20240601000000",
    "YYYYMMDD": "20240628000000",
}


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    switches: LoadSwitches = LoadSwitches(),
    out_dir: str | None = None,
) -> DataFrame:
    """Run the standard load on every landed delivery and return the record counts from the ledger."""
    lake = Lake.open(spark, out_dir, data_dir)
    dock_loads.load_deliveries(
        lake, read_table(spark, data_dir, "landed_lines"), switches
    )
    return lake.finished_deliveries(
        *DELIVERY_KEY_COLUMNS,
        "delivery_id",
        "record_count",
        *records.CLASS_COUNT_COLUMNS,
    )


def load_as_configured(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the standard load with each entity's configured options and rules, and count output rows per delivery."""
    lake = Lake.open(spark, out_dir, data_dir)
    dock_loads.load_deliveries(
        lake, read_table(spark, data_dir, "landed_lines"), AS_CONFIGURED
    )
    columns = [
        *DELIVERY_KEY_COLUMNS,
        "load_status",
        "expected_count",
        "good_count",
        "chaff_count",
    ]
    report = ledger.get_current_orders(lake.ledger(), *columns).select(*columns)
    for output_name in ("quarantine", "archive", "profiles"):
        counts = (
            dock_loads.read_side_output(lake, output_name)
            .groupBy(*DELIVERY_KEY_COLUMNS)
            .agg(F.count("*").alias(f"{output_name}_count"))
        )
        report = report.join(counts, DELIVERY_KEY_COLUMNS, "left")
    return report.fillna(0, report.columns[len(columns) :])


def load_all_tables_in_source(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...] = (),
    load_time: datetime = datetime(2025, 1, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Load every entity of the given external sources (all by default) with the same load time."""
    lake = Lake.open(spark, out_dir, data_dir)
    selected_sources = catalog.filter_by_names(lake.catalog().sources, sources).where(
        catalog.is_external_source()
    )
    dock_loads.load_sources(
        lake, read_table(spark, data_dir, "landed_lines"), selected_sources, load_time
    )
    columns = ["entity_nid", "source_nid", "delivery_id", "load_status", "record_count"]
    states = lake.ledger().where(F.col("delivery_key") == delivery_key_at(load_time))
    return ledger.get_current_orders(states, *columns).select(*columns)


def load_with_schema_evolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load deliveries with schema evolution, keeping every schema version of an entity readable."""
    lake = Lake.open(spark, out_dir, data_dir)
    evolution.load_evolving(lake, read_table(spark, data_dir, "landed_lines"))
    loaded_versions = evolution.get_loaded_versions(lake.catalog())
    return loaded_versions.select(
        *DELIVERY_KEY_COLUMNS,
        "schema_version",
        "table_name",
        "reloaded",
        "record_count",
    )


def read_across_schema_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each entity's first delivery, then the rest, and read its full history using the latest schema."""
    lake = Lake.open(spark, out_dir, data_dir)
    lines = records.filter_data_lines(read_table(spark, data_dir, "landed_lines"))
    first_deliveries = materialize(
        lines.groupBy("entity_nid").agg(F.min("delivery_key").alias("delivery_key"))
    )
    for join_type in ("left_semi", "left_anti"):
        evolution.load_evolving(
            lake, lookup_join(lines, first_deliveries, DELIVERY_KEY_COLUMNS, join_type)
        )
    return evolution.read_all_versions(lake, first_deliveries)


def redeliver_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize a month-partitioned table from each entity's first delivery, then apply the remaining deliveries."""
    output_path = out_dir or new_temp_path(spark, "monthly")
    properties = read_table(spark, data_dir, "cat_properties")
    lines = read_table(spark, data_dir, "landed_lines")
    lines_by_entity = records.filter_record_lines(lines).groupBy("entity_nid")
    first_deliveries = materialize(
        lines_by_entity.agg(F.min("delivery_key").alias("delivery_key"))
    )
    for join_type in ("left_semi", "left_anti"):
        dock_loads.redeliver(
            lookup_join(lines, first_deliveries, DELIVERY_KEY_COLUMNS, join_type),
            properties,
            output_path,
        )
    stored_rows = PARQUET.read(spark, output_path, dock_loads.MONTHLY_SCHEMA)
    return stored_rows.groupBy(*DELIVERY_KEY_COLUMNS, "load_month").agg(
        F.count("*").alias("record_count")
    )


def load_by_partition(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, str] = TIME_COLUMNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the source table as one delivery per time partition, once for each key format and its column."""
    lake = Lake.open(spark, out_dir)
    source_df = read_table(spark, data_dir, ENTITY)
    partitionings = {
        f"{ENTITY}_{column}": Partitioning(column, key_format)
        for key_format, column in columns.items()
    }
    producers = {
        entity: (lambda: source_df, partitioning)
        for entity, partitioning in partitionings.items()
    }
    table_loads.load_partitioned_entities(lake, SOURCE, producers)

    def read_stored_rows(entity: str) -> DataFrame:
        valid_df = lake.table_rows(SOURCE, entity, source_df.schema)
        quarantined_df = lake.table_rows(SOURCE, entity, source_df.schema, QUARANTINE)
        return valid_df.union(quarantined_df).withColumn(
            "key_format", F.lit(partitionings[entity].key_format)
        )

    stored_rows = reduce(
        DataFrame.union,
        run_in_parallel(
            spark, *[partial(read_stored_rows, entity) for entity in partitionings]
        ),
    )
    return stored_rows.groupBy("key_format", "delivery_key").agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("amount_sum")
    )


def load_by_utc_timestamp(
    spark: SparkSession,
    data_dir: str,
    source: str = SOURCE,
    entity: str = ENTITY,
    column: str = "last_update_ts",
    zone: str = SERVER_ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Load a table partitioned by a UTC timestamp column, with delivery keys in the server's time zone."""
    lake = Lake.open(spark, out_dir)
    source_df = read_table(spark, data_dir, entity)
    table_loads.load_by_partition(
        lake,
        source_df,
        source,
        entity,
        Partitioning(column, "Timestamp", zone, from_utc=True),
    )
    counts = (
        lake.table_rows(source, entity, source_df.schema)
        .groupBy("delivery_key")
        .agg(F.count("*").alias("row_count"))
    )
    orders = lake.finished_deliveries("delivery_id", "load_time")
    loaded_deliveries = _with_delivery_id(counts, source, entity).join(
        orders, "delivery_id"
    )
    return loaded_deliveries.select(
        "delivery_key", "delivery_id", "load_time", "row_count"
    )


def delivery_identity(
    spark: SparkSession,
    data_dir: str,
    source: str = SOURCE,
    entity: str = ENTITY,
    by: Partitioning = Partitioning("last_update_ts", "Timestamp", SERVER_ZONE),
) -> DataFrame:
    """Plan a partitioned load: list a table's delivery keys with each delivery's id and load time."""
    planned_deliveries = _with_delivery_id(
        by.deliveries(read_table(spark, data_dir, entity)), source, entity
    )
    return planned_deliveries.select(
        "delivery_key", "delivery_id", "load_time", "row_count"
    )


def distinct_partitions(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] = TIME_COLUMNS
) -> DataFrame:
    """List the raw values of each time column with their delivery keys. Rejected values have no key."""
    source_df = read_table(spark, data_dir, ENTITY)
    partition_values = [
        Partitioning(column, key_format)
        .values(source_df)
        .select(F.lit(key_format).alias("key_format"), "*")
        for key_format, column in columns.items()
    ]
    return reduce(DataFrame.union, partition_values)


def partition_slice(
    spark: SparkSession, data_dir: str, keys: Mapping[str, str] = RELOAD_KEYS
) -> DataFrame:
    """Return the source rows for one delivery key per key format."""
    source_df = read_table(spark, data_dir, ENTITY)

    def select_partition(key_format: str, key: str) -> DataFrame:
        partitioning = Partitioning(TIME_COLUMNS.get(key_format), key_format)
        return source_df.where(partitioning.has_key(key)).withColumns(
            {"key_format": F.lit(key_format), "delivery_key": F.lit(key)}
        )

    partition_rows = reduce(
        DataFrame.union,
        [select_partition(key_format, key) for key_format, key in keys.items()],
    )
    return partition_rows.select(
        "key_format", "solicitation_id", "delivery_key", "customer_id", "amount"
    )


def merge_change_rows(
    spark: SparkSession,
    data_dir: str,
    history_before: datetime = datetime(2024, 7, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert each customer's latest offer: merge historical rows, then recent rows, then replay the recent batch."""
    output_path = out_dir or new_temp_path(spark, "customers")
    changes = read_table(spark, data_dir, ENTITY)
    table = UpsertTable(
        f"{output_path}/current", ["customer_id"], ["last_update_ts", "solicitation_id"]
    )
    is_historical = (F.col("close_ms") < to_epoch_millis(history_before)).eqNullSafe(
        True
    )
    for run_id, condition in (
        ("history", is_historical),
        ("recent", ~is_historical),
        ("recent", ~is_historical),
    ):
        merges.merge_changes(
            changes.where(condition), table, f"{output_path}/quarantine", run_id
        )
    return table.read(spark, changes.schema).select(
        "customer_id", "solicitation_id", "last_update_ts", "contact_channel", "amount"
    )


def stored_format_sink(
    spark: SparkSession,
    data_dir: str,
    formats: tuple[str, ...] = tuple(STORAGE_FORMATS),
    out_dir: str | None = None,
) -> DataFrame:
    """Write the source table in each storage format and read it back."""
    output_path = out_dir or new_temp_path(spark, "formats")
    source_df = read_table(spark, data_dir, ENTITY)

    def round_trip(format_name: str) -> DataFrame:
        stored_format(format_name).writer(source_df).save(
            f"{output_path}/{format_name}"
        )
        return (
            stored_format(format_name)
            .read(spark, f"{output_path}/{format_name}", source_df.schema)
            .withColumn("stored_format", F.lit(format_name))
        )

    stored_rows = reduce(
        DataFrame.union,
        run_in_parallel(
            spark, *[partial(round_trip, format_name) for format_name in formats]
        ),
    )
    return stored_rows.select(
        "stored_format",
        "solicitation_id",
        "last_update_ts",
        "amount",
        "contact_name",
        "note",
    )


def load_in_stored_format(
    spark: SparkSession,
    data_dir: str,
    format_name: str = "TEXT_TAB_DELIMITED",
    out_dir: str | None = None,
) -> DataFrame:
    """Register the source table with a storage format, load it by month and read back valid and quarantined rows."""
    lake = Lake.open(spark, out_dir)
    by_month = Partitioning(TIME_COLUMNS["YYYYMM"], "YYYYMM")
    source_folder = TableFolder(data_dir)
    registration_config = RegistrationConfig(stored_format=format_name)
    table_loads.load_by_name(
        lake,
        source_folder,
        SOURCE,
        ENTITY,
        by_month,
        switches=VALIDATION_ONLY,
        placement=registration_config,
    )

    def read_zone(zone: str) -> DataFrame:
        metadata_columns = {
            "lake_zone": F.lit(zone),
            "file_type": F.substring_index(F.input_file_name(), ".", -1),
        }
        return lake.table_rows(SOURCE, ENTITY, zone=zone).withColumns(metadata_columns)

    value_columns = ["last_update_ts", "amount", "contact_name", "note"]
    stored_rows = read_zone(GOOD).union(read_zone(QUARANTINE))
    return stored_rows.select(
        "solicitation_id", "lake_zone", "delivery_key", "file_type", *value_columns
    )


def load_events_by_second(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register and load ``events`` as packed per-second deliveries; return rows with their order's ``good_count``."""
    lake = Lake.open(spark, out_dir)
    by_second = Partitioning("ts", "Timestamp")
    source_and_entity = ("web", "events")
    options = {
        "switches": VALIDATION_ONLY,
        "placement": RegistrationConfig(),
        "packing": PackingPolicy(always=True),
    }
    table_loads.load_by_name(
        lake, TableFolder(data_dir), *source_and_entity, by_second, **options
    )
    zone_dfs = [
        lake.table_rows(*source_and_entity, zone=zone).withColumn(
            "lake_zone", F.lit(zone)
        )
        for zone in (GOOD, QUARANTINE)
    ]
    orders = lake.finished_deliveries("delivery_key", "good_count")
    stored_rows = lookup_join(
        reduce(DataFrame.union, zone_dfs), orders, ["delivery_key"], "left"
    )
    return stored_rows.select(
        "event_id",
        "lake_zone",
        "delivery_key",
        "ts",
        "event_type",
        "props",
        "good_count",
    )


def text_table_export(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    database: str = "lake",
    out_dir: str | None = None,
) -> DataFrame:
    """Export a table in ``data_dir`` as the text table ``<table>_txt``, then overwrite it with a second export."""
    lake = Lake.open(spark, out_dir)
    schema = read_table(spark, data_dir, table).schema
    sql_catalog.ensure_database(spark, database, lake.path("databases", database))
    sql_catalog.register_table(
        spark,
        sql_catalog.identifier(database, table),
        table_path(data_dir, table),
        schema,
    )
    export = partial(
        exports.export_text_table, spark, table, lake.path("exports", table), database
    )
    export()
    return export()


def _with_delivery_id(deliveries: DataFrame, source: str, entity: str) -> DataFrame:
    return deliveries.withColumn(
        "delivery_id", delivery_id(F.lit(source), F.lit(entity), F.col("delivery_key"))
    )
