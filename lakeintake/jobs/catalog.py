"""Jobs that query, update and configure the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.operators import (
    catalog,
    discovery,
    lineage,
    ordering,
    profiling,
    properties,
)
from lakeintake.plans import catalog_updates, traced_views, views
from lakeintake.plans.catalog_updates import RegistrationConfig
from lakeintake.sources.lake import Lake
from lakeintake.sources.tables import Catalog, read_table, table_path

SALES_VIEWS = {
    "v_sales": """
        SELECT o_orderkey AS order_id, coalesce(c_mktsegment, o_orderpriority) AS segment,
            o_totalprice - c_acctbal AS exposure
        FROM orders LEFT JOIN customer ON o_custkey = c_custkey""",
    "v_segments": """
        WITH s AS (SELECT * FROM v_sales WHERE order_id > 0)
        SELECT segment, max(exposure) AS peak, count(*) AS n FROM s GROUP BY segment
        UNION ALL SELECT c_name, c_acctbal, 1 FROM customer""",
}
INCREMENTAL_IMPORT = properties.ImportOptions(
    layout="PARQUET",
    mappers=1,
    incremental_mode="append",
    last_value=2,
    field_terminator=r"\001",
    type_overrides={"ACCOUNT_IDENTIFIER": "String"},
    append=True,
    as_parquet=True,
    drop_delimiters=True,
)
OFFERS_QUERY = (
    "SELECT solicitation_id, contact_name AS my_name, last_update_ts AS created_date, close_day AS delivery_date"
    " FROM solicitations"
)


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source and entity names in the ledger to catalog ids and source queries."""
    return catalog.resolve_names(
        Catalog.from_folder(spark, data_dir), read_table(spark, data_dir, "work_orders")
    )


def catalog_page(
    spark: SparkSession,
    data_dir: str,
    sort_by: str = "sname",
    descending: bool = False,
    start: int = 100,
    count: int = 500,
) -> DataFrame:
    """Return one page of the sorted catalog fields, breaking ties by ``nid``."""
    output_columns = ["nid", "entity_nid", "sname", "business_name"]
    sort_order = [F.desc(sort_by) if descending else F.asc(sort_by), F.asc("nid")]
    page = ordering.page(
        read_table(spark, data_dir, "cat_fields"), sort_order, start, count
    )
    return page.select("list_position", *output_columns, "full_size")


def entity_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each external entity's host, database, schema, table and landing directory."""
    return catalog.origins(Catalog.from_folder(spark, data_dir))


def catalog_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the registered entities with the latest schema scan of their database."""
    return discovery.diff_scanned_schemas(
        Catalog.from_folder(spark, data_dir),
        read_table(spark, data_dir, "discovered_schemas"),
    )


def catalog_dangling_nids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog references to sources, entities and fields that do not exist."""
    return catalog.find_dangling_nids(Catalog.from_folder(spark, data_dir))


def register_discovered_schemas(
    spark: SparkSession,
    data_dir: str,
    placement: RegistrationConfig = RegistrationConfig(),
    exclude: tuple[str, ...] = ("table1", "view3", "table3"),
    out_dir: str | None = None,
) -> DataFrame:
    """Register newly discovered database schemas as sources and return the fields added to the catalog."""
    lake = Lake.open(spark, out_dir, data_dir)
    new_entities = catalog_updates.register_schemas(
        lake, read_table(spark, data_dir, "discovered_schemas"), placement, exclude
    )
    updated_catalog = lake.catalog()
    fields = updated_catalog.fields.selectExpr(
        "entity_nid AS nid", "field_position", "sname AS field_name", "data_type"
    )
    return (
        updated_catalog.entities.join(new_entities, "nid", "left_semi")
        .join(
            updated_catalog.sources.selectExpr(
                "nid AS source_nid", "sname AS source_name"
            ),
            "source_nid",
        )
        .join(fields, "nid", "left")
        .fillna({"field_position": 0})
        .selectExpr(
            "source_name",
            "sname AS entity_name",
            "field_position",
            "field_name",
            "data_type",
            "stored_format",
        )
    )


def detect_new_tables(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...] = (),
    placement: RegistrationConfig = RegistrationConfig(),
    out_dir: str | None = None,
) -> DataFrame:
    """Register new tables found in the databases of the given sources (all by default)."""
    lake = Lake.open(spark, out_dir, data_dir)
    selected_sources = catalog.filter_by_names(lake.catalog().sources, sources)
    return catalog_updates.register_new_tables(
        lake,
        read_table(spark, data_dir, "discovered_schemas"),
        selected_sources,
        placement,
    )


def apply_ingest_connection(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...] = (),
    connection: str = "bulk_ingest",
    out_dir: str | None = None,
) -> DataFrame:
    """Assign an ingest connection to the entities of the given JDBC sources (all by default)."""
    lake = Lake.open(spark, out_dir, data_dir)
    jdbc_sources = catalog.filter_by_names(lake.catalog().sources, sources).where(
        "source_type = 'JDBC_SOURCE'"
    )
    applied_properties = catalog_updates.apply_ingest_connection(
        lake, jdbc_sources, connection
    )
    return applied_properties.select("entity_nid", "prop_name", "prop_value", "action")


def apply_import_options(
    spark: SparkSession,
    data_dir: str,
    entities: tuple[str, ...] = (),
    connection: str = "bulk_ingest",
    options: properties.ImportOptions = INCREMENTAL_IMPORT,
    out_dir: str | None = None,
) -> DataFrame:
    """Configure query-based incremental import for the given entities of a connection (all by default)."""
    lake = Lake.open(spark, out_dir, data_dir)
    current_catalog = lake.catalog()
    connections = properties.pivot_properties(
        current_catalog.properties, "entity", connection=properties.CONNECTION_NAME
    )
    selected_ids = catalog.filter_by_names(
        current_catalog.entities, entities
    ).selectExpr("nid AS entity_nid")
    target_ids = selected_ids.join(
        connections.where(F.col("connection") == connection), "entity_nid", "left_semi"
    )
    return catalog_updates.apply_import_options(lake, target_ids, options).drop(
        "action"
    )


def rename_sources(
    spark: SparkSession,
    data_dir: str,
    substring: str = "TMP_",
    out_dir: str | None = None,
) -> DataFrame:
    """Remove a substring from external source names, rejecting renames that would cause a name collision."""
    return catalog_updates.rename_sources(
        Lake.open(spark, out_dir, data_dir), substring
    )


def create_explore_view(
    spark: SparkSession,
    data_dir: str,
    inputs: tuple[str, ...] = ("solicitations",),
    source: str = "explore",
    name: str = "v_offers",
    query: str = OFFERS_QUERY,
    placement: RegistrationConfig = RegistrationConfig(),
    out_dir: str | None = None,
) -> DataFrame:
    """Validate a query over tables in ``data_dir``, save it as a view and register it in the catalog."""
    input_paths = {table: table_path(data_dir, table) for table in inputs}
    return views.create_view(
        Lake.open(spark, out_dir, data_dir), input_paths, source, name, query, placement
    )


def register_view_lineage(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = ("orders", "customer"),
    table_source: str = "trade",
    queries: Mapping[str, str] = SALES_VIEWS,
    view_source: str = "explore",
    out_dir: str | None = None,
) -> DataFrame:
    """Save views from their SQL alone and report the last view's lineage with non-null counts per field."""
    lake = Lake.open(spark, out_dir)
    traced_views.register_folders(
        lake, table_source, {table: table_path(data_dir, table) for table in tables}
    )
    non_null_counts = [
        profiling.count_nulls(
            traced_views.save_view(lake, view_source, name, query)
        ).select(
            F.lit(name).alias("child_entity_name"),
            F.col("field_name").alias("child_field_name"),
            F.expr("row_count - null_count AS value_count"),
        )
        for name, query in queries.items()
    ]
    report = lineage.build_lineage_report(lake.catalog(), list(queries)[-1]).drop(
        "parent_field_key", "child_field_key"
    )
    report_with_counts = report.join(
        reduce(DataFrame.union, non_null_counts),
        ["child_entity_name", "child_field_name"],
        "left",
    )
    return report_with_counts.select(*report.columns, "value_count")
