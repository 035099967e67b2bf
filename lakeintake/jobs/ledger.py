"""Jobs that query and update the ledger of loads and workflow runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.operators import ledger, properties
from lakeintake.plans import ledger_updates, reports
from lakeintake.runtime import new_temp_path
from lakeintake.sources import folders
from lakeintake.sources.lake import Lake
from lakeintake.sources.tables import read_table

_NEW_STATE_COLUMNS = (
    "load_time",
    "recency",
    "load_status AS new_status",
    "order_version AS new_version",
)


def latest_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entity's latest load as finished, failed, failed due to a schema change or in progress."""
    return ledger.get_latest_loads(read_table(spark, data_dir, "work_orders"))


def load_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, schema changes, reject rates and durations per source and month."""
    return ledger.summarize_monthly_health(read_table(spark, data_dir, "work_orders"))


def load_property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which settings changed between an entity's consecutive loads."""
    return ledger.detect_setting_changes(read_table(spark, data_dir, "work_orders"))


def effective_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each load's effective settings using the current catalog properties."""
    states = read_table(spark, data_dir, "work_orders")
    loads = ledger.get_current_orders(
        states, "entity_nid", "source_nid", "order_props", load_type=ledger.DATA_LOAD
    )
    return properties.resolve_effective_settings(
        read_table(spark, data_dir, "cat_properties"), loads
    )


def terminate_running_loads(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    entity: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Request termination of running loads among the latest 500 per entity, optionally for a single entity."""
    requests = ledger_updates.terminate_loads(
        _open_lake_with_ledger(spark, data_dir, out_dir), source, entity
    )
    return requests.selectExpr("order_id", "entity_nid", *_NEW_STATE_COLUMNS)


def terminate_running_workflows(
    spark: SparkSession,
    data_dir: str,
    workflow: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Request termination of running executions among the latest 100 per workflow, optionally for a single workflow."""
    requests = ledger_updates.terminate_workflows(
        _open_lake_with_ledger(spark, data_dir, out_dir), workflow
    )
    return requests.selectExpr("order_id", "workflow_name", *_NEW_STATE_COLUMNS)


def flatten_work_orders(
    spark: SparkSession,
    data_dir: str,
    captures: str = "/captures/",
    out_dir: str | None = None,
) -> DataFrame:
    """Flatten saved JSON pages of the load listing into load and property rows."""
    pages = read_table(spark, data_dir, "log_lines").where(
        F.col("file_path").startswith(captures)
    )
    listing = ledger_updates.flatten_pages(
        pages, out_dir or new_temp_path(spark, "listing")
    )
    flattened = listing.loads.join(
        listing.properties, ["file_path", "line_no", "page_slot"], "left"
    )
    return flattened.drop("page_slot", "order_version", "load_type", "source_name")


def load_duration_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 10, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Train a load duration model on work orders before ``train_before`` and predict durations for later ones."""
    states = read_table(spark, data_dir, "work_orders")
    return reports.train_duration_model(
        states, train_before, out_dir or new_temp_path(spark, "durations")
    )


def _open_lake_with_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Lake:
    """Open the lake in ``out_dir``, seeding the ledger from ``work_orders`` if it does not exist yet."""
    lake = Lake.open(spark, out_dir, data_dir)
    if not folders.exists(spark, lake.path("ledger")):
        lake.append_states(read_table(spark, data_dir, "work_orders"))
    return lake
