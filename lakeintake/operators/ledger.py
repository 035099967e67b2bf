"""Queries over the ledger, which stores every captured state of every load and workflow run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.documents import parse_json_object
from lakeintake.functions.text import regex_literal
from lakeintake.functions.times import millis_to_time, time_to_key
from lakeintake.operators import properties
from lakeintake.operators.ordering import (
    exact_median,
    latest,
    top_n_per_group,
    with_previous_value,
    with_range_blocks,
)
from lakeintake.runtime import materialize_unless_small

DATA_LOAD = "DATA"
WORKFLOW_RUN = "PREPARE"

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
FAILED_SCHEMA_CHANGE = "FAILED_SCHEMA_CHANGE"
NO_DATA = "NO_DATA"
TERMINATION_REQUESTED = "TERMINATION_REQUESTED"

# Text in a load's message indicating that a file's header did not match the expected one.
HEADER_MISMATCH_MESSAGE = "expected header patternString"

# Schemas for a saved page of the load listing, an order, and an order setting. Each level is read as a
# string and parsed separately, so a type mismatch in one element does not affect the others.
PAGE_SCHEMA = "subList array<string>"
ORDER_SCHEMA = """
    id string, version string, loadTime string, status string, recordCount string, infoMessage string,
    sourceName string, entityName string, loadType string, workorderProp string"""
SETTING_SCHEMA = "name string, value string"


def format_failure_message(error: Exception) -> str:
    """Format ``error`` as the message of a failed order."""
    return f"{type(error).__name__}: {error}"


def status_from_error(error_message: Column) -> Column:
    """Return the failure status for ``error_message``, or ``FINISHED`` if it is null."""
    failure_status = F.when(
        error_message == HEADER_MISMATCH_MESSAGE, FAILED_SCHEMA_CHANGE
    ).otherwise(FAILED)
    return F.when(error_message.isNull(), FINISHED).otherwise(failure_status)


def get_current_orders(
    states: DataFrame, *columns: str, load_type: str | None = None
) -> DataFrame:
    """Return the highest-version state of each order. Pass ``columns`` to prune the rest before the shuffle."""
    if columns:
        states = states.select(
            *dict.fromkeys(["order_id", "order_version", "load_type", *columns])
        )
    current = latest(states, ["order_id"], ["order_version"])
    return current.where(F.col("load_type") == load_type) if load_type else current


def load_outcome() -> Column:
    """Return the failure type found in a load's status or message, falling back to the status itself."""

    def status_or_message_contains(text: str) -> Column:
        return F.col("load_status").contains(text) | F.col("info_message").contains(
            text
        )

    return (
        F.when(
            status_or_message_contains(HEADER_MISMATCH_MESSAGE), FAILED_SCHEMA_CHANGE
        )
        .when(status_or_message_contains(FAILED), FAILED)
        .otherwise(F.col("load_status"))
    )


def get_latest_loads(states: DataFrame) -> DataFrame:
    """Return each entity's latest load by load time, with its ``outcome``."""
    columns = ["entity_nid", "order_id", "load_time", "load_status", "outcome"]
    loads = get_current_orders(
        states.withColumn("outcome", load_outcome()), *columns, load_type=DATA_LOAD
    )
    return latest(
        loads.where("entity_nid IS NOT NULL").select(*columns),
        ["entity_nid"],
        ["load_time", "order_id"],
    )


def build_termination_requests(
    orders: DataFrame, owner_column: str, max_recent_orders: int
) -> DataFrame:
    """Return the next state and ``recency`` rank of running orders among each owner's latest ``max_recent_orders``."""
    newest_first = [F.desc("load_time"), F.desc("order_id")]
    return (
        top_n_per_group(
            orders.where(F.isnotnull(owner_column)),
            [owner_column],
            newest_first,
            max_recent_orders,
            rank="recency",
        )
        .where(F.col("load_status") == RUNNING)
        .withColumns(
            {
                "load_status": F.lit(TERMINATION_REQUESTED),
                "order_version": F.col("order_version") + 1,
            }
        )
    )


def summarize_monthly_health(states: DataFrame) -> DataFrame:
    """Summarize loads per source and month: counts by outcome, plus rejects and median duration of finished loads."""
    group_keys = ["source_nid", "load_month"]
    derived_columns = {
        "load_month": F.substring(
            time_to_key(millis_to_time(F.col("load_time"))), 1, 6
        ),
        "outcome": load_outcome(),
        "records": F.expr("coalesce(record_count, 0)"),
        "rejects": F.expr("coalesce(bad_count, 0) + coalesce(ugly_count, 0)"),
        "duration": F.try_subtract("end_time", "start_time"),
    }
    loads = get_current_orders(
        states.withColumns(derived_columns),
        "source_nid",
        *derived_columns,
        load_type=DATA_LOAD,
    )
    loads = materialize_unless_small(
        loads.where("source_nid IS NOT NULL").select("source_nid", *derived_columns)
    )
    is_finished = F.col("outcome") == FINISHED
    totals = loads.groupBy(*group_keys).agg(
        F.count("*").alias("load_count"),
        F.count_if(F.col("outcome") == FAILED_SCHEMA_CHANGE).alias(
            "schema_change_count"
        ),
        F.count_if(F.col("outcome") == FAILED).alias("failed_count"),
        F.count_if(is_finished).alias("finished_count"),
        F.sum(F.when(is_finished, F.col("records")).otherwise(0)).alias("record_total"),
        F.sum(F.when(is_finished, F.col("rejects")).otherwise(0)).alias("reject_total"),
    )
    medians = exact_median(
        loads.where(is_finished).where("duration >= 0"),
        group_keys,
        "duration",
        "median_ms",
    )
    return totals.withColumn(
        "reject_share", F.try_divide("reject_total", "record_total")
    ).join(medians, group_keys, "left")


def detect_setting_changes(states: DataFrame) -> DataFrame:
    """Return the settings added, removed or changed between consecutive loads of each entity."""
    loads = get_current_orders(
        states, "entity_nid", "load_time", "order_props", load_type=DATA_LOAD
    )
    loads = loads.where("entity_nid IS NOT NULL AND order_props IS NOT NULL")
    sort_keys = ["load_time", "order_id"]
    loads_with_blocks = with_range_blocks(loads, ["entity_nid", *sort_keys], "block")
    snapshot = F.struct("order_id", "order_props")
    entries = (
        with_previous_value(
            loads_with_blocks,
            ["entity_nid"],
            sort_keys,
            snapshot,
            "previous",
            block=F.col("block"),
        )
        .where("previous.order_props != order_props")
        .selectExpr(
            "order_id",
            "entity_nid",
            "previous.order_id AS previous_order_id",
            "size(previous.order_props) AS old_entries",
            "posexplode(concat(previous.order_props, order_props)) AS (place, entry)",
        )
        .where("entry.prop_name IS NOT NULL")
    )
    entry_pairs = entries.groupBy(
        "order_id", "entry.prop_name", "entity_nid", "previous_order_id"
    ).agg(
        F.expr("max_by(entry, if(place < old_entries, place, NULL)) AS old"),
        F.expr("max_by(entry, if(place >= old_entries, place, NULL)) AS new"),
    )
    return (
        entry_pairs.where("old IS DISTINCT FROM new")
        .withColumns(
            {
                "change_kind": F.when(F.isnull("old"), "added")
                .when(F.isnull("new"), "removed")
                .otherwise("changed"),
                "old_value": F.col("old.prop_value"),
                "new_value": F.col("new.prop_value"),
            }
        )
        .drop("old", "new")
    )


def parse_pages(lines: DataFrame) -> DataFrame:
    """Parse saved load listing pages into ``orders``, null if malformed. A trailing status code is ignored."""
    pages = lines.withColumn("_page", F.regexp_replace("line_text", r"[0-9]{3}\z", ""))
    return pages.withColumn(
        "orders", parse_json_object(F.col("_page"), PAGE_SCHEMA)["subList"]
    ).drop("_page")


def explode_page_loads(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per order, with its position (``page_slot``) and ``settings`` array."""
    orders = pages.select(
        "file_path", "line_no", F.posexplode("orders").alias("page_slot", "text")
    )
    return orders.withColumn("load", F.from_json("text", ORDER_SCHEMA)).selectExpr(
        "file_path",
        "line_no",
        "page_slot",
        "try_cast(load.id AS bigint) AS order_id",
        "try_cast(load.version AS bigint) AS order_version",
        "load.loadType AS load_type",
        "load.status AS load_status",
        "try_cast(load.loadTime AS bigint) AS load_time",
        "try_cast(load.recordCount AS bigint) AS record_count",
        "load.sourceName AS source_name",
        "load.entityName AS entity_name",
        "load.infoMessage AS info_message",
        "from_json(load.workorderProp, 'array<string>') AS settings",
    )


def explode_page_properties(loads: DataFrame) -> DataFrame:
    """Explode the output of ``explode_page_loads`` into one row per setting, stripping each name's scope prefix."""
    prefix_pattern = "|".join(
        regex_literal(prefix)
        for prefix in (properties.ENTITY_PREFIX, properties.SOURCE_PREFIX)
    )
    load_keys = ["file_path", "line_no", "page_slot"]
    entries = loads.select(*load_keys, F.explode("settings").alias("text"))
    return entries.withColumn("setting", F.from_json("text", SETTING_SCHEMA)).select(
        *load_keys,
        properties.parse_setting_scope(F.col("setting.name")).alias("prop_scope"),
        F.regexp_replace("setting.name", rf"\A(?:{prefix_pattern})", "").alias(
            "prop_name"
        ),
        F.col("setting.value").alias("prop_value"),
    )
