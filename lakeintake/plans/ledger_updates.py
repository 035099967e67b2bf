"""Request termination of running loads and workflows, and flatten saved load listings into tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import ledger
from lakeintake.runtime import run_in_parallel, materialize, store
from lakeintake.sources.lake import Lake, now_millis

RECENT_LOADS_LIMIT = 500
RECENT_WORKFLOW_RUNS_LIMIT = 100


class LoadListingTables(NamedTuple):
    """The tables written by ``flatten_pages``."""

    loads: DataFrame
    properties: DataFrame
    quarantine: DataFrame


def terminate_loads(
    lake: Lake,
    source: str | None = None,
    entity: str | None = None,
    newest: int = RECENT_LOADS_LIMIT,
) -> DataFrame:
    """Request termination of running loads and return the new states.

    ``newest`` is the number of most recent loads to check per entity.
    ``source`` and ``entity`` filter by the names recorded in the ledger.
    """
    loads = ledger.get_current_orders(lake.ledger(), load_type=ledger.DATA_LOAD)
    return _request_termination(
        lake,
        _filter_by_names(loads, source_name=source, entity_name=entity),
        "entity_nid",
        newest,
    )


def terminate_workflows(
    lake: Lake, workflow: str | None = None, newest: int = RECENT_WORKFLOW_RUNS_LIMIT
) -> DataFrame:
    """Request termination of running executions of ``workflow``, or of all workflows if omitted.

    ``newest`` is the number of most recent executions to check per workflow.
    """
    runs = ledger.get_current_orders(lake.ledger(), load_type=ledger.WORKFLOW_RUN)
    return _request_termination(
        lake, _filter_by_names(runs, workflow_name=workflow), "workflow_name", newest
    )


def flatten_pages(lines: DataFrame, destination: str) -> LoadListingTables:
    """Write saved JSON pages of the load listing as load and property tables, quarantining unparseable pages."""
    pages = materialize(
        ledger.parse_pages(lines.select("file_path", "line_no", "line_text").distinct())
    )
    loads = ledger.explode_page_loads(pages)
    return LoadListingTables(
        *run_in_parallel(
            lines.sparkSession,
            lambda: store(loads.drop("settings"), f"{destination}/loads"),
            lambda: store(
                ledger.explode_page_properties(loads), f"{destination}/properties"
            ),
            lambda: store(
                pages.where("orders IS NULL").drop("orders"),
                f"{destination}/quarantine",
            ),
        )
    )


def _filter_by_names(orders: DataFrame, **filters: str | None) -> DataFrame:
    for column, name in filters.items():
        if name is not None:
            orders = orders.where(F.col(column) == name)
    return orders


def _request_termination(
    lake: Lake, orders: DataFrame, group_column: str, newest: int
) -> DataFrame:
    requests = ledger.build_termination_requests(orders, group_column, newest)
    requests = materialize(requests.withColumn("last_upd_time", F.lit(now_millis())))
    lake.append_states(requests)
    return requests
