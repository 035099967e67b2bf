from __future__ import annotations

import uuid

import pytest

from lakeintake.runtime import SHARED_FOLDER_SETTING, build_session
from lakeintake.sources.lake import Lake
from tests.building import populate_catalog, layout


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST; results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def broadcast_sizes(spark):
    """Return a function that lists the row count of each broadcast since the test began."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_list(status_store.executionsList())
        }

    def get_row_counts():
        metric_texts = [
            status_store.executionMetrics(execution_id)
            .mkString("|", "|", "|")
            .partition(f"|{metric.accumulatorId()} -> ")[2]
            for execution_id in get_execution_ids() - prior_execution_ids
            for node in as_list(status_store.planGraph(execution_id).allNodes())
            if node.name() == "BroadcastExchange"
            for metric in as_list(node.metrics())
            if metric.name() == "number of output rows"
        ]
        return [
            int(text.partition("|")[0].replace(",", ""))
            for text in metric_texts
            if text
        ]

    prior_execution_ids = get_execution_ids()
    return get_row_counts


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.open(spark, str(tmp_path / "lake"))


@pytest.fixture
def known_lake(lake):
    """Return a lake with source ``crm`` and entities ``e1`` to ``e3``, each with the fields ``id`` and ``name``."""
    entities = [
        {"nid": nid, "source_nid": 1, "sname": f"e{nid}", "group_names": ["audit"]}
        for nid in (1, 2, 3)
    ]
    fields = [
        field for nid in (1, 2, 3) for field in layout(nid, id="INTEGER", name="STRING")
    ]
    populate_catalog(
        lake,
        cat_sources=[(1, "crm", "FILE_SOURCE")],
        cat_entities=entities,
        cat_fields=fields,
    )
    return lake
