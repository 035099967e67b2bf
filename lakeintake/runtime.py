"""Spark session setup and management of intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Performance tuning only; these settings never affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INTERMEDIATE_SCOPE: ContextVar[list[_IntermediateTable] | None] = ContextVar(
    "intermediates", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("lakeintake").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lakeintake-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/lakeintake/{label}-{uuid.uuid4().hex}"


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as a Parquet table in ``folder``, which must not exist yet, and return that table."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class _IntermediateTable:
    """A temporary table in a dedicated folder, which is therefore safe to delete with the table."""

    def __init__(self, rows: DataFrame) -> None:
        self._spark = rows.sparkSession
        self._own_folder = new_temp_path(self._spark, "step")
        if (scope := _INTERMEDIATE_SCOPE.get()) is not None:
            scope.append(self)
        self.rows = store(rows, self._own_folder)

    def remove(self) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._own_folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )


@contextmanager
def removing_intermediates() -> Iterator[None]:
    """Delete intermediate tables created in this context on exit. Dependent DataFrames must be consumed before then."""
    tables: list[_IntermediateTable] = []
    token = _INTERMEDIATE_SCOPE.set(tables)
    try:
        yield
    finally:
        _INTERMEDIATE_SCOPE.reset(token)
        for table in tables:
            table.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write the result to the shared folder.

    The copy survives executor loss, and Spark plans downstream joins using its actual size
    instead of an estimate that grows with every upstream join.
    """
    return _IntermediateTable(rows).rows


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    return materialize_with_metric(rows, F.count("*"))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with the aggregate ``metric`` observed during the write."""
    return LoopState().advance(rows, metric)


def ensure_deterministic(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for repeatable reads, unless they derive deterministically from already listed files."""
    plan = rows._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()

    def has_class_name(node: Any, class_name: str) -> bool:
        return node.getClass().getSimpleName() == class_name

    scans = map(leaves.apply, range(leaves.size()))
    is_file_based = all(
        has_class_name(scan, "LogicalRelation")
        and has_class_name(scan.relation(), "HadoopFsRelation")
        for scan in scans
    )
    return (
        rows
        if is_file_based and plan.deterministic() and plan.subqueriesAll().isEmpty()
        else materialize(rows)
    )


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless their estimated size is within the broadcast threshold.

    Spark estimates an aggregate of a large table to be large too, and shuffles the other side of a
    join before it learns the actual size. Materialized rows have an accurate size and are computed only once.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


class LoopState:
    """The state of an iterative job, checkpointed to the shared folder on every iteration."""

    def __init__(self) -> None:
        self._states: list[_IntermediateTable] = []

    def advance(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Checkpoint the next state and return it with the aggregate ``metric`` observed during the write.

        The previous state remains readable, and the one before that is deleted.
        """
        observation = Observation()
        self._states.append(
            _IntermediateTable(rows.observe(observation, metric.alias("progress")))
        )
        if len(self._states) > 2:
            self._states.pop(0).remove()
        return self._states[-1].rows, observation.get["progress"]


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
