"""Connectors that fetch rows on the executors, one partition per task, using Spark's Python Data Source API.

This module is pickled by value with each task, so the package need not be installed on the executors.
"""

from __future__ import annotations

import subprocess
import sys
import uuid
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

BATCH_BYTES = 4 * 1024 * 1024
_REPORTED_ERROR_LINES = 5


class PartitionedConnector(ABC):
    """Base class for connectors that yield rows of ``schema``. Pass an instance to ``table_loads.load_connector``.

    A partition may be fetched more than once if its task fails or its executor is lost. Only the successful attempt
    is used, so retries produce no duplicates. A partition that fails permanently aborts the whole load.
    """

    schema: str

    @abstractmethod
    def partitions(self) -> Sequence[Any]:
        """Return lightweight descriptors of partitions that can be fetched in parallel, such as pages or key ranges."""

    @abstractmethod
    def fetch(self, partition: Any) -> Iterator[tuple] | Iterator[pa.RecordBatch]:
        """Stream the rows of one partition as tuples or Arrow batches, without holding them all in memory."""

    def __call__(self, spark: SparkSession) -> DataFrame:
        connector = self
        format_name = f"connector_{uuid.uuid4().hex}"

        class Reader(DataSourceReader):
            def partitions(self) -> list[InputPartition]:
                return list(map(InputPartition, connector.partitions()))

            def read(self, partition: InputPartition | None) -> Iterator:
                return iter(
                    () if partition is None else connector.fetch(partition.value)
                )

        class Source(DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def reader(self, schema: Any) -> Reader:
                return Reader()

        # Spark resolves data sources through the current thread's active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        spark.dataSource.register(Source)
        return spark.read.schema(self.schema).format(format_name).load()


@dataclass(frozen=True)
class CommandConnector(PartitionedConnector):
    """Runs ``command`` once per item in ``arguments``, passed as the last argument, and parses stdout as JSON Lines.

    The program must be installed on the executors. A non-zero exit code, or a line that does not
    match the ``columns`` schema, fails the partition even if rows have already been emitted.
    """

    command: Sequence[str]
    arguments: Sequence[str]
    columns: str

    schema = "line binary"

    def partitions(self) -> Sequence[str]:
        return self.arguments

    def fetch(self, partition: str) -> Iterator[pa.RecordBatch]:
        pipes = {
            "stdin": subprocess.DEVNULL,
            "stdout": subprocess.PIPE,
            "stderr": subprocess.PIPE,
        }
        with subprocess.Popen(
            [*self.command, partition], **pipes
        ) as process, ThreadPoolExecutor(1) as pool:
            stderr_future = pool.submit(deque, process.stderr, _REPORTED_ERROR_LINES)
            try:
                while lines := process.stdout.readlines(BATCH_BYTES):
                    yield pa.record_batch({"line": pa.array(lines, pa.binary())})
                exit_code = process.wait()
            finally:
                process.kill()
        if exit_code:
            stderr_tail = b"".join(stderr_future.result()).decode(errors="replace")
            raise RuntimeError(
                f"{self.command[0]} ended with status {exit_code} for {partition}: {stderr_tail}"
            )

    def __call__(self, spark: SparkSession) -> DataFrame:
        lines = (
            super()
            .__call__(spark)
            .select(F.col("line").cast("string"))
            .where(F.col("line").rlike(r"\S"))
        )
        return lines.select(
            F.inline(F.array(F.from_json("line", self.columns, {"mode": "FAILFAST"})))
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
