"""Replay edits sequentially within small components of the push graph, processing all components in one pass.

This module is pickled by value with each task, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# String values are passed as binary because they may not be valid UTF-8.
_CHANGES_SCHEMA = (
    "edit_seq bigint, nid bigint, attr_name string, old_value binary, new_value binary"
)
_CHANGES_ARROW_SCHEMA = pa.schema(
    {
        "edit_seq": pa.int64(),
        "nid": pa.int64(),
        "attr_name": pa.string(),
        "old_value": pa.binary(),
        "new_value": pa.binary(),
    }
)
_ROWS_PER_BATCH = 10_000


def replay_components(
    edges: DataFrame, values: DataFrame, edits: DataFrame
) -> DataFrame:
    """Apply ``edits`` in order, propagate them along the ``(src, dst)`` edges, and return every resulting change.

    ``values`` holds each attribute's initial ``value``. All three inputs have a ``component`` column,
    and each component's edges and values must fit in a single task's memory.
    """
    combined = (
        edits.selectExpr(
            "component",
            "edit_seq",
            "nid",
            "bigint(NULL) AS dst",
            "attr_name",
            "binary(new_value) value",
        )
        .unionByName(
            edges.selectExpr("component", "src AS nid", "dst"), allowMissingColumns=True
        )
        .unionByName(
            values.withColumn("value", values["value"].cast("binary")),
            allowMissingColumns=True,
        )
    )
    changes = (
        combined.repartition("component")
        .sortWithinPartitions("component", "edit_seq")
        .mapInArrow(_replay_batches, _CHANGES_SCHEMA)
    )
    return changes.withColumns(
        {name: changes[name].cast("string") for name in ("old_value", "new_value")}
    )


def _replay_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    changes = (
        change
        for _, component_rows in groupby(rows, itemgetter(0))
        for change in _replay_component(component_rows)
    )
    while chunk := list(islice(changes, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), _CHANGES_ARROW_SCHEMA)


def _replay_component(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield one component's changes. Edges and initial values have a null ``edit_seq``, so they sort before edits."""
    adjacency, current_values = defaultdict(list), {}
    for _, edit_seq, nid, dst, attribute, value in rows:
        if dst is not None:
            adjacency[nid].append(dst)
        elif edit_seq is None:
            current_values[nid, attribute] = value
        else:
            stack = [nid]
            while stack:
                node = stack.pop()
                if current_values[node, attribute] != value:
                    yield edit_seq, node, attribute, current_values[
                        node, attribute
                    ], value
                    current_values[node, attribute] = value
                    stack += adjacency[node]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
