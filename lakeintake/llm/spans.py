"""Merge text spans detected across a corpus and join them back to their source rows.

A document is keyed by its id and a *variant*, which distinguishes different texts that share an id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    runs,
)
from lakeintake.llm.frames import (
    disable_broadcast,
    ensure_deterministic_order,
    left_join_as_struct,
    unique_column_name,
    text_bytes,
    use_small_batches,
    expand_struct,
)
from lakeintake.llm.packets import group_by_bucket, hash_partition, unpack
from lakeintake.operators.ordering import with_running_totals
from lakeintake.runtime import materialize

SPAN_DTYPE = np.dtype(
    [("doc", "i8"), ("variant", "i8"), ("start", "i4"), ("length", "i4")]
)
SPANS_SCHEMA = "array<struct<start: int, length: int>>"


class Corpus:
    """Documents with integer ids. The constructor scans them once to compute their total size and detect reused ids."""

    def __init__(self, docs: DataFrame, id_column: str, text_column: str) -> None:
        use_small_batches(docs.sparkSession)
        self._id = F.col(id_column).cast("long")
        self._text = text_bytes(text_column)
        self._variant_column = unique_column_name(docs, "variant")
        digest = F.xxhash64(self._text)
        digests_df = docs.select(
            self._id.alias("doc"),
            digest.alias("digest"),
            F.length(self._text).alias("size"),
        )
        digests_df = digests_df.where("doc IS NOT NULL")
        stats_df = digests_df.groupBy("doc").agg(
            F.sum("size").alias("size"), F.expr("min(digest) < max(digest) AS reused")
        )
        total_bytes, has_reused_ids = stats_df.agg(
            F.sum("size"), F.bool_or("reused")
        ).first()
        self.n_bytes: int = total_bytes or 0
        self._docs = docs
        self._variant = F.lit(0).cast("long")
        if has_reused_ids:
            reused_df = (
                digests_df.select("doc", "digest")
                .distinct()
                .join(stats_df.where("reused"), "doc", "left_semi")
            )
            variants_df = with_running_totals(
                reused_df,
                ["doc"],
                "digest",
                F.shiftright("digest", 52),
                variant=F.lit(1),
            )
            self._docs = left_join_as_struct(
                docs,
                materialize(variants_df),
                self._variant_column,
                doc=self._id,
                digest=digest,
            )
            self._variant = F.coalesce(
                F.col(self._variant_column)["variant"], self._variant
            )

    @property
    def texts(self) -> DataFrame:
        """The ``doc``, ``variant`` and binary ``text`` of each row with a non-null id."""
        keyed_df = self._docs.select(
            self._id.alias("doc"),
            self._variant.alias("variant"),
            self._text.alias("text"),
        )
        return ensure_deterministic_order(
            keyed_df.where("doc IS NOT NULL"), "doc", "variant"
        )

    def edited(
        self, spans_df: DataFrame, edit_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Return all rows with their ``removed_spans`` and the fields of ``edit_fn(text bytes, removed spans)``."""
        spans_column = unique_column_name(self._docs, "spans")
        joined_df = left_join_as_struct(
            self._docs,
            disable_broadcast(spans_df),
            spans_column,
            doc=self._id,
            variant=self._variant,
        )
        removed = F.coalesce(F.col(spans_column)["spans"], F.array().cast(SPANS_SCHEMA))
        edited_df = expand_struct(joined_df, edit_fn(self._text, removed)).withColumn(
            "removed_spans", removed
        )
        return edited_df.drop(spans_column, self._variant_column)


def build_spans(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray | int,
    lengths: np.ndarray | int,
    dtype: np.dtype = SPAN_DTYPE,
) -> np.ndarray:
    """Build span records for the documents at ``row_indices`` in a batch of ``Corpus.texts``."""
    spans = np.zeros(len(row_indices), dtype)
    spans["doc"], spans["variant"] = (
        batch["doc"].to_numpy()[row_indices],
        batch["variant"].to_numpy()[row_indices],
    )
    spans["start"], spans["length"] = starts, lengths
    return spans


def convert_span_dtype(spans: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Copy ``spans`` to a ``dtype`` that includes the ``SPAN_DTYPE`` fields, zero-filling any other fields."""
    converted = np.zeros(len(spans), dtype)
    for field in SPAN_DTYPE.names:
        converted[field] = spans[field]
    return converted


def flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of each span in a column of type ``SPANS_SCHEMA``."""
    starts, lengths = (field.to_numpy() for field in span_lists.flatten().flatten())
    return (
        lengths_to_segment_ids(span_lists.value_lengths().to_numpy()),
        starts,
        lengths,
    )


def partition_spans(spans: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition ``spans`` by document into packets for ``merge_spans``."""
    return hash_partition(
        "found",
        convert_span_dtype(spans, SPAN_DTYPE),
        splitmix64(splitmix64(spans["doc"]) + spans["variant"].astype(np.uint64)),
        n_buckets,
    )


def merge_spans(packets: DataFrame, n_buckets: int) -> DataFrame:
    """Merge overlapping or adjacent spans per document, returning ``doc``, ``variant`` and ascending ``spans``."""
    by_document = group_by_bucket(packets.where("kind = 'found'"), n_buckets, "found")
    return by_document.applyInArrow(
        _merge_bucket, f"doc long, variant long, spans {SPANS_SCHEMA}"
    )


def _merge_bucket(packets: pa.Table) -> pa.Table:
    spans = unpack(packets, SPAN_DTYPE)
    spans = spans.take(np.lexsort([spans["variant"], spans["doc"]]))
    doc_offsets, span_counts = runs(spans["doc"], spans["variant"])
    # Putting the document index in the high bits keeps documents disjoint, so starts and ends can be sorted separately.
    starts = (lengths_to_segment_ids(span_counts) << 32) + spans["start"]
    starts, ends = np.sort(starts), np.sort(starts + spans["length"])
    gaps = starts[1:] > ends[:-1]
    starts = starts[np.append(True, gaps)]
    ends = ends[np.append(gaps, True)]
    merged = pa.StructArray.from_arrays(
        [starts.astype("i4"), (ends - starts).astype("i4")], ["start", "length"]
    )
    span_lists = to_list_array(merged, lengths_to_offsets(np.bincount(starts >> 32)))
    return pa.table(
        {
            "doc": spans["doc"][doc_offsets],
            "variant": spans["variant"][doc_offsets],
            "spans": span_lists,
        }
    )
