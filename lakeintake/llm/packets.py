"""Shuffle billions of small records as compressed packets.

One Spark row per word window would take several times the size of the corpus. Instead, each task
partitions its records into buckets and emits one row per bucket. Spark shuffles those rows, and each
bucket is processed independently. The bucket count scales with the input, so bucket size stays constant.

With millions of buckets, a task would have one record or fewer per bucket. The shuffle then runs in two
stages: a task sends one packet per *bucket group*, and a relay merges the packets of many tasks and
repartitions them by bucket. There are as many groups as buckets per group, so packets stay large in both stages.

Each group also has that many relays, and each relay combines equal keys again. With 25 million buckets,
a hot key emitted by all of 50 million tasks therefore reaches its bucket only 5,000 times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from lakeintake.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    runs,
)

# Up to this many buckets, small packets cost less than a second shuffle. The result is the same either way.
MAX_DIRECT_BUCKETS = 2**14
PACKET_SCHEMA = "bucket int, kind string, n_records int, record_size int, records binary, n_bytes long, content binary"
# Routing metadata for a record sent to a relay: its destination bucket and content size.
_ROUTING_DTYPE = np.dtype([("bucket", "i4"), ("n_bytes", "i4")])
_PACKET_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "kind": pa.string(),
        "n_records": pa.int32(),
        "record_size": pa.int32(),
        "records": pa.binary(),
        "n_bytes": pa.int64(),
        "content": pa.binary(),
    }
)


class RelayBatch(NamedTuple):
    """Records at a relay, with their destination buckets and optional contents."""

    records: np.ndarray
    buckets: np.ndarray
    contents: pa.Array | None

    def where(self, mask: np.ndarray) -> RelayBatch:
        """Filter the batch by a boolean ``mask``."""
        contents = None if self.contents is None else self.contents.filter(mask)
        return RelayBatch(self.records.compress(mask), self.buckets[mask], contents)


class Combiner(NamedTuple):
    """Partial aggregation that a relay applies to records of dtype ``layout``."""

    layout: np.dtype
    settle: Callable[[RelayBatch], tuple[RelayBatch, pa.RecordBatch]]
    """Return the records to forward, and packets of another kind with the results for the rest."""


def bucket_count(spark: SparkSession, input_size: int, bucket_size: int) -> int:
    """Return the number of buckets needed for ``input_size``, but no fewer than Spark's default parallelism."""
    return max(-(-input_size // bucket_size), spark.sparkContext.defaultParallelism)


def hash_partition(
    kind: str,
    records: np.ndarray,
    hashes: np.ndarray,
    n_buckets: int,
    contents: pa.Array | None = None,
) -> pa.RecordBatch:
    """Partition records into packets so that ``group_by_bucket`` co-locates those with equal ``hashes``."""
    buckets = (hashes % n_buckets).astype(np.int64)
    if n_buckets <= MAX_DIRECT_BUCKETS:
        return pack(kind, records, buckets, contents)
    routed = np.zeros(len(records), _routed_record_dtype(records.itemsize))
    routed["record"], routed["bucket"] = records.view(routed.dtype["record"]), buckets
    if contents is not None:
        routed["n_bytes"] = pc.binary_length(contents)
    group_size = math.isqrt(n_buckets) + 1
    group_ids, bucket_offsets = np.divmod(buckets, group_size)
    # A sum is independent of record order, so a retried task selects the same relay.
    relays = np.bincount(group_ids, bucket_offsets).astype(np.int64) % group_size
    return pack(kind, routed, group_ids * group_size + relays[group_ids], contents)


def group_by_bucket(
    packets: DataFrame, n_buckets: int, kind: str, combiner: Combiner | None = None
) -> GroupedData:
    """Group ``packets`` by bucket, routing those of this ``kind`` to their final bucket. Other kinds are unchanged."""
    if n_buckets > MAX_DIRECT_BUCKETS:
        packets = packets.groupBy("bucket", "kind").applyInArrow(
            lambda table: _merge_relay_packets(kind, table, combiner), PACKET_SCHEMA
        )
    return packets.groupBy("bucket")


def pack(
    kind: str,
    records: np.ndarray,
    buckets: np.ndarray,
    contents: pa.Array | None = None,
) -> pa.RecordBatch:
    """Compress the structured array ``records`` and their ``contents`` into one packet per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts, lengths = runs(buckets[order])
    # Storing the nth bytes of all records together lets ids and positions compress to a byte or two.
    byte_planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T
    codec = pa.Codec("zstd", 1)
    compressed_records = [
        codec.compress(byte_planes[:, start:end].tobytes(), asbytes=True)
        for start, end in zip(starts, starts + lengths)
    ]
    content_sizes = compressed_contents = [None] * len(starts)
    if contents is not None:
        data, offsets = flatten_to_bytes(contents.take(order))
        content_sizes = offsets[starts + lengths] - offsets[starts]
        compressed_contents = [
            codec.compress(data[start : start + size], asbytes=True)
            for start, size in zip(offsets[starts], content_sizes)
        ]
    kinds = [kind] * len(starts)
    record_sizes = [records.itemsize] * len(starts)
    return pa.record_batch(
        [
            buckets[order[starts]],
            kinds,
            lengths,
            record_sizes,
            compressed_records,
            content_sizes,
            compressed_contents,
        ],
        _PACKET_ARROW_SCHEMA,
    )


def unpack(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress the records in ``packets``, preserving their order."""
    codec = pa.Codec("zstd")
    byte_planes = [
        np.frombuffer(
            codec.decompress(compressed, count * dtype.itemsize), np.uint8
        ).reshape(-1, count)
        for compressed, count in zip(
            packets["records"].to_pylist(), packets["n_records"].to_pylist()
        )
    ]
    return (
        np.ascontiguousarray(np.concatenate(byte_planes, axis=1).T).view(dtype).ravel()
    )


def unpack_contents(packets: pa.Table) -> bytes:
    """Decompress and concatenate the contents of all records in ``packets``."""
    codec = pa.Codec("zstd")
    return b"".join(
        map(
            codec.decompress,
            packets["content"].to_pylist(),
            packets["n_bytes"].to_pylist(),
        )
    )


def reduce_buckets(
    packets: DataFrame,
    n_buckets: int,
    kind: str,
    reducer: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    combiner: Combiner | None = None,
) -> DataFrame:
    """Replace each bucket's packets of this ``kind`` with the output of ``reducer`` and ``combiner``."""

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        matching = bucket.filter(pc.field("kind") == kind)
        passthrough = bucket.filter(pc.field("kind") != kind).cast(_PACKET_ARROW_SCHEMA)
        return pa.Table.from_batches(
            [*passthrough.to_batches(), *(reducer(matching) if len(matching) else [])],
            _PACKET_ARROW_SCHEMA,
        )

    return group_by_bucket(packets, n_buckets, kind, combiner).applyInArrow(
        reduce_bucket, PACKET_SCHEMA
    )


def _merge_relay_packets(
    kind: str, packets: pa.Table, combiner: Combiner | None = None
) -> pa.Table:
    """Merge ``packets`` from one bucket group into one packet per bucket, if they are of this ``kind``."""
    if packets["kind"][0].as_py() != kind:
        return packets
    routed = unpack(
        packets,
        _routed_record_dtype(
            packets["record_size"][0].as_py() - _ROUTING_DTYPE.itemsize
        ),
    )
    contents = None
    if not packets["content"].null_count:
        contents = to_binary_array(
            np.frombuffer(unpack_contents(packets), np.uint8),
            lengths_to_offsets(routed["n_bytes"]),
        )
    if combiner is None:
        return pa.table(pack(kind, routed["record"], routed["bucket"], contents))
    records = routed["record"].copy().view(combiner.layout)
    forwarded, result_packets = combiner.settle(
        RelayBatch(records, routed["bucket"], contents)
    )
    return pa.Table.from_batches([pack(kind, *forwarded), result_packets])


def _routed_record_dtype(record_size: int) -> np.dtype:
    return np.dtype([("record", f"V{record_size}"), *_ROUTING_DTYPE.descr])
