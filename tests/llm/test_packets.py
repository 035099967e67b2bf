import numpy as np
import pyarrow as pa
import pytest

from lakeintake.llm.arrays import splitmix64
from lakeintake.llm.packets import (
    MAX_DIRECT_BUCKETS,
    PACKET_SCHEMA,
    group_by_bucket,
    hash_partition,
    unpack,
    unpack_contents,
)

RECORD_DTYPE = np.dtype([("number", "i8"), ("key", "i4")])


def records(numbers, n_keys):
    return np.array([(number, number % n_keys) for number in numbers], RECORD_DTYPE)


def content(number):
    return str(number).encode() * (number % 3)


@pytest.mark.parametrize("n_buckets", [MAX_DIRECT_BUCKETS, MAX_DIRECT_BUCKETS + 1])
def test_each_record_is_routed_to_its_bucket_once_with_its_content(spark, n_buckets):
    batches = []
    for numbers in np.split(np.arange(600), [0, 1, 20, 45, 300]):
        block = records(numbers, 40)
        contents = pa.array(map(content, numbers), pa.large_binary())
        batches.append(
            hash_partition("some", block, splitmix64(block["key"]), n_buckets, contents)
        )
    packets = spark.createDataFrame(pa.Table.from_batches(batches))
    received = (
        group_by_bucket(packets, n_buckets, "some")
        .applyInArrow(lambda bucket: bucket, PACKET_SCHEMA)
        .toArrow()
    )
    unpacked = unpack(received, RECORD_DTYPE)
    assert sorted(unpacked["number"]) == list(range(600))
    assert np.array_equal(
        splitmix64(unpacked["key"]) % n_buckets,
        np.repeat(received["bucket"], received["n_records"]),
    )
    assert unpack_contents(received) == b"".join(map(content, unpacked["number"]))


def test_packet_count_is_bounded_and_routing_is_order_independent_with_millions_of_buckets():
    block = records(range(200_000), 200_000)
    forward_packets, reversed_packets = (
        hash_partition("some", batch, splitmix64(batch["key"]), 25_000_000)
        for batch in (block, block[::-1].copy())
    )
    assert len(forward_packets) <= 5000
    assert forward_packets["bucket"] == reversed_packets["bucket"]
