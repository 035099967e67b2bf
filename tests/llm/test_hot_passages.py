"""A passage repeated in every block of a very large corpus must not cause bucket skew."""

import pytest
from pyspark.sql import functions as F

from lakeintake.llm import packets, suffix_dedup, window_dedup
from tests.llm.samples import generate_text

N_BLOCKS = 12


@pytest.mark.parametrize(
    ("module", "remove", "size", "kinds"),
    [
        (window_dedup, window_dedup.remove_repeated_windows, "n_words", ["windows"]),
        (
            suffix_dedup,
            suffix_dedup.remove_earlier_matches,
            "n_bytes",
            ["anchors", "segments"],
        ),
    ],
)
def test_partial_aggregation_combines_duplicates_across_blocks(
    spark, settings, monkeypatch, module, remove, size, kinds
):
    reduction_ratios = {}

    def spy_reduce_buckets(sent, n_buckets, kind, reducer, *combiner):
        received = packets.group_by_bucket(
            sent, n_buckets, kind, *combiner
        ).applyInArrow(lambda bucket: bucket, packets.PACKET_SCHEMA)
        before, after = (
            df.where(F.col("kind") == kind).agg(F.sum("n_records")).first()
            for df in (sent, received)
        )
        reduction_ratios[kind] = before[0] / after[0]
        return packets.reduce_buckets(sent, n_buckets, kind, reducer, *combiner)

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    monkeypatch.setattr(module, "bucket_count", lambda *_: 25_000_000)
    monkeypatch.setattr(module, "reduce_buckets", spy_reduce_buckets)
    docs = spark.range(0, N_BLOCKS, 1, N_BLOCKS).select(
        F.col("id").alias("doc_id"), F.lit(generate_text(1, 60)).alias("text")
    )
    first, *duplicates = sorted(
        remove(docs).select("doc_id", "n_removed", size).collect()
    )
    assert first.n_removed == 0 and [row.n_removed for row in duplicates] == [
        first[size]
    ] * (N_BLOCKS - 1)
    assert (
        list(reduction_ratios) == kinds and min(reduction_ratios.values()) >= N_BLOCKS
    )
