"""Exact substring deduplication across documents, using longest-previous-factor (LPF) arrays.

The suffix array of a corpus does not fit on one machine, so it is built in buckets. The *anchor* of a suffix
is its minimizer: the minimum k-gram hash in its first ``min_bytes`` bytes. Suffixes that share this prefix
have the same anchor and land in the same bucket. Consecutive suffixes usually share an anchor too, and
are shuffled together as one *segment* of text.

1. Shuffle and count the anchors without their text. A suffix whose anchor occurs in no other document
   cannot match, which filters out most of the text.
2. Shuffle the remaining segments with their bytes. Each bucket sorts its suffixes and uses the
   nearest suffix on each side with a smaller document id as the best earlier matches.

Hashes are used only for partitioning; every removal is verified by comparing bytes. Identical segments are
combined map-side and again at each relay stage. Hot anchors are partitioned per suffix to avoid skew.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.arrays import (
    BLOCK_BYTES,
    chunk_by_size,
    sliding_uint64,
    flatten_to_bytes,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
    remove_byte_ranges,
)
from lakeintake.llm.frames import distilled, disable_broadcast
from lakeintake.llm.packets import (
    PACKET_SCHEMA,
    Combiner,
    RelayBatch,
    bucket_count,
    hash_partition,
    pack,
    reduce_buckets,
    unpack,
    unpack_contents,
)
from lakeintake.llm.spans import (
    SPAN_DTYPE,
    Corpus,
    flatten_spans,
    merge_spans,
    partition_spans,
    convert_span_dtype,
    build_spans,
)
from lakeintake.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from lakeintake.runtime import LoopState, materialize

TEXT_BYTES_PER_ANCHOR_BUCKET = 8 * 1024 * 1024
SUFFIXES_PER_BUCKET = 512 * 1024
# Hot anchors are flagged in a fixed-size table. A slot collision treats another anchor as hot too, which is harmless.
HOT_KEY_SLOTS = 2**19
_MAX_SEGMENT_SUFFIXES = 64
_CACHE_BLOCK_BYTES = 32 * 1024
_SEGMENT_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("text_offset", "i8"), ("anchor", "u8")])
_ANCHOR_OCCURRENCE_DTYPE = np.dtype(
    [*SPAN_DTYPE.descr, ("fingerprint", "u4"), ("n_docs", "u4")]
)


def remove_earlier_matches(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowded_from: int = 4096,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches never span document boundaries and are computed on the original input. An anchor found in at
    least ``crowded_from`` documents is treated as a hot key, which affects performance but not the result.

    Returns every row with ``n_bytes``, ``n_removed``, ``kept_bytes``, ``kept_text`` (excluding partially
    removed characters) and ``removed_spans`` (maximal spans, as zero-based byte offsets). Existing
    columns with these names are replaced.

    Null text is treated as empty. Rows with a null id are excluded from matching. Rows with the same id,
    including duplicate rows, are not matched against each other. Task memory is proportional to the
    longest text. Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("A match has at least 8 bytes")
    spark = docs.sparkSession
    corpus = Corpus(docs, id_column, text_column)

    def find_matches() -> DataFrame:
        n_buckets = bucket_count(spark, corpus.n_bytes, TEXT_BYTES_PER_ANCHOR_BUCKET)
        occurrences = corpus.texts.mapInArrow(
            partial(_emit_anchor_occurrences, min_bytes, n_buckets), PACKET_SCHEMA
        )
        count_anchors = partial(_count_anchors, crowded_from, n_buckets)
        combiner = Combiner(
            _ANCHOR_OCCURRENCE_DTYPE, partial(_combine_anchor_occurrences, n_buckets)
        )
        anchor_results = materialize(
            reduce_buckets(occurrences, n_buckets, "anchors", count_anchors, combiner)
        )
        hot_slots = np.zeros(HOT_KEY_SLOTS, bool)
        hot_slots[
            anchor_results.where("kind = 'crowded'")
            .select("bucket")
            .distinct()
            .toArrow()[0]
            .to_numpy()
        ] = True
        total_span_bytes = F.expr(
            "sum(aggregate(spans.length, 0L, (total, length) -> total + length))"
        )
        shared_spans, shared_bytes = LoopState().advance(
            merge_spans(anchor_results, n_buckets), total_span_bytes
        )

        n_buckets = bucket_count(spark, shared_bytes or 0, SUFFIXES_PER_BUCKET)
        candidates = corpus.texts.join(
            disable_broadcast(shared_spans), ["doc", "variant"]
        )
        segments = candidates.mapInArrow(
            partial(_partition_segments, min_bytes, n_buckets, hot_slots), PACKET_SCHEMA
        )
        match_suffixes = partial(_match_suffixes, min_bytes, n_buckets)
        combiner = Combiner(SPAN_DTYPE, partial(_combine_segments, n_buckets))
        return merge_spans(
            reduce_buckets(segments, n_buckets, "segments", match_suffixes, combiner),
            n_buckets,
        )

    remove_spans_udf = F.arrow_udf(
        _remove_byte_spans,
        "n_bytes long, n_removed long, kept_bytes binary, kept_text string",
    )
    return corpus.edited(distilled(spark, find_matches), remove_spans_udf)


def _emit_anchor_occurrences(
    min_bytes: int, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an anchor occurrence per segment, or just one for an anchor shared by several documents in a block."""
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["text"])
        text_spans = build_spans(
            batch, np.arange(len(batch)), 0, np.diff(offsets), _SEGMENT_DTYPE
        )
        text_spans["text_offset"] = offsets[:-1]
        for segments in _split_into_segments(data.tobytes(), text_spans, min_bytes):
            order = np.argsort(segments["anchor"], kind="stable")
            group_starts, group_sizes = runs(segments["anchor"][order])
            doc_starts, _ = runs(segments["anchor"][order], segments["doc"][order])
            occurrences = convert_span_dtype(segments, _ANCHOR_OCCURRENCE_DTYPE)
            occurrences["fingerprint"] = segments["anchor"] >> 32
            occurrences["n_docs"][order] = np.repeat(
                np.diff(
                    np.searchsorted(doc_starts, group_starts), append=len(doc_starts)
                ),
                group_sizes,
            )
            should_emit = occurrences["n_docs"] == 1
            yield partition_spans(segments.compress(~should_emit), n_buckets)
            should_emit[order[group_starts]] = True
            yield hash_partition(
                "anchors",
                occurrences.compress(should_emit),
                segments["anchor"][should_emit].astype(np.uint32),
                n_buckets,
            )


def _combine_anchor_occurrences(
    n_buckets: int, arrived: RelayBatch
) -> tuple[RelayBatch, pa.RecordBatch]:
    """Find anchors shared by several documents in a relay batch and forward one aggregated occurrence of each."""
    order = np.lexsort([arrived.records["fingerprint"], arrived.buckets])
    occurrences = arrived.records.take(order)
    buckets = arrived.buckets[order]
    group_starts, group_sizes = runs(buckets, occurrences["fingerprint"])
    n_docs = np.add.reduceat(
        occurrences["n_docs"], group_starts, dtype=np.int64
    ) - _count_repeated_docs(occurrences["doc"], group_sizes)
    occurrences["n_docs"][group_starts] = np.minimum(n_docs, np.iinfo(np.uint32).max)
    is_shared = np.repeat(n_docs > 1, group_sizes)
    should_emit = ~is_shared
    should_emit[group_starts] = True
    return RelayBatch(occurrences, buckets, None).where(should_emit), partition_spans(
        occurrences.compress(is_shared), n_buckets
    )


def _count_anchors(
    crowded_from: int, n_buckets: int, packets: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Emit the segments whose anchor occurs in several documents, followed by the hot anchors."""
    occurrences = unpack(packets, _ANCHOR_OCCURRENCE_DTYPE)
    order = np.argsort(occurrences["fingerprint"])
    group_starts, group_sizes = runs(occurrences["fingerprint"][order])
    docs = occurrences["doc"][order]
    n_docs = np.add.reduceat(occurrences["n_docs"][order], group_starts, dtype=np.int64)
    is_shared = (n_docs > group_sizes) | (
        np.minimum.reduceat(docs, group_starts)
        < np.maximum.reduceat(docs, group_starts)
    )
    yield partition_spans(
        occurrences.take(np.sort(order[np.repeat(is_shared, group_sizes)])), n_buckets
    )
    hot_anchors = occurrences.take(
        order[
            group_starts[
                is_shared
                & (n_docs - _count_repeated_docs(docs, group_sizes) >= crowded_from)
            ]
        ]
    )
    yield pack("crowded", hot_anchors, hot_anchors["fingerprint"] % HOT_KEY_SLOTS)


def _count_repeated_docs(docs: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Count the duplicate ids in each consecutive group of ``docs``, excluding first occurrences."""
    in_multi_row_group = np.repeat(group_sizes > 1, group_sizes)
    group_ids = lengths_to_segment_ids(group_sizes)[in_multi_row_group]
    docs = docs[in_multi_row_group]
    run_starts, run_lengths = runs(group_ids, docs[np.lexsort([docs, group_ids])])
    return np.bincount(group_ids[run_starts], run_lengths - 1, len(group_sizes))


def _partition_segments(
    min_bytes: int,
    n_buckets: int,
    crowded: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each document's shared ``spans`` into segments and hash-partition them into buckets."""
    for batch in batches:
        byte_array, offsets = flatten_to_bytes(batch["text"])
        data = byte_array.tobytes()
        rows, starts, lengths = flatten_spans(batch["spans"])
        shared_spans = build_spans(batch, rows, starts, lengths, _SEGMENT_DTYPE)
        shared_spans["text_offset"] = offsets[rows]
        for block in _split_into_segments(data, shared_spans, min_bytes):
            segments, contents, duplicate_segments = _deduplicate_block_segments(
                data, block
            )
            is_cold = ~crowded[(segments["anchor"] >> 32) % HOT_KEY_SLOTS]
            partition_keys = segments["anchor"][is_cold]
            yield hash_partition(
                "segments",
                convert_span_dtype(segments[is_cold], SPAN_DTYPE),
                partition_keys,
                n_buckets,
                contents.filter(is_cold),
            )
            hot_suffixes, contents, duplicate_suffixes = _deduplicate_block_segments(
                data, _split_long_segments(segments[~is_cold], min_bytes, 1)
            )
            partition_keys = np.fromiter(
                map(zlib.crc32, contents.to_pylist()), np.int64
            )
            yield hash_partition(
                "segments",
                convert_span_dtype(hot_suffixes, SPAN_DTYPE),
                partition_keys,
                n_buckets,
                contents,
            )
            yield partition_spans(
                np.concatenate([duplicate_segments, duplicate_suffixes]), n_buckets
            )


def _deduplicate_block_segments(
    data: bytes, segments: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the segments not found in an earlier document of this block, their contents, and the duplicates."""
    contents = _contents(
        data, segments["text_offset"] + segments["start"], segments["length"]
    )
    in_first_doc = _is_in_first_document(segments, contents)
    return (
        segments.compress(in_first_doc),
        contents.filter(in_first_doc),
        segments.compress(~in_first_doc),
    )


def _combine_segments(
    n_buckets: int, segments: RelayBatch
) -> tuple[RelayBatch, pa.RecordBatch]:
    """Mark segments that duplicate an earlier document in a relay batch for removal, and forward the rest."""
    in_first_doc = _is_in_first_document(segments.records, segments.contents)
    return segments.where(in_first_doc), partition_spans(
        segments.records.compress(~in_first_doc), n_buckets
    )


def _is_in_first_document(segments: np.ndarray, contents: pa.Array) -> np.ndarray:
    """Return a mask of the segments that have no identical segment in an earlier document."""
    content_ids = contents.dictionary_encode().indices.to_numpy()
    first_docs = np.full(len(segments), np.iinfo(np.int64).max)
    np.minimum.at(first_docs, content_ids, segments["doc"])
    return segments["doc"] == first_docs[content_ids]


def _match_suffixes(
    min_bytes: int, n_buckets: int, packets: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Emit spans for the suffixes in a bucket whose longest previous factor is at least ``min_bytes``."""
    segments = unpack(packets, SPAN_DTYPE)
    data = unpack_contents(packets)
    offsets = lengths_to_offsets(segments["length"])[:-1]
    suffix_counts = segments["length"] - min_bytes + 1
    # Sort a segment that repeats within a document only once, and reuse the result for its duplicates.
    content_ids = (
        _contents(data, offsets, segments["length"])
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_ranks = np.unique(segments["doc"], return_inverse=True)[1]
    _, unique_indices, inverse_indices = np.unique(
        doc_ranks * len(segments) + content_ids, return_index=True, return_inverse=True
    )

    starts = ranges(offsets[unique_indices], suffix_counts[unique_indices])
    order, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, min_bytes)
    lpf = np.empty(len(starts), np.int32)
    lpf[order] = longest_previous_factors(
        doc_ranks[unique_indices].repeat(suffix_counts[unique_indices])[order],
        lcp,
        min_bytes,
    )

    is_match = (
        lpf[
            ranges(
                lengths_to_offsets(suffix_counts[unique_indices])[inverse_indices],
                suffix_counts,
            )
        ]
        >= min_bytes
    )
    segment_ids = lengths_to_segment_ids(suffix_counts)[is_match]
    match_offsets = ranges(0, suffix_counts)[is_match]
    run_starts, run_lengths = runs(
        segment_ids, match_offsets - np.arange(len(match_offsets))
    )
    matched_spans = segments.take(segment_ids[run_starts])
    matched_spans["start"] += match_offsets[run_starts]
    matched_spans["length"] = run_lengths + min_bytes - 1
    yield partition_spans(matched_spans, n_buckets)


def _split_into_segments(
    data: bytes, spans: np.ndarray, min_bytes: int
) -> Iterator[np.ndarray]:
    """Split ``spans`` of the texts in ``data`` wherever the anchor changes, yielding one block at a time."""
    spans = _split_long_segments(
        spans[spans["length"] >= min_bytes], min_bytes, BLOCK_BYTES
    )
    for block in (spans[rows] for rows in chunk_by_size(spans["length"])):
        block_data, offsets = flatten_to_bytes(
            _contents(data, block["text_offset"] + block["start"], block["length"])
        )
        anchors = _compute_anchors(block_data, min_bytes)
        suffix_ends = offsets[1:] - min_bytes + 1
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[offsets[:-1]] = is_boundary[suffix_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        first_boundaries = np.searchsorted(boundaries, offsets[:-1])
        counts = np.searchsorted(boundaries, suffix_ends) - first_boundaries
        boundary_indices = ranges(first_boundaries, counts)
        segments = block.repeat(counts)
        segments["start"] += boundaries[boundary_indices] - offsets[:-1].repeat(counts)
        segments["length"] = (
            boundaries[boundary_indices + 1]
            - boundaries[boundary_indices]
            + min_bytes
            - 1
        )
        segments["anchor"] = splitmix64(anchors[boundaries[boundary_indices]])
        yield _split_long_segments(segments, min_bytes, _MAX_SEGMENT_SUFFIXES)


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the minimum k-gram hash in each window of ``min_bytes`` bytes, where k is about half the window."""
    gram_bytes = 8 * max(min_bytes // 16, 1)
    anchors = np.empty(len(data) - min_bytes + 1, np.uint64)
    for start in range(0, len(anchors), _CACHE_BLOCK_BYTES):
        chunk_hashes = splitmix64(
            sliding_uint64(data[start : start + _CACHE_BLOCK_BYTES + min_bytes - 1])
        )
        hashes = np.zeros(len(chunk_hashes) - gram_bytes + 1, np.uint64)
        for offset in range(0, gram_bytes, 8):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += chunk_hashes[offset : offset + len(hashes)]
        window_size = 1
        while step := min(window_size, min_bytes - gram_bytes + 1 - window_size):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window_size += step
        anchors[start : start + len(hashes)] = hashes
    return anchors


def _split_long_segments(
    segments: np.ndarray, min_bytes: int, max_suffixes: int
) -> np.ndarray:
    """Split ``segments`` into overlapping parts with at most ``max_suffixes`` suffixes of ``min_bytes`` or longer."""
    counts = (segments["length"] - min_bytes) // max_suffixes + 1
    parts = segments.repeat(counts)
    part_offsets = ranges(0, counts) * max_suffixes
    parts["start"] += part_offsets
    parts["length"] = np.minimum(
        parts["length"] - part_offsets, max_suffixes + min_bytes - 1
    )
    return parts


def _contents(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.array(
        [
            data[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.large_binary(),
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    rows, starts, lengths = flatten_spans(spans)
    starts = offsets[rows] + starts
    kept_bytes = remove_byte_ranges(data, offsets, starts, starts + lengths)
    starts, ends = _align_to_char_boundary(data, starts, -1), _align_to_char_boundary(
        data, starts + lengths, 1
    )
    starts = np.maximum(starts, offsets[rows])
    ends = np.minimum(ends, offsets[rows + 1])
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    kept_text = remove_byte_ranges(data, offsets, starts, ends).view(pa.string())
    n_removed = np.bincount(rows, lengths, len(texts)).astype(np.int64)
    field_names = ["n_bytes", "n_removed", "kept_bytes", "kept_text"]
    return pa.StructArray.from_arrays(
        [np.diff(offsets), n_removed, kept_bytes, kept_text], field_names
    )


def _align_to_char_boundary(
    data: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Move ``positions`` in direction ``step`` to a UTF-8 character boundary, skipping up to three continuation bytes."""
    for _ in range(3):
        positions = positions + step * (
            data.take(positions, mode="clip") & 0xC0 == 0x80
        )
    return positions
