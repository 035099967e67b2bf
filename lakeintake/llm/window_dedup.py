"""Passage deduplication using Rabin-Karp hashes of sliding word windows.

Windows are shuffled by hash, and all but the first occurrence are marked as duplicates. Each task
first deduplicates within its own block of texts and emits one record per distinct window, so even a
passage that makes up a third of the corpus reaches its bucket only once per block. For a large corpus,
intermediate relay stages deduplicate again, reducing this to once per relay.

Windows are compared by one 64-bit hash and partitioned by another. A window can therefore collide only with
the roughly one million others in its bucket: a probability of about 1 in 10**13, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.arrays import (
    splitmix64,
    lengths_to_segment_ids,
    ranges,
    runs,
    chunk_texts,
    remove_byte_ranges,
)
from lakeintake.llm.frames import distilled
from lakeintake.llm.packets import (
    PACKET_SCHEMA,
    Combiner,
    RelayBatch,
    bucket_count,
    hash_partition,
    reduce_buckets,
    unpack,
)
from lakeintake.llm.spans import (
    SPAN_DTYPE,
    Corpus,
    flatten_spans,
    merge_spans,
    partition_spans,
    build_spans,
)
from lakeintake.llm.words import Words, compute_rolling_hashes, count_windows

TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024
_BUCKET_HASH_BASE = 0xD1B54A32D192ED03
_WINDOW_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("hash", "u8")])


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Earlier means in a document with a
    smaller id, or at a smaller offset in the same document. Matches are computed on the original input.

    Returns every row with ``n_words``, ``n_removed``, ``kept_text`` (original whitespace preserved) and
    ``removed_spans`` (maximal spans, as zero-based word offsets). Existing columns with these names are replaced.

    Null text is treated as empty. Rows with a null id are excluded from matching. Duplicate rows count
    as one document and get the same result; different texts with the same id are ordered by hash.
    Task memory is proportional to the longest text. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    corpus = Corpus(docs, id_column, text_column)
    n_buckets = bucket_count(docs.sparkSession, corpus.n_bytes, TEXT_BYTES_PER_BUCKET)

    def find_duplicate_spans() -> DataFrame:
        windows = corpus.texts.mapInArrow(
            partial(_hash_windows, window, n_buckets), PACKET_SCHEMA
        )
        reducer = partial(_find_bucket_duplicates, n_buckets)
        combiner = Combiner(_WINDOW_DTYPE, partial(_combine_windows, n_buckets))
        return merge_spans(
            reduce_buckets(windows, n_buckets, "windows", reducer, combiner), n_buckets
        )

    remove_spans_udf = F.arrow_udf(
        _remove_word_spans, "n_words long, n_removed long, kept_text string"
    )
    return corpus.edited(
        distilled(docs.sparkSession, find_duplicate_spans), remove_spans_udf
    )


def _hash_windows(
    width: int, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows] for batch in batches for rows in chunk_texts(batch["text"])
    ):
        words = Words.of(block["text"])
        counts = count_windows(words.counts, width)
        word_hashes = words.hashes()
        starts = ranges(words.offsets[:-1], counts)
        windows = build_spans(
            block,
            lengths_to_segment_ids(counts),
            ranges(0, counts),
            width,
            _WINDOW_DTYPE,
        )
        windows["hash"] = compute_rolling_hashes(word_hashes, starts, width)
        is_duplicate = _is_duplicate_window(windows)
        partition_keys = splitmix64(
            compute_rolling_hashes(
                word_hashes, starts[~is_duplicate], width, _BUCKET_HASH_BASE
            )
        )
        yield hash_partition(
            "windows", windows.compress(~is_duplicate), partition_keys, n_buckets
        )
        yield partition_spans(windows.compress(is_duplicate), n_buckets)


def _combine_windows(
    n_buckets: int, windows: RelayBatch
) -> tuple[RelayBatch, pa.RecordBatch]:
    is_duplicate = _is_duplicate_window(windows.records)
    return windows.where(~is_duplicate), partition_spans(
        windows.records.compress(is_duplicate), n_buckets
    )


def _find_bucket_duplicates(
    n_buckets: int, packets: pa.Table
) -> Iterator[pa.RecordBatch]:
    windows = unpack(packets, _WINDOW_DTYPE)
    yield partition_spans(windows.compress(_is_duplicate_window(windows)), n_buckets)


def _is_duplicate_window(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows that have the same hash as an earlier window."""
    hash_order = np.argsort(windows["hash"])
    _, counts = runs(windows["hash"][hash_order])
    candidate_indices = hash_order[np.repeat(counts > 1, counts)]
    candidate_indices = candidate_indices[
        np.lexsort(
            [
                windows[field][candidate_indices]
                for field in ("start", "variant", "doc", "hash")
            ]
        )
    ]
    first_indices = candidate_indices[
        np.repeat(*runs(windows["hash"][candidate_indices]))
    ]
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[candidate_indices] = windows.take(candidate_indices) != windows.take(
        first_indices
    )
    return is_duplicate


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    rows, starts, lengths = flatten_spans(spans)
    first_words = words.offsets[rows] + starts
    next_starts = np.append(words.starts, len(words.data))[first_words + lengths]
    ends = np.minimum(next_starts, words.text_offsets[rows + 1])
    kept_text = remove_byte_ranges(
        words.data, words.text_offsets, words.starts[first_words], ends
    ).view(pa.string())
    n_removed = np.bincount(rows, lengths, len(texts)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [words.counts, n_removed, kept_text], ["n_words", "n_removed", "kept_text"]
    )
