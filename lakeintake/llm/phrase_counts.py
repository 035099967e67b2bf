"""Exact counts of all frequent phrases in a corpus, using one FM-index per shard and one shuffle.

Each shard's index enumerates its phrases as a tree, in which a child extends its parent by one word on
the left or right. Whole subtrees are partitioned by the hash of their root, so only roots store a full
phrase and every other node stores one word. Each bucket aggregates the trees of all shards level by level,
pruning the subtrees of infrequent phrases.

The subtree of a heavy hitter would skew its bucket. Such phrases are *split*: their children become
roots and are distributed across all buckets. Heavy hitters are found by sampling, which does not affect the counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.arrays import (
    to_binary_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_texts,
)
from lakeintake.llm.fm_index import SEPARATOR_ID, BidirectionalIndex
from lakeintake.llm.frames import (
    distilled,
    ensure_deterministic_order,
    use_small_batches,
    valid_text,
)
from lakeintake.llm.packets import (
    PACKET_SCHEMA,
    bucket_count,
    group_by_bucket,
    hash_partition,
    unpack,
    unpack_contents,
)
from lakeintake.llm.words import ROLLING_HASH_BASE, Words

UNKNOWN_LANGUAGE = "und"
# Segment delimiters end both a segment and a word; word delimiters end only a word.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
SHARD_BYTES = 4 * 1024 * 1024
# Maximum number of heavy hitter hashes sent to the tasks (32 MB).
MAX_SPLIT_PHRASES = 2**22

# A phrase is split if it occurs about once per this many bytes of a bucket, where it would fill a few percent of it.
_BYTES_PER_SPLIT_OCCURRENCE = 200
_SAMPLED_OCCURRENCES = 32
_MAX_SAMPLE_BYTES = 2**31
_TREE_PACKET_KIND = "trees"
_NODE_DTYPE = np.dtype(
    [
        ("count", "u4"),
        ("n_children", "u4"),
        ("n_bytes", "u4"),
        ("n_words", "u1"),
        ("is_root", "?"),
    ]
)

# One level of a tree: its nodes, their labels, and the hashes of their roots.
_TreeLevel = tuple[np.ndarray, pa.Array, np.ndarray]


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    text_column: str = "text",
    language_column: str = "lang",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for the phrases that occur at least ``min_count`` times in a language.

    Texts are ASCII-lowercased and split into segments at punctuation and line breaks. A phrase is up
    to ``max_words`` consecutive words of a segment; overlapping occurrences all count. The empty
    phrase holds the language's total word count.

    A null text is treated as empty and a null language as ``und``. Duplicate rows all count, other columns are
    ignored, and empty input produces empty output. A task indexes ``shard_bytes`` at a time, or one text if longer.
    """
    if min_count < 1 or not 1 <= max_words <= 255:
        raise ValueError("A phrase occurs at least once and has 1 to 255 words")
    spark = docs.sparkSession
    use_small_batches(spark)
    # Hex-encode the language so that any value can prefix a phrase as a single word.
    language = F.hex(
        F.coalesce(F.col(language_column).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(language.alias("lang"), valid_text(text_column).alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n_buckets = bucket_count(spark, n_bytes, shard_bytes)
    heavy_hitters = _find_heavy_hitters(texts, n_bytes, max_words, shard_bytes)

    def aggregate_counts() -> DataFrame:
        to_packets = partial(
            _partition_trees, max_words, shard_bytes, heavy_hitters, n_buckets
        )
        tree_packets = ensure_deterministic_order(texts, "text", "lang").mapInArrow(
            to_packets, PACKET_SCHEMA
        )
        buckets = group_by_bucket(tree_packets, n_buckets, _TREE_PACKET_KIND)
        counts = buckets.applyInArrow(
            lambda packets: _aggregate_trees(min_count, packets),
            "grown binary, count long",
        )
        return counts.selectExpr(
            "split(string(grown), ' ') AS grown", "count"
        ).selectExpr(
            "string(unhex(grown[0])) AS lang",
            """concat(reverse(filter(grown, (word, place) -> place % 2 = 1)),
                      filter(grown, (word, place) -> place % 2 = 0 AND place > 0)) AS words""",
            "count",
        )

    return distilled(spark, aggregate_counts)


def _find_heavy_hitters(
    texts: DataFrame, n_bytes: int, max_words: int, shard_bytes: int
) -> np.ndarray:
    """Return the sorted hashes of the phrases that are frequent enough in a sample to be split."""
    target_fraction = _SAMPLED_OCCURRENCES * _BYTES_PER_SPLIT_OCCURRENCE / shard_bytes
    sample = texts.sample(
        min(target_fraction, _MAX_SAMPLE_BYTES / max(n_bytes, 1), 1.0), seed=0
    )
    shard_counts = sample.mapInArrow(
        partial(_hash_phrases, max_words - 1, shard_bytes), "hash long, count long"
    )
    frequent = (
        shard_counts.groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= _SAMPLED_OCCURRENCES)
    )
    heavy_hitters = frequent.orderBy(F.desc("count")).limit(MAX_SPLIT_PHRASES)
    return np.sort(heavy_hitters.toArrow()["hash"].to_numpy().view(np.uint64))


def _hash_phrases(
    max_words: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches, shard_bytes):
        for nodes, _, hashes in _levels(shard, max_words, None):
            yield pa.record_batch(
                {
                    "hash": hashes.view(np.int64),
                    "count": nodes["count"].astype(np.int64),
                }
            )


def _partition_trees(
    max_words: int,
    shard_bytes: int,
    split: np.ndarray,
    n_buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches, shard_bytes):
        nodes, labels, root_hashes = zip(*_levels(shard, max_words, split))
        yield hash_partition(
            _TREE_PACKET_KIND,
            np.concatenate(nodes),
            np.concatenate(root_hashes),
            n_buckets,
            pa.concat_arrays(labels),
        )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_texts(batch["text"], shard_bytes)
    )


def _levels(
    shard: pa.RecordBatch, max_words: int, split: np.ndarray | None
) -> Iterator[_TreeLevel]:
    for language in shard["lang"].unique():
        texts = shard["text"].filter(pc.equal(shard["lang"], language))
        yield from _build_phrase_tree(
            language.as_py().encode(), texts, max_words, split
        )


def _build_phrase_tree(
    language: bytes, texts: pa.Array, max_words: int, split: np.ndarray | None
) -> Iterator[_TreeLevel]:
    """Yield each level of one language's phrase tree, splitting at the hashes in ``split``, or at every phrase if None.

    A root's label is the language followed by its words in extension order. Other labels are a single word.
    """
    vocabulary, word_ids = _encode_words(texts)
    word_hashes = Words.of(vocabulary, b"").hashes()
    labels = pa.array([language])
    root_hashes = splitmix64(np.array([zlib.crc32(language) + 1]))
    is_split = np.ones(1, bool)
    nodes = _build_nodes(np.count_nonzero(word_ids), labels, 0, is_split)
    for n_words, phrases in enumerate(
        BidirectionalIndex(word_ids, max_words).all_phrases(), start=1
    ):
        parents = phrases.parents
        words = phrases.words - 1
        is_root = is_split[phrases.parents]
        nodes["n_children"] = np.bincount(parents[~is_root], minlength=len(nodes))
        yield nodes, labels, root_hashes
        labels = _prepend_parent_prefixes(
            labels, parents, is_root, vocabulary.take(words)
        )
        root_hashes = root_hashes[parents]
        is_split = is_root.copy()
        root_hashes[is_root] = splitmix64(
            root_hashes[is_root] * np.uint64(ROLLING_HASH_BASE)
            + word_hashes[words[is_root]]
        )
        if split is not None:
            is_split[is_root] = split.searchsorted(
                root_hashes[is_root], "right"
            ) > split.searchsorted(root_hashes[is_root])
        nodes = _build_nodes(phrases.counts, labels, n_words, is_root)
    yield nodes, labels, root_hashes


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary of ``texts``, and the texts as 1-based word ids with a separator before each segment."""
    words = Words.of(pc.ascii_lower(texts), SEGMENT_DELIMITERS + WORD_DELIMITERS)
    word_bytes = np.frombuffer(
        words.data.tobytes().translate(None, SEGMENT_DELIMITERS + WORD_DELIMITERS),
        np.uint8,
    )
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(words.ends - words.starts)
    ).dictionary_encode()
    segment_ends = np.flatnonzero(
        np.isin(np.arange(256), list(SEGMENT_DELIMITERS))[words.data]
    )
    is_segment_start = np.zeros(len(encoded) + 1, bool)
    is_segment_start[words.offsets] = is_segment_start[
        words.starts.searchsorted(segment_ends)
    ] = True
    return encoded.dictionary, np.insert(
        encoded.indices.to_numpy() + 1, np.flatnonzero(is_segment_start), SEPARATOR_ID
    )


def _build_nodes(
    counts: np.ndarray | int, labels: pa.Array, n_words: int, is_root: np.ndarray
) -> np.ndarray:
    nodes = np.zeros(len(labels), _NODE_DTYPE)
    nodes["count"], nodes["n_bytes"] = counts, pc.binary_length(labels)
    nodes["n_words"], nodes["is_root"] = n_words, is_root
    return nodes


def _prepend_parent_prefixes(
    parent_prefixes: pa.Array,
    parents: np.ndarray,
    has_prefix: np.ndarray,
    labels: pa.Array,
) -> pa.Array:
    """Prepend the parent's prefix to each label where ``has_prefix`` is true."""
    prefixes = parent_prefixes.take(pa.array(parents, mask=~has_prefix))
    return pc.binary_join_element_wise(prefixes, labels, b" ", null_handling="skip")


def _aggregate_trees(min_count: int, packets: pa.Table) -> pa.Table:
    """Count one bucket's frequent phrases. Nodes must arrive level by level, with children in parent order."""
    nodes = unpack(packets, _NODE_DTYPE)
    labels = to_binary_array(
        np.frombuffer(unpack_contents(packets), np.uint8),
        lengths_to_offsets(nodes["n_bytes"]),
    )
    is_root = nodes["is_root"]
    lengths = nodes["n_words"]
    parents = np.zeros(len(nodes), np.int64)
    parents[~is_root] = lengths_to_segment_ids(nodes["n_children"])
    phrase_ids = np.zeros(len(nodes), np.int32)
    is_frequent = np.zeros(len(nodes), bool)
    phrases, results = labels[:0], []
    for n_words in range(int(lengths.max()) + 1):
        level = np.flatnonzero(lengths == n_words)
        level = level[is_root[level] | is_frequent[parents[level]]]
        encoded = _prepend_parent_prefixes(
            phrases, phrase_ids[parents[level]], ~is_root[level], labels.take(level)
        ).dictionary_encode()
        phrases, phrase_ids[level] = encoded.dictionary, encoded.indices
        counts = np.zeros(len(phrases), np.int64)
        np.add.at(counts, phrase_ids[level], nodes["count"][level].astype(np.int64))
        is_frequent[level] = counts[phrase_ids[level]] >= min_count
        results.append(
            pa.table({"grown": phrases, "count": counts}).filter(counts >= min_count)
        )
    return pa.concat_tables(results)
