"""Detect benchmark items in documents using a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document containing it.
Items are therefore partitioned by size, in powers of two, and each partition is matched against overlapping
document windows of twice its size. A contained item then makes up over a quarter of some window, and the
probability that the two share none of 64 MinHash values is about 1e-8. Each candidate is verified
by counting the item's shingles in the whole document.

An item shorter than a shingle is treated as a single shingle of its own width, and each such width has its
own partitions. In scripts written without spaces, each character is treated as a word.

The index is shipped to the executors, so the corpus is not shuffled. A benchmark too large for one index is
sharded. The corpus is then scanned once per shard, and only the matches are materialized and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.arrays import (
    distinct,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    chunk_texts,
)
from lakeintake.llm.frames import (
    distilled,
    unique_column_name,
    use_small_batches,
    valid_text,
)
from lakeintake.llm.words import Words, hash_shingles, generate_hash_coefficients
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import with_running_totals
from lakeintake.runtime import materialize

MIN_PARTITION_SIZE = 8
# All non-alphanumeric ASCII characters.
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# No-break space, inverted marks, guillemets, and the general, East Asian and full-width punctuation.
_UNICODE_SEPARATORS = r"[\xA0¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"
_CACHED_BYTES = 512 * 1024
_PREFILTER_SLOTS = 2**20


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least a ``threshold`` fraction of the item's distinct word shingles."""

    shingle_words: int = 5
    threshold: float = 0.75
    n_minima: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.n_minima) < 1:
            raise ValueError(
                "The threshold lies above 0 and up to 1, and all counts are positive"
            )


class BenchmarkIndex:
    """An index of benchmark items, with one ``ItemIndex`` per required shingle width."""

    def __init__(
        self, item_ids: Sequence[int], texts: pa.Array, rule: ContainmentRule
    ) -> None:
        ids = np.array(item_ids, np.int64)
        widths = np.minimum(_tokenize_normalized(texts).counts, rule.shingle_words)
        self._indexes = [
            ItemIndex(
                ids[widths == width],
                texts.filter(widths == width),
                replace(rule, shingle_words=width),
            )
            for width in sorted({*widths.tolist()} - {0} or {rule.shingle_words})
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the ``item_id`` and ``containment`` of the items found in each non-null text."""
        return pa.concat_arrays(
            [
                self._search_block(texts[chunk])
                for chunk in chunk_texts(texts, _CACHED_BYTES)
            ]
        )

    def _search_block(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_normalized(texts)
        rows, item_ids, scores = map(
            np.concatenate, zip(*[index.search(words) for index in self._indexes])
        )
        order = np.argsort(rows)
        matches = pa.StructArray.from_arrays(
            [item_ids[order], scores[order]], ["item_id", "containment"]
        )
        return to_list_array(
            matches, np.searchsorted(rows[order], np.arange(len(texts) + 1))
        )


class ItemIndex:
    """Item shingle sets and MinHash values keyed by hash function and size partition. Items need at least one shingle."""

    def __init__(
        self, item_ids: np.ndarray, texts: pa.Array, rule: ContainmentRule
    ) -> None:
        hashes, offsets = hash_shingles(_tokenize_normalized(texts), rule.shingle_words)
        levels = np.ceil(
            np.log2(np.maximum(np.diff(offsets) / MIN_PARTITION_SIZE, 1))
        ).astype(np.uint64)
        self._rule = rule
        self._item_ids = item_ids
        self._sets = [
            distinct(hashes[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        self._levels = set(levels.tolist())
        self._functions = generate_hash_coefficients(rule.n_minima)
        hashes32 = hashes.astype(np.uint32)
        minhashes = [
            np.minimum.reduceat(hashes32 * factor + addend, offsets[:-1])
            for factor, addend in self._functions
        ]
        keys = np.concatenate(
            [
                _keys(values, hash_index, levels)
                for hash_index, values in enumerate(minhashes)
            ]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = (order % len(texts)).astype(np.int32)
        # Most of a document's MinHash values match no item. This prefilter skips the binary search for them.
        self._screen = np.zeros(_PREFILTER_SLOTS, bool)
        self._screen[np.concatenate(minhashes) % _PREFILTER_SLOTS] = True

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, item id and containment score of every match."""
        hashes, offsets = hash_shingles(words, self._rule.shingle_words)
        rows, items = self._candidates(hashes.astype(np.uint32), offsets)
        doc_shingles = {
            row: np.sort(hashes[offsets[row] : offsets[row + 1]]) for row in set(rows)
        }
        scores = np.array(
            [
                _containment_score(self._sets[item], doc_shingles[row])
                for row, item in zip(rows, items)
            ],
            np.float64,
        )
        is_match = scores >= self._rule.threshold
        return rows[is_match], self._item_ids[items[is_match]], scores[is_match]

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) pairs with a MinHash collision in any window, ordered by text."""
        windows = {
            level: _SlidingWindows(offsets, level) for level in {0, *self._levels}
        }
        keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        step_hashes = hashes[windows[0].shingle_columns(offsets)]
        for hash_index, (factor, addend) in enumerate(self._functions):
            base_minhashes = (step_hashes * factor + addend).min(axis=0)
            for level in self._levels:
                minhashes = windows[level].minima(base_minhashes)
                prefiltered = np.flatnonzero(
                    self._screen.take(minhashes & _PREFILTER_SLOTS - 1)
                )
                keys.append(_keys(minhashes[prefiltered], hash_index, level))
                rows.append(windows[level].rows[prefiltered])
        keys, rows = np.concatenate(keys), np.concatenate(rows)
        starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - starts
        _, hits = np.unique((rows << 32 | starts)[counts > 0], return_index=True)
        rows, starts, counts = (
            column[counts > 0][hits] for column in (rows, starts, counts)
        )
        pairs = distinct(
            rows.repeat(counts) << 32 | self._items[ranges(starts, counts)]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


class _SlidingWindows:
    """Texts split into steps of a partition's size. Each window spans two consecutive steps of the same text."""

    def __init__(self, offsets: np.ndarray, level: int) -> None:
        base_step_counts = -(-np.diff(offsets) // MIN_PARTITION_SIZE)
        step_counts = -(-base_step_counts // 2**level)
        self.rows = lengths_to_segment_ids(step_counts)
        self._numbers = ranges(0, step_counts)
        self._starts = (
            lengths_to_offsets(base_step_counts)[self.rows] + self._numbers * 2**level
        )
        self._following = np.arange(len(self.rows)) + (
            self._numbers < step_counts[self.rows] - 1
        )

    def shingle_columns(self, offsets: np.ndarray) -> np.ndarray:
        """Return one column of shingle positions per level-0 step, padded with the text's last shingle."""
        positions = (
            offsets[self.rows]
            + self._numbers * MIN_PARTITION_SIZE
            + np.arange(MIN_PARTITION_SIZE)[:, None]
        )
        return np.minimum(positions, offsets[self.rows + 1] - 1)

    def minima(self, base_minhashes: np.ndarray) -> np.ndarray:
        """Return the MinHash value of each window, given those of the level-0 steps."""
        step_minhashes = np.minimum.reduceat(base_minhashes, self._starts)
        return np.minimum(step_minhashes, step_minhashes[self._following])


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shard_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Add ``matches`` (each matched ``item_id`` and its ``containment``, sorted by id) and a ``contaminated`` flag.

    Existing columns with these names are replaced. Words are lowercased runs of letters and digits. Each
    index holds at most ``shard_bytes`` of items, plus one item; an item's size covers its text and MinHash signature.

    Item ids are integers. Items with a null id or no words are ignored, and duplicate items are
    reported once. Null or empty documents have no matches. Documents are searched independently,
    so duplicate rows get identical results and empty input gives empty output. Task memory is
    proportional to the longest text.
    """
    use_small_batches(docs.sparkSession)
    typed_items = items.select(
        F.col(item_id_column).cast("long").alias("id"),
        valid_text(item_text_column).alias("text"),
    )
    sharded = distilled(
        docs.sparkSession,
        lambda: _with_shards(typed_items.dropna().distinct(), rule, shard_bytes),
    )
    shards = [
        sharded.where(F.col("shard") == shard)
        for (shard,) in sharded.select("shard").distinct().collect()
    ]
    matches_column = unique_column_name(docs, "matches")
    text = valid_text(text_column)
    if len(shards) > 1:
        join_key = unique_column_name(docs, "digest")
        matches = distilled(
            docs.sparkSession, lambda: _find_matches_by_digest(docs, shards, rule, text)
        ).toDF(join_key, matches_column)
        joined = lookup_join(
            docs.withColumn(join_key, _digest(text)), matches, [join_key], "left"
        ).drop(join_key)
        annotated = joined.withColumn(
            matches_column, F.coalesce(matches_column, F.array())
        )
    else:
        annotated = docs.withColumn(matches_column, _search_shard(sharded, rule, text))
    return annotated.withColumns(
        {
            "matches": F.sort_array(matches_column),
            "contaminated": F.size(matches_column) > 0,
        }
    ).drop(matches_column)


def _with_shards(
    items: DataFrame, rule: ContainmentRule, shard_bytes: int
) -> DataFrame:
    item_bytes = F.octet_length("text") + 4 * rule.n_minima
    hashed = items.withColumn("draw", F.xxhash64("id", "text"))
    with_totals = with_running_totals(
        hashed, [], "draw", F.shiftright("draw", 56), filled=item_bytes
    )
    return with_totals.select(
        "id",
        "text",
        F.floor((F.col("filled") - item_bytes) / shard_bytes).alias("shard"),
    )


def _find_matches_by_digest(
    docs: DataFrame, shards: Sequence[DataFrame], rule: ContainmentRule, text: Column
) -> DataFrame:
    """Return the digest and matches of each text with at least one match, indexing one shard at a time."""

    def find_shard_matches(shard: DataFrame) -> DataFrame:
        matches = docs.select(
            text.alias("text"),
            F.explode(_search_shard(shard, rule, text)).alias("match"),
        )
        return materialize(
            matches.select(_digest(F.col("text")).alias("digest"), "match")
        )

    return (
        reduce(DataFrame.union, map(find_shard_matches, shards))
        .groupBy("digest")
        .agg(F.collect_set("match"))
    )


def _search_shard(shard: DataFrame, rule: ContainmentRule, text: Column) -> Column:
    items = shard.toArrow()
    index = BenchmarkIndex(
        items["id"].to_pylist(), items["text"].combine_chunks(), rule
    )
    return F.arrow_udf(lambda texts: index.search(texts), _MATCHES_SCHEMA)(text)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _tokenize_normalized(texts: pa.Array) -> Words:
    """Tokenize ``texts`` into words, ignoring case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"{_UNICODE_SEPARATORS}|({_UNSPACED_LETTER})", r" \1 "
    )
    return Words.of(normalized, _ASCII_SEPARATORS)


def _keys(
    minhashes: np.ndarray, hash_index: int, level: np.ndarray | int
) -> np.ndarray:
    return splitmix64(minhashes.astype(np.uint64) | (hash_index << 8 | level) << 32)


def _containment_score(item_shingles: np.ndarray, doc_shingles: np.ndarray) -> float:
    return np.count_nonzero(
        doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
        == item_shingles
    ) / len(item_shingles)
