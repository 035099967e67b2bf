"""A bidirectional FM-index over the word ids of one corpus shard.

The rotations of the text that start with a phrase form an interval in sorted order, whose size is the
phrase's count. The same holds for the reversed text and the reversed phrase. The Burrows-Wheeler
transform (BWT) of either text splits its interval by the adjacent word on one side, and the sizes of the
subintervals also split the other interval. Phrases can therefore be extended in both directions in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lakeintake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
)

# Sentinel id that precedes each text segment. Phrases never span it.
SEPARATOR_ID = 0
LEFT, RIGHT = 0, 1
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class PhraseIntervals:
    """Distinct phrases of equal length, each extending its entry in ``parents`` by its entry in ``words``.

    Their intervals have sizes ``counts`` and start at ``starts[LEFT]`` and ``starts[RIGHT]``.
    """

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]


class BidirectionalIndex:
    """An index for phrases of up to ``max_words`` words. ``word_ids`` must start with ``SEPARATOR_ID``."""

    def __init__(self, word_ids: np.ndarray, max_words: int) -> None:
        self._max_words = max_words
        self._first_column = np.sort(word_ids)
        self._last_to_first = [
            _last_to_first(_burrows_wheeler_transform(ids, max_words - 1))
            for ids in (word_ids, word_ids[::-1])
        ]

    def empty_phrase(self) -> PhraseIntervals:
        """Return the empty phrase, whose interval covers every rotation."""
        zero = np.zeros(1, np.int64)
        return PhraseIntervals(zero, zero, zero + len(self._first_column), (zero, zero))

    def extend(self, phrases: PhraseIntervals, side: int) -> PhraseIntervals:
        """Return all one-word extensions of ``phrases`` on ``side``, ordered by parent."""
        rows = self._last_to_first[side][ranges(phrases.starts[side], phrases.counts)]
        sorted_keys = np.sort(lengths_to_segment_ids(phrases.counts) << 32 | rows)
        parents = sorted_keys >> 32
        rows = sorted_keys & _LOW_32_BITS_MASK
        words = self._first_column[rows]
        run_starts, counts = runs(parents, words)
        is_word = words[run_starts] != SEPARATOR_ID
        run_starts = run_starts[is_word]
        counts = counts[is_word]
        parents = parents[run_starts]
        # On the opposite side, an extension's interval follows those of its siblings with smaller word ids.
        opposite_starts = (
            phrases.starts[1 - side] - lengths_to_offsets(phrases.counts)[:-1]
        )[parents] + run_starts
        starts = (
            (rows[run_starts], opposite_starts)
            if side == LEFT
            else (opposite_starts, rows[run_starts])
        )
        return PhraseIntervals(parents, words[run_starts], counts, starts)

    def all_phrases(self) -> Iterator[PhraseIntervals]:
        """Yield phrases of 1, 2, ... words, alternating sides: the second word on the right, the third on the left."""
        phrases = self.empty_phrase()
        for length in range(self._max_words):
            phrases = self.extend(phrases, RIGHT if length % 2 else LEFT)
            yield phrases


def _burrows_wheeler_transform(word_ids: np.ndarray, depth: int) -> np.ndarray:
    """Return the word preceding each rotation. Sorts on only ``depth`` words, as longer phrases are never extended."""
    order = np.arange(len(word_ids))
    for offset in reversed(range(depth)):
        order = order[_stable_argsort(np.roll(word_ids, -offset)[order])]
    return word_ids[order - 1]


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Compute the LF mapping: for each row, the count of smaller words in ``bwt`` plus the rank of its own word."""
    lf_mapping = np.empty(len(bwt), np.uint32)
    lf_mapping[_stable_argsort(bwt)] = np.arange(len(bwt))
    return lf_mapping


def _stable_argsort(word_ids: np.ndarray) -> np.ndarray:
    return (
        np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
        & _LOW_32_BITS_MASK
    )
