"""Vectorized word splitting, word hashing and Rabin-Karp window hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakeintake.llm.arrays import (
    chunk_by_size,
    sliding_uint64,
    flatten_to_bytes,
    splitmix64,
    lengths_to_offsets,
    ranges,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Any large odd number works: it only has to be invertible modulo 2**64.
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_CACHE_BLOCK_BYTES = 128 * 1024


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split non-null ``texts`` into maximal runs of bytes that are not in ``separators``."""
        data, text_offsets = flatten_to_bytes(texts)
        is_word_byte = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        byte_windows = sliding_uint64(self.data)
        hashes = np.empty(len(self.starts), np.uint64)
        for block in chunk_by_size(self.ends - self.starts, _CACHE_BLOCK_BYTES):
            starts = self.starts[block]
            ends = self.ends[block]
            chunk_counts = (ends - starts + 7) // 8
            positions = np.repeat(starts, chunk_counts) + 8 * ranges(0, chunk_counts)
            remaining_bytes = (np.repeat(ends, chunk_counts) - positions).astype(
                np.uint64
            )
            chunks = byte_windows[positions] << (
                64 - 8 * np.minimum(remaining_bytes, 8)
            )
            hashes[block] = np.add.reduceat(
                splitmix64(splitmix64(chunks) + remaining_bytes),
                lengths_to_offsets(chunk_counts)[:-1],
            )
        return hashes


def count_windows(word_counts: np.ndarray, width: int) -> np.ndarray:
    """Return the number of sliding windows of ``width`` words in each text."""
    return np.maximum(word_counts - width + 1, 0)


def compute_rolling_hashes(
    tokens: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = ROLLING_HASH_BASE,
) -> np.ndarray:
    """Return the Rabin-Karp polynomial hash in ``base``, modulo 2**64, of each window of ``tokens``.

    Each hash comes from the difference of two prefix sums, so the cost is independent of window width.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(tokens), factor, np.uint64))

    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * compute_powers(pow(base, -1, 2**64)), out=prefix_sums[1:])
    ends = starts + widths
    return (prefix_sums[ends] - prefix_sums[starts]) * compute_powers(base)[ends - 1]


def hash_shingles(
    words: Words, width: int, whole_if_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles in text order, and each text's offset into them.

    With ``whole_if_short``, a text with at least one but fewer than ``width`` words forms a single shingle.
    """
    counts = count_windows(words.counts, width)
    if whole_if_short:
        counts = np.maximum(counts, words.counts > 0)
    widths = np.repeat(np.minimum(words.counts, width), counts)
    return splitmix64(
        compute_rolling_hashes(
            words.hashes(), ranges(words.offsets[:-1], counts), widths
        )
    ), lengths_to_offsets(counts)


def generate_hash_coefficients(count: int) -> list[tuple[np.uint32, np.uint32]]:
    """Return ``count`` deterministic ``(a, b)`` pairs, with odd ``a``, for hash functions ``a * x + b`` modulo 2**32."""
    coefficients = splitmix64(
        np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(ROLLING_HASH_BASE)
    ).astype(np.uint32)
    return list(zip(coefficients[::2] | 1, coefficients[1::2]))
