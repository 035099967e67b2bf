"""Document-level text quality features that need no language-specific word lists."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakeintake.llm.arrays import distinct, runs, chunk_texts
from lakeintake.llm.words import ROLLING_HASH_BASE, WHITE_SPACE, Words

_PUNCTUATION = b".,;:?!'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": _PUNCTUATION,
    "full_stops": b".",
    "commas": b",",
    "symbols": string.punctuation.encode().translate(None, _PUNCTUATION),
    "white_space": WHITE_SPACE,
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.float64,
)


class TextFeatures(NamedTuple):
    """Size statistics and ratios over a text's bytes, words or non-blank lines. All zero for a text with no words."""

    log_words: float = 0
    mean_word_bytes: float = 0
    short_words: float = 0
    distinct_words: float = 0
    commonest_word: float = 0
    distinct_trigrams: float = 0
    words_per_line: float = 0
    distinct_lines: float = 0
    finished_lines: float = 0
    byte_entropy: float = 0
    upper_case: float = 0
    digits: float = 0
    punctuation: float = 0
    full_stops: float = 0
    commas: float = 0
    symbols: float = 0
    white_space: float = 0
    non_ascii: float = 0


def compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``TextFeatures`` per text. ``texts`` must be binary and non-null."""
    rows = [
        features
        for block in chunk_texts(texts)
        for features in _compute_block_features(texts[block])
    ]
    return np.array(rows, np.float64).reshape(len(texts), len(TextFeatures._fields))


def _compute_block_features(texts: pa.Array) -> Iterator[TextFeatures]:
    words = Words.of(texts)
    word_hashes = words.hashes()
    word_lengths = words.ends - words.starts
    for text, start, end in zip(texts.to_pylist(), words.offsets, words.offsets[1:]):
        yield (
            _compute_text_features(
                text, word_hashes[start:end], word_lengths[start:end]
            )
            if end > start
            else TextFeatures()
        )


def _compute_text_features(
    text: bytes, word_hashes: np.ndarray, word_lengths: np.ndarray
) -> TextFeatures:
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    _, word_counts = runs(np.sort(word_hashes))
    trigrams = (
        word_hashes[:-2] * ROLLING_HASH_BASE + word_hashes[1:-1]
    ) * ROLLING_HASH_BASE + word_hashes[2:]
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    return TextFeatures(
        log_words=math.log1p(len(word_hashes)),
        mean_word_bytes=word_lengths.sum() / len(word_hashes),
        short_words=np.count_nonzero(word_lengths <= 3) / len(word_hashes),
        distinct_words=len(word_counts) / len(word_hashes),
        commonest_word=word_counts.max() / len(word_hashes),
        distinct_trigrams=(len(distinct(trigrams)) + 1) / (len(trigrams) + 1),
        words_per_line=len(word_hashes) / len(lines),
        distinct_lines=len(set(lines)) / len(lines),
        finished_lines=sum(line[-1] in b'.?!"' for line in lines) / len(lines),
        byte_entropy=-nonzero_freqs @ np.log2(nonzero_freqs),
        **dict(zip(_BYTE_CLASSES, _BYTE_CLASS_MATRIX @ byte_freqs)),
    )
