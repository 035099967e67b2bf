"""Vectorised byte-level byte-pair encoding (BPE) for batches of short texts.

Texts are pre-tokenised into pieces according to this pattern, and merges are applied within each piece::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, normalizers

from lakeintake.llm.arrays import (
    to_binary_array,
    chunk_by_size,
    flatten_to_bytes,
    lengths_to_offsets,
    ranges,
    runs,
)

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}


class Vocabulary:
    """BPE vocabulary: token bytes by id, ranked merges as (left, right, merged) id rows, and special token ids."""

    def __init__(
        self, tokens: list[bytes], merges: np.ndarray, specials: dict[bytes, int]
    ) -> None:
        self.specials = specials
        self._size = len(tokens)
        self._tokens = pa.array([*tokens, b""], pa.binary())
        self._continues_character = np.array(
            [len(token) > 0 and token[0] & 0xC0 == 0x80 for token in tokens]
        )
        ids = {
            token: token_id for token_id, token in enumerate(tokens) if len(token) == 1
        }
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(merges[:, 0] * len(tokens) + merges[:, 1])
        self._merged = merges[:, 2].copy()
        self._classes = _build_character_classes()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode valid UTF-8 ``texts`` to token ids. Runtime is quadratic in the length of the longest piece."""
        sizes = np.array([len(text) for text in texts], np.int64)
        return [
            ids
            for chunk in chunk_by_size(sizes)
            for ids in self._encode_block(
                texts[chunk], lengths_to_offsets(sizes[chunk])
            )
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ``ids`` to bytes, skipping unknown ids."""
        return flatten_to_bytes(
            self._tokens.take(
                np.where((ids >= 0) & (ids < self._size), ids, self._size)
            )
        )[0].tobytes()

    def continues_character(self, token_id: int) -> bool:
        """Return whether the token starts with a UTF-8 continuation byte."""
        return self._continues_character[token_id]

    def _encode_block(
        self, texts: Sequence[bytes], offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Encode each distinct piece once and reuse its tokens for every occurrence."""
        data = b"".join(texts)
        starts = self._piece_starts(data, offsets)
        pieces = to_binary_array(
            np.frombuffer(data, np.uint8), np.append(starts, len(data))
        ).dictionary_encode()
        tokens, token_offsets = self._merge(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        counts = np.diff(token_offsets)[codes]
        boundaries = lengths_to_offsets(counts)[np.searchsorted(starts, offsets[1:-1])]
        return np.split(tokens[ranges(token_offsets[codes], counts)], boundaries)

    def _piece_starts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return each piece's byte offset in ``data``. A special token is its own piece and ends the preceding text."""
        special_spans = self._special_spans(data, offsets)
        padded = np.frombuffer(data + bytes(2), np.uint8)
        is_boundary = np.zeros(len(padded), bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

        positions = np.flatnonzero(padded[:-2] & 0xC0 != 0x80)
        chars = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        classes = self._classes.take(chars)
        starts_piece = is_boundary[positions]
        # The last whitespace character before a word is its own piece, unless it is a space, which joins the word.
        before_word = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~starts_piece[1:]
        )
        starts_piece[1:] |= (classes[1:] != classes[:-1]) & ~(
            before_word & (chars[:-1] == ord(" "))
        )
        starts_piece[:-1] |= before_word

        is_start = np.zeros(len(padded), bool)
        is_start[positions] = starts_piece
        apostrophes = np.flatnonzero(is_start & (padded == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for i in range(1, len(contraction)):
                matches = matches[
                    (padded[matches + i] == contraction[i]) & ~is_boundary[matches + i]
                ]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        is_start[
            ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_start[:-2])

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if any(special in data for special in self.specials):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            )
            spans = [
                match.span()
                for bounds in zip(offsets, offsets[1:])
                for match in pattern.finditer(data, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for ``pieces``. Each round merges every unfinished piece's best-ranked pair."""
        data, offsets = flatten_to_bytes(pieces)
        # Each token id is stored at the position of its first byte; its remaining positions hold -1.
        tokens = self._byte_ids[data]
        lengths = np.diff(offsets)
        for special, token_id in self.specials.items():
            if (piece_idx := pieces.index(special).as_py()) >= 0:
                (
                    tokens[offsets[piece_idx] : offsets[piece_idx + 1]],
                    lengths[piece_idx],
                ) = (-1, 1)
                tokens[offsets[piece_idx]] = token_id
        active = np.flatnonzero(tokens >= 0)
        ranks = np.full(len(tokens), -1).astype(np.uint32)
        ranks[active[:-1]] = self._ranks(tokens[active[:-1]], tokens[active[1:]])
        while len(active):
            bounds = lengths_to_offsets(lengths)
            active_ranks = ranks[active]
            active_ranks[bounds[1:] - 1] = np.iinfo(np.uint32).max
            min_ranks = np.minimum.reduceat(active_ranks, bounds[:-1])
            can_merge = min_ranks < len(self._merged)
            keep_mask = np.repeat(can_merge, lengths)
            hits = np.flatnonzero(
                (active_ranks == np.repeat(min_ranks, lengths)) & keep_mask
            )
            # Matches overlap within a run of identical tokens, so merge every other one, starting from the left.
            hits = hits[ranges(0, runs(hits - np.arange(len(hits)))[1]) & 1 == 0]
            merged = active[hits]
            tokens[merged], tokens[active[hits + 1]], keep_mask[hits + 1] = (
                self._merged[active_ranks[hits]],
                -1,
                False,
            )
            lengths = (lengths - np.diff(np.searchsorted(hits, bounds)))[can_merge]
            active = active[keep_mask]
            changed = np.searchsorted(active, merged)
            changed = np.concatenate(
                [changed[changed > 0] - 1, changed[changed < len(active) - 1]]
            )
            ranks[active[changed]] = self._ranks(
                tokens[active[changed]], tokens[active[changed + 1]]
            )
        positions = np.flatnonzero(tokens >= 0)
        return tokens[positions].astype(np.int32), np.searchsorted(positions, offsets)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 for pairs with no merge rule."""
        return self._pairs.get_indexer(left * self._size + right).astype(np.uint32)


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a ``tokenizers`` file, rejecting options that would change token ids."""
    spec = json.loads(Path(path).read_text("utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = [
        spec.get("normalizer"),
        not pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space"),
        *[
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ],
        *[
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

    # The format stores printable Latin-1 bytes as is and maps all other bytes to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 0x100)
    )
    ids = model["vocab"]
    specials = {token["content"].encode(): token["id"] for token in added_tokens}
    by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in ids.items()
    }
    by_id |= {token_id: special for special, token_id in specials.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int64
    ).reshape(-1, 3)
    return Vocabulary(
        [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
        merges,
        specials,
    )


def _build_character_classes() -> np.ndarray:
    """Classify code points using the ``tokenizers`` Unicode tables, which differ from Python's for rare letters."""
    characters = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    classes = np.full(0x110000, _OTHER, np.uint8)
    for class_id, pattern in _CLASS_PATTERNS.items():
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for start in range(0, len(characters), 0x10000):
            members = class_filter.normalize_str(characters[start : start + 0x10000])
            classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = class_id
    return classes
