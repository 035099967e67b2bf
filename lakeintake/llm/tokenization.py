"""Byte-pair encoding (BPE) and decoding for texts of any length, using a tree merge to encode.

A long text is bisected recursively, ignoring word boundaries, and the leaves are encoded independently:
in one batch, or in separate tasks if the text is very long. Adjacent encodings are then merged
bottom-up. Only tokens near a split can be wrong, so a window around the boundary is re-encoded
and doubled in size until its outer tokens match both sides.

The result is exact. A token sequence is the encoding of its text if every adjacent token pair is the
encoding of its own text, and every pair here comes from one of three correct encodings (left, window or
right). Pre-tokenization needs only a few characters of context, which the matching tokens cover.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.arrays import to_list_array, lengths_to_offsets
from lakeintake.llm.byte_pairs import Vocabulary
from lakeintake.llm.frames import (
    left_join_as_struct,
    unique_column_name,
    text_bytes,
    use_small_batches,
    valid_text,
    expand_struct,
)

# Enough tokens to cover four characters of any byte length, the most context that pre-tokenization uses.
MIN_MATCHING_TOKENS = 16


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    leaf_bytes: int = 4096,
    task_bytes: int = 64 * 1024,
    and_decode: bool = False,
) -> DataFrame:
    """Add or replace a ``token_ids`` column with the same ids that the ``tokenizers`` library produces.

    No tokens are added, truncated or padded; special tokens in the text map to their ids. Only texts larger
    than ``task_bytes`` are shuffled. Neither ``task_bytes`` nor ``leaf_bytes`` affects the result.
    ``and_decode`` also adds the output of ``decode``, avoiding a second Python worker per task.

    Null or empty text produces no tokens, and invalid UTF-8 is read as U+FFFD. Duplicate rows
    get identical results, and empty input produces empty output.
    """
    if min(leaf_bytes, task_bytes) < 8:
        raise ValueError("A part of a text has room for at least 8 bytes")
    use_small_batches(docs.sparkSession)
    schema = "token_ids array<int>" + (", decoded_text string" if and_decode else "")

    def build_result_struct(encodings: list[np.ndarray]) -> pa.Array:
        fields = {"token_ids": _to_token_id_array(encodings)}
        if and_decode:
            fields["decoded_text"] = _decode_texts(vocabulary, encodings)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @F.arrow_udf("array<binary>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array([bisect_text(text, task_bytes) for text in texts.to_pylist()])

    @F.arrow_udf("array<int>")
    def encode_parts(parts: pa.Array) -> pa.Array:
        return _to_token_id_array(
            encode_texts(vocabulary, parts.to_pylist(), leaf_bytes)
        )

    @F.arrow_udf(schema)
    def encode_short_texts(texts: pa.Array) -> pa.Array:
        return build_result_struct(
            encode_texts(vocabulary, texts.to_pylist(), leaf_bytes)
        )

    @F.arrow_udf(schema)
    def merge_parts(part_encodings: pa.Array) -> pa.Array:
        return build_result_struct(
            merge_encodings(
                vocabulary,
                [
                    [part.values.to_numpy() for part in parts]
                    for parts in part_encodings
                ],
            )
        )

    text = valid_text(text_column).cast("binary")
    is_long = F.length(text_bytes(text_column)) > task_bytes
    digest = F.unhex(F.sha2(text, 256))
    encoding_column = unique_column_name(docs, "encoding")
    parts = docs.where(is_long).select(
        digest.alias("digest"), F.posexplode(split_texts(text)).alias("place", "part")
    )
    parts = parts.dropDuplicates(["digest", "place"]).withColumn(
        "ids", encode_parts("part")
    )
    long_encodings = parts.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("parts")
    )
    # A separate join key forces a separate shuffle, which Spark can split when a heavily duplicated text causes skew.
    long_encodings = long_encodings.select(
        F.hex("digest").alias("key"), merge_parts("parts.ids").alias("result")
    )
    long_docs = expand_struct(
        left_join_as_struct(
            docs.where(is_long), long_encodings, encoding_column, key=F.hex(digest)
        ),
        F.col(encoding_column)["result"],
    )
    return expand_struct(docs.where(~is_long), encode_short_texts(text)).union(
        long_docs.drop(encoding_column)
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace a ``decoded_text`` column, keeping special tokens in the text.

    Null and unknown ids are skipped, so a null list decodes to an empty string. Invalid UTF-8
    becomes U+FFFD. Rows are decoded independently, without a shuffle.
    """
    use_small_batches(docs.sparkSession)

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        return _decode_texts(vocabulary, np.split(ids, offsets[1:-1]))

    return docs.withColumn(
        "decoded_text", F.arrow_udf(decode_lists, "string")(ids_column)
    )


def encode_texts(
    vocabulary: Vocabulary, texts: Sequence[bytes], leaf_bytes: int
) -> list[np.ndarray]:
    """Return the token ids of valid UTF-8 ``texts``, encoding leaves of at most ``leaf_bytes`` in one batch."""
    leaves = [bisect_text(text, leaf_bytes) for text in texts]
    leaf_encodings = iter(
        vocabulary.encode([leaf for text_leaves in leaves for leaf in text_leaves])
    )
    return merge_encodings(
        vocabulary,
        [list(islice(leaf_encodings, len(text_leaves))) for text_leaves in leaves],
    )


def bisect_text(text: bytes, max_bytes: int) -> list[bytes]:
    """Recursively bisect ``text`` at character boundaries until no part exceeds ``max_bytes``."""
    if len(text) <= max_bytes:
        return [text]
    middle = len(text) // 2
    while text[middle] & 0xC0 == 0x80:
        middle -= 1
    return bisect_text(text[:middle], max_bytes) + bisect_text(text[middle:], max_bytes)


def merge_encodings(
    vocabulary: Vocabulary, part_encodings: list[list[np.ndarray]]
) -> list[np.ndarray]:
    """Merge each text's part encodings into one encoding, batching all merges at the same tree level."""
    while pairs := [
        pair for parts in part_encodings for pair in zip(parts[::2], parts[1::2])
    ]:
        merged = iter(_merge_encoding_pairs(vocabulary, pairs))
        part_encodings = [
            [*islice(merged, len(parts) // 2), *parts[len(parts) // 2 * 2 :]]
            for parts in part_encodings
        ]
    return [encoding for (encoding,) in part_encodings]


def _merge_encoding_pairs(
    vocabulary: Vocabulary, pairs: list[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    margin = MIN_MATCHING_TOKENS + max(map(len, vocabulary.specials), default=0)
    merged: dict[int, np.ndarray] = {}
    radius = 2 * margin
    while pending := [index for index in range(len(pairs)) if index not in merged]:
        windows = [
            _split_boundary_window(vocabulary, *pairs[index], radius)
            for index in pending
        ]
        encodings = vocabulary.encode(
            [vocabulary.decode(window) for _, window, _ in windows]
        )
        for index, (before, window, after), reencoded in zip(
            pending, windows, encodings
        ):
            left_matches = not len(before) or np.array_equal(
                reencoded[:margin], window[:margin]
            )
            right_matches = not len(after) or np.array_equal(
                reencoded[-margin:], window[-margin:]
            )
            if left_matches and right_matches:
                merged[index] = np.concatenate([before, reencoded, after])
        radius *= 2
    return [merged[index] for index in range(len(pairs))]


def _split_boundary_window(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokens before, in and after a window of ``radius`` tokens per side, extended to character boundaries."""
    start, end = max(len(left) - radius, 0), radius
    while start and vocabulary.continues_character(left[start]):
        start -= 1
    while end < len(right) and vocabulary.continues_character(right[end]):
        end += 1
    return left[:start], np.concatenate([left[start:], right[:end]]), right[end:]


def _to_token_id_array(encodings: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(encodings), lengths_to_offsets([len(ids) for ids in encodings])
    )


def _decode_texts(vocabulary: Vocabulary, encodings: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [vocabulary.decode(ids).decode(errors="replace") for ids in encodings],
        pa.string(),
    )
