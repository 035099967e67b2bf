"""Near-duplicate document detection with MinHash LSH.

1. Compute each document's signature: the minima of many universal hash functions over its word shingles.
   Documents with identical shingle sets are reduced to one representative for the remaining steps.
2. Documents that match on an entire signature band share a bucket. Within a bucket, documents with
   sufficiently similar signatures are linked into *candidate groups*.
3. Within each candidate group, links are verified against the full shingle sets. Each set is therefore
   shuffled once, regardless of how many bands and candidate pairs its document appears in.

A large cluster of texts that are similar but mostly not near duplicates, such as templated pages, skips
pairwise block comparison. It becomes a single candidate group, which an exact prefix filter then splits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.arrays import (
    to_binary_array,
    chunk_by_size,
    distinct,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
)
from lakeintake.llm.components import connected_components, with_components
from lakeintake.llm.frames import (
    distilled,
    disable_broadcast,
    bloom_prefilter,
    unique_column_name,
    text_bytes,
    use_small_batches,
)
from lakeintake.llm.group_links import find_spanning_links
from lakeintake.llm.prefix_filter import find_candidate_groups
from lakeintake.llm.words import Words, hash_shingles, generate_hash_coefficients
from lakeintake.operators.joins import lookup_join
from lakeintake.runtime import materialize

_SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>, sketch binary"
# Pairs are still verified if their signature agreement is this many standard deviations below that expected at the threshold.
_MAX_STD_DEVIATIONS = 5
_SHINGLES_PER_DOCUMENT = 512
_CACHED_SHINGLES = 64 * 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is 3 in a million for pairs exactly at the threshold,
    and 5 in a billion at a similarity of 0.8. A task compares about ``block_size`` documents at a
    time, fewer if they are long.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    rows_per_band: int = 5
    block_size: int = 2048

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band, self.block_size)
            < 1
        ):
            raise ValueError(
                "The threshold lies above 0 and up to 1, and all counts are positive"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a ratio of integers."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.of(
            pc.ascii_lower(texts.cast(pa.large_binary()).view(pa.large_string()))
        )
        hashes, offsets = hash_shingles(words, self.shingle_words, whole_if_short=True)
        return [distinct(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle set size and digest, one bucket per band, and a sketch of one byte per min-hash."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        coefficients = generate_hash_coefficients(self.bands * self.rows_per_band)
        min_hashes = np.zeros((len(coefficients), len(shingle_sets)), np.uint32)
        nonempty_rows = np.flatnonzero(sizes)
        for rows in (
            nonempty_rows[chunk]
            for chunk in chunk_by_size(sizes[nonempty_rows], _CACHED_SHINGLES)
        ):
            keys, starts = (
                np.concatenate([shingle_sets[row] for row in rows]).astype(np.uint32),
                lengths_to_offsets(sizes[rows])[:-1],
            )
            min_hashes[:, rows] = [
                np.minimum.reduceat(keys * factor + addend, starts)
                for factor, addend in coefficients
            ]
        buckets = splitmix64(np.arange(self.bands)[:, None] + 1)
        for band_rows in min_hashes.reshape(
            self.rows_per_band, self.bands, len(shingle_sets)
        ):
            buckets = splitmix64(buckets + band_rows)
        row_offsets = np.arange(len(shingle_sets) + 1)
        fields = {
            "n_shingles": sizes,
            "digest": pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            "buckets": to_list_array(
                buckets.T.ravel().view(np.int64), row_offsets * self.bands
            ),
            "sketch": to_binary_array(
                splitmix64(min_hashes.T.ravel()).astype(np.uint8),
                row_offsets * len(coefficients),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def pack_sets(self, texts: pa.Array) -> pa.Array:
        """Serialize each text's shingle set to bytes."""
        return pa.array(
            [shingles.tobytes() for shingles in self.shingle_sets(texts)], pa.binary()
        )

    def compare_sketches(
        self, payloads: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks whether sketches share enough min-hashes to be near-duplicate candidates."""
        sketches = np.frombuffer(b"".join(payloads), np.uint8).reshape(
            len(payloads), -1
        )
        expected_matches = sketches.shape[1] * self.threshold
        min_matches = expected_matches - _MAX_STD_DEVIATIONS * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda row, candidates: (sketches[candidates] == sketches[row]).sum(
                axis=1, dtype=np.int32
            )
            >= min_matches
        )

    def compare_sets(
        self, payloads: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that checks serialized sets against the Jaccard threshold, using integer arithmetic."""
        sizes = np.array([len(payload) // 8 for payload in payloads])
        offsets = lengths_to_offsets(sizes)
        encoded = pa.array(
            np.frombuffer(b"".join(payloads), np.uint64)
        ).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy().astype(np.intp)
        threshold = self.exact_threshold

        def are_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            in_row = np.zeros(len(encoded.dictionary), bool)
            in_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            starts = offsets[candidates[0] : -1]
            overlap = np.add.reduceat(
                in_row[shingle_ids[starts[0] :]], starts - starts[0], dtype=np.int64
            )[candidates - candidates[0]]
            return (
                overlap * threshold.denominator
                >= (sizes[row] + sizes[candidates] - overlap) * threshold.numerator
            )

        return are_similar


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is treated
    as a single shingle. Documents are linked if the Jaccard similarity of their shingle sets reaches
    the threshold. Ids are integers; other columns are ignored.

    A null or blank text has no shingles and no links. A row with a null id has no links and a null
    component, and is kept. Rows with the same id, including duplicate rows, share a component.
    Task memory is proportional to the longest text. Empty input produces empty output.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text")
    )

    def assign_components() -> DataFrame:
        signature_structs = texts.select(
            "id",
            F.arrow_udf(lambda batch: minhash.sign(batch), _SIGNATURE_SCHEMA)(
                "text"
            ).alias("s"),
        )
        signatures = materialize(signature_structs.select("id", "s.*"))
        valid_signatures = signatures.where("id IS NOT NULL AND n_shingles > 0")
        # Materialize aggregates before joining them back; otherwise Spark cannot split the join on a skewed key.
        min_ids = valid_signatures.groupBy("digest").agg(
            F.min("id").alias("b"), F.count("*").alias("size")
        )
        min_ids = materialize(min_ids.where("size > 1"))
        duplicates = materialize(
            valid_signatures.join(disable_broadcast(min_ids), "digest")
            .where("id != b")
            .select("digest", "id", "b")
        )
        representatives = materialize(
            valid_signatures.join(
                disable_broadcast(duplicates), ["digest", "id"], "left_anti"
            )
        )
        candidates = _find_candidate_groups(representatives, minhash)
        links = _verify_candidates(texts, valid_signatures, candidates, minhash).union(
            duplicates.select("id", "b")
        )
        return with_components(
            signatures.select("id", "n_shingles"), connected_components(links)
        )

    return distilled(docs.sparkSession, assign_components).withColumnRenamed(
        "id", id_column
    )


def drop_near_copies(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all their columns, deduplicated on id and text."""
    groups = group_near_duplicates(docs, minhash, id_column, text_column)
    join_key = unique_column_name(docs, "copy_id")
    duplicates = disable_broadcast(
        groups.where("NOT kept").select(F.col(id_column).alias(join_key))
    )
    return docs.join(
        duplicates, F.col(id_column) == F.col(join_key), "left_anti"
    ).dropDuplicates([id_column, text_column])


def _find_candidate_groups(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``group``, ``id`` and ``centrality`` of each document whose signature is similar to another's."""
    doc_buckets = signatures.select("id", F.explode("buckets").alias("group"))
    shared_buckets = materialize(
        doc_buckets.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    )
    # The source of many near duplicates has the highest centrality: it shares the most buckets with the most documents.
    memberships = doc_buckets.join(disable_broadcast(shared_buckets), "group").groupBy(
        "id"
    )
    memberships = memberships.agg(
        F.collect_set(F.struct("group", "size")).alias("seats"),
        F.sum("size").alias("centrality"),
    )
    candidates = materialize(
        signatures.select("id", "sketch").join(disable_broadcast(memberships), "id")
    )
    members = candidates.selectExpr(
        "id", "sketch AS payload", "centrality", "inline(seats)"
    ).withColumns(
        {
            "weight": F.lit(1 / minhash.block_size),
            "blocks": F.ceil(F.col("size") / minhash.block_size),
        }
    )
    components = connected_components(
        find_spanning_links(members, minhash.compare_sketches, _link_all)
    )
    groups = components.selectExpr(
        "component AS group", "explode(array(id, component)) AS id"
    ).distinct()
    return groups.join(candidates.select("id", "centrality").distinct(), "id")


def _verify_candidates(
    texts: DataFrame, signatures: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return links that span the verified near duplicates within each candidate group."""
    weight = (
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT, F.lit(1))
        / minhash.block_size
    )
    weighted = (
        signatures.join(candidates, "id")
        .groupBy("group", "id", "centrality")
        .agg(F.sum(weight).alias("weight"))
    )
    weighted = materialize(weighted)
    with_block_counts = weighted.join(
        weighted.groupBy("group").agg(F.ceil(F.sum("weight")).alias("blocks")), "group"
    )
    packed_sets = F.arrow_udf(lambda batch: minhash.pack_sets(batch), "binary")("text")
    prefiltered = bloom_prefilter(texts, weighted, "id")
    members = materialize(
        prefiltered.join(disable_broadcast(with_block_counts), "id")
        .withColumn("payload", packed_sets)
        .drop("text")
    )
    return find_spanning_links(
        members, minhash.compare_sets, partial(_verify_skewed_groups, minhash)
    )


def _link_all(members: DataFrame) -> DataFrame:
    min_ids = members.groupBy("group").agg(F.min("id").alias("b"))
    return lookup_join(members.select("group", "id"), min_ids, ["group"]).selectExpr(
        "id AS a", "b"
    )


def _verify_skewed_groups(minhash: MinHash, members: DataFrame) -> DataFrame:
    groups = find_candidate_groups(members, minhash.exact_threshold)
    regrouped = materialize(members.drop("group", "blocks").join(groups, "id"))
    block_counts = regrouped.groupBy("group").agg(
        F.ceil(F.sum("weight")).alias("blocks")
    )
    return find_spanning_links(
        lookup_join(regrouped, block_counts, ["group"]), minhash.compare_sets
    )
