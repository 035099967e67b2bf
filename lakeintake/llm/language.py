"""Language identification with a string kernel.

The kernel of two texts is the number of distinct character n-grams they share, over all lengths up to
a limit, divided by the geometric mean of their n-gram counts. It is approximated with Nystroem
landmarks, and a one-vs-rest kernel ridge regression is fitted for each language.

A text's n-grams are a sparse set of 64-bit hashes. Only n-grams that occur in a landmark can be shared,
so they are looked up in the landmark vocabulary, but all n-grams count towards the normalization.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.arrays import distinct, to_list_array, lengths_to_segment_ids
from lakeintake.llm.frames import use_small_batches, valid_text, expand_struct
from lakeintake.llm.words import ROLLING_HASH_BASE
from lakeintake.operators.ordering import top_n_per_group
from lakeintake.runtime import materialize, removing_intermediates

UNDETERMINED = "und"
# Each training example is augmented with excerpts of these lengths, so that the model also handles short texts.
EXCERPT_CHARS = (8, 24, 100)
_CHARS_PER_CHUNK = 256 * 1024
_TEXTS_PER_BATCH = 16
# The top bits of an n-gram's hash hold its length, so that shorter n-grams sort first.
_LENGTH_BITS = 4
_LETTER_LIKE = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per n-gram in ``vocabulary`` and one column per language."""

    languages: tuple[str, ...]
    max_gram: int
    vocabulary: np.ndarray
    weights: np.ndarray

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Compute per-language regression outputs as one product of the n-gram presence matrix and the weights."""
        indices, sizes = zip(
            *[
                _lookup_ngrams(hash_ngrams(text, self.max_gram), self.vocabulary)
                for text in texts
            ]
        )
        flat_indices = np.concatenate(indices)
        is_used = np.zeros(len(self.vocabulary), bool)
        is_used[flat_indices] = True
        presence = np.zeros((len(texts), np.count_nonzero(is_used)), np.float32)
        presence[
            lengths_to_segment_ids(np.array(list(map(len, indices)))),
            np.cumsum(is_used)[flat_indices] - 1,
        ] = 1
        return (
            presence @ self.weights.compress(is_used, axis=0) / np.sqrt(sizes)[:, None]
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each non-null text, with its probability."""
        strings = texts.to_pylist()
        predictions = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        scorable_rows = [
            row
            for row, text in enumerate(strings)
            if self.languages and _has_letter(text)
        ]
        for start in range(0, len(scorable_rows), _TEXTS_PER_BATCH):
            rows = scorable_rows[start : start + _TEXTS_PER_BATCH]
            probs = _softmax(self.outputs([strings[row] for row in rows]))
            predictions[rows], scores[rows] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


class Landmarks:
    """Landmark n-gram sets, stored as bitsets over their combined ``vocabulary``."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]) -> None:
        self.vocabulary = distinct(np.concatenate(ngram_sets))
        self._sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        self._bits = np.array([self._as_bits(ngrams) for ngrams in ngram_sets])

    def kernel(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the kernel between an n-gram set and each landmark."""
        return np.bitwise_count(self._bits & self._as_bits(ngrams)).sum(
            axis=1
        ) / np.sqrt(self._sizes * len(ngrams))

    def _as_bits(self, ngrams: np.ndarray) -> np.ndarray:
        presence = np.zeros(-(-len(self.vocabulary) // 64) * 64, bool)
        presence[_lookup_ngrams(ngrams, self.vocabulary)[0]] = True
        return np.packbits(presence).view(np.uint64)


def fit_language_model(
    labelled_docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_examples: int = 2000,
    n_landmarks: int = 256,
    max_gram: int = 4,
    ridge_penalty: float = 0.1,
    ngrams_per_landmark: int = 4096,
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` distinct texts, sampled by hash with an equal quota per language.

    Rows with a null language or no letters are skipped. If none remain, the model has no languages.
    Kernel rows are computed on the executors; the ``n_landmarks`` coefficients per language are solved
    for on the driver. Each landmark is an example's ``ngrams_per_landmark`` shortest n-grams, which
    bounds the model size. Training and prediction texts use all of their n-grams.
    """
    use_small_batches(labelled_docs.sparkSession)
    docs = labelled_docs.select(
        valid_text(text_column).alias("text"),
        F.col(language_column).cast("string").alias("lang"),
    )
    with removing_intermediates():
        examples = materialize(
            _balanced_sample(docs.where("lang IS NOT NULL"), max_examples)
        )
        pack_udf = F.arrow_udf(
            lambda texts: _pack_ngrams(max_gram, ngrams_per_landmark, texts), "binary"
        )
        candidates = examples.select(
            "rank", "lang", pack_udf("text").alias("grams")
        ).orderBy("rank", "lang")
        ngram_sets = [
            np.frombuffer(packed, np.uint64)
            for packed in candidates.limit(n_landmarks).toArrow()["grams"].to_pylist()
        ]
        if not ngram_sets:
            return LanguageModel(
                (), max_gram, np.zeros(0, np.uint64), np.zeros((0, 0), np.float32)
            )
        landmarks = Landmarks(ngram_sets)
        schema = "lang string, rank int, kernel array<float>"
        kernel_rows = examples.mapInArrow(
            partial(_compute_kernel_rows, landmarks, max_gram), schema
        ).toArrow()
    kernel_rows = kernel_rows.sort_by([("lang", "ascending"), ("rank", "ascending")])
    languages, labels = np.unique(kernel_rows["lang"].to_numpy(), return_inverse=True)
    kernel = (
        kernel_rows["kernel"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(kernel_rows), -1)
        .astype(np.float64)
    )
    coefficients = _fit_ridge_coefficients(
        kernel, np.array(list(map(landmarks.kernel, ngram_sets))), labels, ridge_penalty
    )
    weights = np.zeros((len(landmarks.vocabulary), len(languages)), np.float32)
    for ngrams, coefficient in zip(ngram_sets, coefficients):
        weights[landmarks.vocabulary.searchsorted(ngrams)] += coefficient / np.sqrt(
            len(ngrams)
        )
    return LanguageModel(tuple(languages), max_gram, landmarks.vocabulary, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, predicted only from the full text.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties are broken alphabetically. Rows are scored independently, so duplicate rows get
    identical results and empty input produces empty output. No shuffle is needed.
    """
    use_small_batches(docs.sparkSession)
    predict_udf = F.arrow_udf(
        lambda texts: model.predict(texts), "lang_pred string, score double"
    )
    return expand_struct(docs, predict_udf(valid_text(text_column)))


def hash_ngrams(text: str, max_gram: int) -> np.ndarray:
    """Return the sorted hashes of the distinct n-grams of 1 to ``max_gram`` characters in the lowercased ``text``."""
    padded, chunks = f" {text.lower()} ", []
    for start in range(0, len(padded), _CHARS_PER_CHUNK):
        chars = np.frombuffer(
            padded[start : start + _CHARS_PER_CHUNK + max_gram - 1].encode("utf-32-le"),
            np.uint32,
        )
        hashes = np.zeros(len(chars) + 1, np.uint64)
        ngrams = []
        for length in range(max_gram):
            hashes = (hashes[:-1] + chars[length:]) * np.uint64(ROLLING_HASH_BASE)
            ngrams.append(
                hashes >> _LENGTH_BITS
                | np.uint64(min(length, 2**_LENGTH_BITS - 1) << 64 - _LENGTH_BITS)
            )
        chunks.append(distinct(np.concatenate(ngrams)))
    return chunks[0] if len(chunks) == 1 else distinct(np.concatenate(chunks))


def _lookup_ngrams(
    ngrams: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the ``vocabulary`` indices of the known ``ngrams``, and the total count including unknown ones."""
    indices = vocabulary.searchsorted(ngrams)
    return indices[vocabulary.take(indices, mode="clip") == ngrams], len(ngrams)


def _balanced_sample(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample each language's lowest-hash texts, numbered in ``rank``. Most rows are filtered out before the shuffle."""
    counts = dict(docs.groupBy("lang").count().limit(max_examples + 1).collect())
    if len(counts) > max_examples:
        raise ValueError("There are more languages than examples to learn from")
    quota = max_examples // max(len(counts), 1)
    count_map = F.create_map(
        *[F.lit(item) for pair in counts.items() for item in pair]
    ).cast("map<string, long>")
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    prefiltered = docs.where(
        (uniform_hash * count_map[F.col("lang")] < 4 * quota)
        & F.col("text").rlike(r"\p{L}")
    )
    # A language made up of a few heavily duplicated texts may be undersampled.
    sample = materialize(prefiltered.distinct())
    sample_counts = dict(sample.groupBy("lang").count().collect())
    if undersampled := [
        lang
        for lang, count in counts.items()
        if count > 4 * quota and sample_counts.get(lang, 0) < quota
    ]:
        sample = sample.union(
            docs.where(F.col("lang").isin(undersampled) & F.col("text").rlike(r"\p{L}"))
        ).distinct()
    return top_n_per_group(sample, ["lang"], [uniform_hash], quota)


def _pack_ngrams(max_gram: int, limit: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [hash_ngrams(text, max_gram)[:limit].tobytes() for text in texts.to_pylist()],
        pa.binary(),
    )


def _compute_kernel_rows(
    landmarks: Landmarks, max_gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for example in (row for batch in batches for row in batch.to_pylist()):
        text = example["text"]
        excerpt_start = text.find(" ", len(text) // 2, -1) + 1
        variants = [
            text,
            *(text[excerpt_start : excerpt_start + length] for length in EXCERPT_CHARS),
        ]
        kernel = np.array(
            [landmarks.kernel(hash_ngrams(variant, max_gram)) for variant in variants],
            np.float32,
        )
        yield pa.record_batch(
            {
                "lang": [example["lang"]] * len(variants),
                "rank": np.full(len(variants), example["rank"], np.int32),
                "kernel": to_list_array(
                    kernel.ravel(), np.arange(len(variants) + 1) * kernel.shape[1]
                ),
            }
        )


def _fit_ridge_coefficients(
    kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    labels: np.ndarray,
    ridge_penalty: float,
) -> np.ndarray:
    """Fit one column of landmark coefficients per language, temperature-scaled to calibrate the softmax."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = kernel @ whitening
    one_hot = labels[:, None] == np.arange(labels.max() + 1)
    normal_matrix = features.T @ features + ridge_penalty * np.eye(features.shape[1])
    solution = np.linalg.solve(normal_matrix, features.T @ np.where(one_hot, 1.0, -1.0))
    outputs = features @ solution
    inverse_temperature = max(
        np.geomspace(1, 32, 21),
        key=lambda scale: np.log(_softmax(outputs * scale)[one_hot]).sum(),
    )
    return whitening @ solution * inverse_temperature


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _has_letter(text: str) -> bool:
    return any(match[0].isalpha() for match in _LETTER_LIKE.finditer(text))
