import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lakeintake.llm.language import (
    EXCERPT_CHARS,
    Landmarks,
    fit_language_model,
    hash_ngrams,
    identify_languages,
)
from tests.llm.samples import DOCS_SCHEMA, generate_text, with_clashing_columns

LABELLED_SCHEMA = "text string, lang string"
# Three synthetic languages, two of which share an alphabet.
SYLLABLES = {"aa": "ba ke lo mi nu", "bb": "ab ek ol im un", "cc": "жа ки ло ми ну"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 5 + seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("123", "dd"),
        (generate_text(1, 9), None),
        *[rows[0]] * 2000,
    ]
    return with_clashing_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_examples=90, n_landmarks=24)


def exact_kernel(texts, landmarks):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    landmark_ngrams = list(map(extract_ngrams, landmarks))
    return np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in landmark_ngrams]
            for a in map(extract_ngrams, texts)
        ]
    )


def random_text_in_alphabet(first_codepoint, alphabet_size, seed, length):
    return "".join(
        chr(first_codepoint + offset)
        for offset in random.Random(seed).choices(range(alphabet_size), k=length)
    )


def test_kernel_counts_shared_ngrams():
    texts = [
        "banana",
        "Bandana",
        "",
        random_text_in_alphabet(0xAC00, 2000, 1, 300_000),
        random_text_in_alphabet(0xAC00, 2000, 2, 900),
    ]
    landmarks = Landmarks([hash_ngrams(text, 4) for text in texts[::4]])
    assert np.array(
        [landmarks.kernel(hash_ngrams(t, 4)) for t in texts]
    ) == pytest.approx(exact_kernel(texts, texts[::4]))


def test_model_matches_dense_ridge_regression_on_exact_ngram_sets(spark):
    rows = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(4)
    ]
    landmarks = [text for text, _ in rows]
    examples = []
    targets = []
    for text, lang in rows:
        middle = text.index(" ", len(text) // 2) + 1
        examples += [
            text,
            *(text[middle : middle + length] for length in EXCERPT_CHARS),
        ]
        targets += [[1 if lang == label else -1 for label in SYLLABLES]] * (
            1 + len(EXCERPT_CHARS)
        )
    kernel = exact_kernel(examples, landmarks)
    coefficients = np.linalg.solve(
        kernel.T @ kernel + 0.1 * exact_kernel(landmarks, landmarks), kernel.T @ targets
    )
    unseen = [
        generate_text(90 + size, size, syllables)
        for syllables in SYLLABLES.values()
        for size in (2, 50)
    ]
    expected = exact_kernel(unseen, landmarks) @ coefficients
    actual = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA)).outputs(
        unseen
    )
    # Normalize both sides, since the model scales its outputs by a constant to calibrate probabilities.
    assert actual / actual.max() == pytest.approx(expected / expected.max(), abs=1e-4)


def test_identifies_very_long_texts_in_large_alphabets(spark):
    alphabets = {"han": (0x4E00, 3000), "hangul": (0xAC00, 2000), "latin": (97, 26)}
    rows = [
        (random_text_in_alphabet(*alphabet, seed, 400), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(20)
    ]
    texts = pa.array(
        [
            random_text_in_alphabet(*alphabet, 99, 300_000)
            for alphabet in alphabets.values()
        ]
    )
    predictions = (
        fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
        .predict(texts)
        .to_pylist()
    )
    assert [row["lang_pred"] for row in predictions] == list(alphabets)
    assert all(row["score"] > 0.9 for row in predictions)


def test_tie_resolves_to_first_language(model):
    [prediction] = (
        replace(model, weights=np.ones_like(model.weights))
        .predict(pa.array(["bake"]))
        .to_pylist()
    )
    assert prediction == {"lang_pred": "aa", "score": pytest.approx(1 / 3)}


def test_identifies_unseen_texts_of_any_length(spark, model):
    rows = [
        (generate_text(500 + size, size, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for size in (4, 30, 90_000)
    ]
    rows.append((". " * 300_000 + generate_text(7, 40, SYLLABLES["bb"]), "bb"))
    docs = with_clashing_columns(
        spark.createDataFrame(rows * 2, LABELLED_SCHEMA), "score", "lang_pred"
    )
    predictions = (
        identify_languages(docs, model).select("lang", "lang_pred", "score").collect()
    )
    assert len(predictions) == 20 and all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = spark.createDataFrame(
        [(None, text) for text in (None, "", " \n", "12 ½ _ ?!")], DOCS_SCHEMA
    )
    assert {
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    } == {("und", 0)}


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(
        labelled.repartition(3), max_examples=90, n_landmarks=24
    )
    assert refitted.languages == model.languages == ("aa", "bb", "cc")
    assert np.array_equal(refitted.weights, model.weights)


def test_empty_input(spark, model):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    assert not identify_languages(empty_df, model).collect()
    docs = spark.createDataFrame([(1, "abc")], DOCS_SCHEMA)
    assert (
        identify_languages(docs, fit_language_model(empty_df)).first().lang_pred
        == "und"
    )
