import math

import numpy as np
import pyarrow as pa
import pytest

from lakeintake.llm.additive_model import BoostingConfig
from lakeintake.llm.quality import fit_quality_model, score_quality
from lakeintake.llm.text_features import TextFeatures, compute_feature_matrix
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_edge_case_corpus,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(seed):
    """Return clean prose for an even seed and deliberately low-quality text for an odd seed."""
    text = generate_text(seed, 40 + seed % 50)
    return [text, text.replace(" ", " ### "), text, f"{text[:30]}\n" * 20][seed % 4]


def test_features_match_hand_computed_values():
    features = TextFeatures(
        *compute_feature_matrix(pa.array([b"", b"Go on.\nGo on.\n\n#1234"]))[1]
    )
    assert (
        features.distinct_words == 3 / 5
        and features.commonest_word == 2 / 5
        and features.short_words == 4 / 5
    )
    assert features.distinct_lines == features.finished_lines == 2 / 3
    assert (features.digits, features.symbols, features.upper_case) == pytest.approx(
        (4 / 20, 1 / 20, 2 / 20)
    )


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    pairwise_model = BoostingConfig(n_pairs=1).fit(features[:3000], labels[:3000])
    assert pairwise_model.terms[-1].features == (1, 3)
    assert held_out_accuracy(pairwise_model) > 0.95
    assert (
        held_out_accuracy(BoostingConfig(n_pairs=0).fit(features[:3000], labels[:3000]))
        < 0.6
    )


def test_scores_unseen_and_edge_case_texts(spark):
    rows = [(1000 + i, make_synthetic_text(i)) for i in range(400)]
    labels = [(1000 + i, 1 - i % 2) for i in range(300)]
    labels += [labels[0], (None, 1), (7, None), (8, 5), (10, 0), (21, 1), (9999, 1)]
    docs = spark.createDataFrame(
        [*rows, *make_edge_case_corpus(), (1, generate_text(1, 300_000))], DOCS_SCHEMA
    )
    docs = with_clashing_columns(docs, "score", "predicted", "quality", "label")
    scored = score_quality(
        docs,
        fit_quality_model(
            docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=250
        ),
    )
    actual = scored.select("doc_id", "score", "predicted").collect()
    assert len(actual) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert (
        scored.where(
            "doc_id BETWEEN 1300 AND 1399 AND predicted = 1 - doc_id % 2"
        ).count()
        >= 98
    )
    assert len({row.score for row in actual if row.doc_id in (10, 11, 12)}) == 1


def test_handles_empty_input_and_single_class_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], DOCS_SCHEMA)
    untrained_model = fit_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(docs, untrained_model).first().score == 0.5
    assert not score_quality(docs.limit(0), untrained_model).collect()
    assert (
        score_quality(
            docs,
            fit_quality_model(docs, spark.createDataFrame([(1, 0)], LABELS_SCHEMA)),
        )
        .first()
        .predicted
        == 0
    )


def reference_gradient_boosting(rows, labels, rounds, learning_rate):
    """Compute log-odds in pure Python by boosting depth-2 trees on each of two features in turn, then on both."""
    log_odds = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        rows
    )

    def sum_residuals_and_hessians(indices):
        return sum(labels[n] - probs[n] for n in indices), 1 + sum(
            probs[n] * (1 - probs[n]) for n in indices
        )

    def split_into_leaves(indices, depth):
        splits = [[indices]]
        for feature in features:
            for threshold in sorted({rows[n][feature] for n in indices})[:-1]:
                splits.append(
                    [
                        [n for n in indices if (rows[n][feature] > threshold) == side]
                        for side in (False, True)
                    ]
                )
        best = max(
            splits,
            key=lambda split: sum(
                residual**2 / hessian
                for residual, hessian in map(sum_residuals_and_hessians, split)
            ),
        )
        return (
            best
            if depth == 1 or len(best) == 1
            else [leaf for child in best for leaf in split_into_leaves(child, 1)]
        )

    for features in [(0,), (1,)] * rounds + [(0, 1)] * rounds:
        probs = [1 / (1 + math.exp(-value)) for value in log_odds]
        for leaf in split_into_leaves(range(len(rows)), 2):
            residual, hessian = sum_residuals_and_hessians(leaf)
            log_odds = [
                value + learning_rate * residual / hessian * (n in leaf)
                for n, value in enumerate(log_odds)
            ]
    return log_odds


def test_lookup_tables_match_reference_gradient_boosting():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (150, 2)).astype(float)
    labels = (
        (features[:, 0] > 2) ^ (features[:, 1] > 1) ^ (rng.random(150) < 0.2)
    ).astype(int)
    actual = (
        BoostingConfig(rounds=6, learning_rate=0.3)
        .fit(features, labels)
        .log_odds(features)
    )
    assert actual.tolist() == pytest.approx(
        reference_gradient_boosting(features.tolist(), labels.tolist(), 6, 0.3)
    )
