"""Check the toxicity classifier's held-out accuracy, gradients and threshold calibration."""

import random
import zlib

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.text_cnn import TextCnn, TrainingConfig, train
from footfall.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    apply_thresholds,
    score_toxicity,
)
from tests.llm import support
from tests.support import read_input, rows

LABEL_SCHEMA = "doc_id long, toxic int"
SCORE_SCHEMA = "doc_id long, lang string, score double"


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_input(large_dir, "labels")}
    scored = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9


def test_detects_single_toxic_word_at_end_of_long_text(spark, as_if_large):
    # "grobnik" is an insult made up for this test.
    rng = random.Random(0)
    vocabulary = support.generate_words("polite", 300)
    train_docs = [
        (n, " ".join(rng.choices(vocabulary, k=30) + ["grobnik"] * (n % 5 == 0)))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1000, 0),
    ]
    test_docs = support.make_edge_case_documents() + [
        (500, " ".join(vocabulary * 200) + " GROBNIK!")
    ]
    documents_df = support.with_clashing_columns(
        support.table(spark, train_docs + test_docs)
    )
    model = fit_toxicity_model(
        documents_df,
        support.with_clashing_columns(support.table(spark, labels, LABEL_SCHEMA)),
    )
    scores = rows(
        score_toxicity(
            support.with_clashing_columns(support.table(spark, test_docs)), model
        )
    )
    assert len(scores) == len(test_docs)
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [500]
    assert (
        dict(scores)[1000] == dict(scores)[1001]
        and dict(scores)[1005] == dict(scores)[1006]
    )


def test_scores_are_zero_without_training_labels(spark):
    model = fit_toxicity_model(
        support.table(spark, []), support.table(spark, [], LABEL_SCHEMA)
    )
    assert rows(score_toxicity(support.table(spark, [(1, "some text")]), model)) == [
        (1, 0.0)
    ]
    assert rows(score_toxicity(support.table(spark, []), model)) == []


def test_wide_filters_learn_word_order():
    rng = np.random.default_rng(0)
    labels = np.arange(600) % 2
    texts = [
        np.insert(
            rng.integers(10, 40, 12), rng.integers(12), [1, 2] if label else [2, 1]
        ).astype(np.uint32)
        for label in labels
    ]
    texts = [np.column_stack([words, words + 100]) for words in texts]
    network = train(texts[:400], labels[:400], TrainingConfig())
    scores = network.probabilities(np.concatenate(texts[400:]), 14 * np.arange(201))
    assert np.mean((scores > 0.5) == labels[400:]) > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = TextCnn(np.arange(9), TrainingConfig(filters_per_width=2), rng)
    network.embeddings, network.kernels = rng.normal(
        size=(10, 8)
    ), network.kernels.astype(float)
    network.weights = rng.normal(0, 0.3, size=(3, 6))
    windows = rng.integers(9, size=(4, 3, 6, 3, 2))
    labels = np.array([0, 1, 1, 0])
    dense_grads, window_grads = network.gradients(windows, labels)

    def estimate_gradient(params, index):
        losses = []
        for delta in (1e-6, -1e-6):
            params[index] += delta
            losses.append(
                -np.log(np.abs(1 - labels - network.forward(windows)[0])).mean()
            )
        return (losses[0] - losses[1]) / 1e-6

    assert estimate_gradient(network.kernels, (5, 2, 3)) == pytest.approx(
        dense_grads[0][5, 2, 3], abs=1e-4
    )
    assert estimate_gradient(network.weights, (2, 1)) == pytest.approx(
        dense_grads[2][2, 1], abs=1e-4
    )
    embedding_grad = (window_grads[..., 1] * (windows == 4).sum(axis=-1)).sum()
    assert estimate_gradient(network.embeddings, (4, 1)) == pytest.approx(
        embedding_grad, abs=1e-4
    )


def test_thresholds_are_calibrated_per_language(spark):
    cases = [
        ("low", 0.105, 0),
        ("low", 0.205, 1),
        ("high", 0.705, 0),
        ("high", 0.905, 1),
    ] * 10
    scores = [(n, lang, score) for n, (lang, score, _) in enumerate(cases)]
    scores = support.table(
        spark, scores + [(100, None, 0.5), (101, "new", 0.49)], SCORE_SCHEMA
    )
    labels = [(n, toxic) for n, (_, _, toxic) in enumerate(cases)]
    thresholds_df = calibrate_thresholds(
        scores, support.table(spark, labels + [(100, 0)], LABEL_SCHEMA)
    )
    assert rows(thresholds_df) == [("high", 0.71), ("low", 0.2)]
    predictions_df = apply_thresholds(scores, thresholds_df).select(
        "doc_id", "rejected"
    )
    assert dict(rows(predictions_df)) == {**dict(labels), 100: True, 101: False}
