"""Tests for training the CNN quality classifier and scoring full-length texts."""

import random

import numpy as np
import pytest

from postpulse.llm import quality
from postpulse.llm.arrays import Ragged
from postpulse.llm.training import LabelledTexts, sample_labelled
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows, prose, words

LABEL_SCHEMA = "doc_id bigint, label int"


def junk(chance, count):
    """Generate synthetic low-quality text: a navigation menu or repeated words."""
    if chance.random() < 0.5:
        return " | ".join(words(chance, count))
    return " ".join(word for word in words(chance, count // 5) for _ in range(5))


def make_labelled_corpus(seed, count):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    return [
        (prose if label else junk)(rng, rng.randint(20, 200)) for label in labels
    ], labels


@pytest.fixture(scope="module")
def model():
    texts, labels = make_labelled_corpus(0, 300)
    sample = LabelledTexts(Ragged.of_bytes(texts), np.array(labels), np.ones(300))
    return quality.train_network(sample, steps=120)


def test_held_out_accuracy(model):
    texts, labels = make_labelled_corpus(1, 300)
    assert (
        np.mean((model.probabilities(Ragged.of_bytes(texts)) > 0.5) == labels) >= 0.98
    )


def test_long_text_is_scored_without_truncation(model):
    rng = random.Random(2)
    clean_text = prose(rng, 20_000)
    scores = model.probabilities(
        Ragged.of_bytes([clean_text, clean_text + junk(rng, 80_000)])
    )
    assert scores[0] > 0.9 and scores[1] < 0.3


def test_gradients_match_finite_differences_of_the_scoring_path(model):
    weights = {name: array.astype(float) / 3 for name, array in model.weights.items()}
    batch = quality._split_into_chunks(
        Ragged.of_bytes([prose(random.Random(3), 200)])
    ).values[:4]
    labels = np.array([0, 1])

    def compute_loss(name, step):
        logits = quality._chunk_logits(weights | {name: weights[name] + step}, batch)
        return np.logaddexp(
            0, logits.reshape(2, 2).mean(axis=1) * (1 - 2 * labels)
        ).mean()

    for name, gradient in quality._compute_gradients(
        weights, batch.reshape(2, 2, -1), labels
    ).items():
        step = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(central_diff, rel=1e-4), name


def test_edge_case_rows_and_column_name_collisions(table, model):
    scored = model.score(
        table(DOC_SCHEMA, make_edge_case_rows()).selectExpr("*", "'x' AS score")
    ).collect()
    assert [row[:2] for row in scored] == make_edge_case_rows()
    assert all(0 <= row.score <= 1 for row in scored)
    assert scored[0].score == pytest.approx(scored[1].score)
    assert scored[5].score == pytest.approx(scored[6].score)


def test_scores_default_to_half_without_labels(table):
    docs = table(DOC_SCHEMA, [(1, "a"), (2, None)])
    model = quality.fit_quality_model(
        docs, table(LABEL_SCHEMA, [(1, None), (None, 1), (7, 1)])
    )
    assert [row.score for row in model.score(docs).collect()] == [0.5, 0.5]
    assert model.score(table(DOC_SCHEMA, [])).collect() == []


def test_training_sample_is_bounded_and_weighted_by_class(table):
    docs = table(
        DOC_SCHEMA, [(n, "x" * (10**4 if n == 0 else 10)) for n in range(100)] * 2
    )
    labels = table(LABEL_SCHEMA, [(n, int(n < 4)) for n in range(100)] * 2)
    sample = sample_labelled(docs, labels, max_documents=24, max_bytes=1000)
    assert np.bincount(sample.labels).tolist() == [12, 3]
    assert np.bincount(sample.labels, sample.weights).tolist() == pytest.approx([96, 4])


def test_scores_match_naive_convolution(model):
    weights, stride, width = model.weights, 128, 8

    def get_input_channels(chunk, pos):
        ngram = chunk[pos : pos + 4]
        lookback = range(max(pos - 24, 0), pos)
        is_repeat = len(ngram) == 4 and any(chunk[n : n + 4] == ngram for n in lookback)
        return [*weights["embedding"][chunk[pos]], is_repeat and chunk[pos] != 0xFF]

    def compute_chunk_logit(chunk):
        inputs = np.array([get_input_channels(chunk, pos) for pos in range(len(chunk))])
        responses = [
            inputs[pos : pos + width].ravel() @ weights["filters"]
            for pos in range(stride)
        ]
        activations = np.maximum(np.max(responses, axis=0) - weights["thresholds"], 0)
        return activations @ weights["output"] + weights["bias"][0]

    def predict_probability(text):
        chunks = [
            text[pos : pos + stride + width]
            for pos in range(0, max(len(text), 1), stride)
        ]
        logit = np.mean(
            [
                compute_chunk_logit(chunk.ljust(stride + width, b"\xff"))
                for chunk in chunks
            ]
        )
        return 1 / (1 + np.exp(-logit))

    texts = [
        text.encode() for text in ["", "é", "x" * 128, *make_labelled_corpus(2, 6)[0]]
    ]
    actual = model.probabilities(Ragged.of_bytes(texts))
    assert actual == pytest.approx(list(map(predict_probability, texts)), rel=1e-3)
