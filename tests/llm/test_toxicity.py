"""Tests that the CRF computes exact marginals and learns toxic words from document labels."""

import itertools
import random

import numpy as np
import pytest

from postpulse.llm import toxicity
from postpulse.llm.arrays import Ragged
from postpulse.llm.training import LabelledTexts
from tests.llm.corpus import (
    DOC_SCHEMA,
    apply_random_edits,
    insulting,
    make_edge_case_rows,
    prose,
)

LABEL_SCHEMA = "doc_id bigint, label int"
DUPLICATED_TOXIC_TEXT = insulting(random.Random(7), 80)


def make_labelled_corpus(seed, count):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.2) for _ in range(count)]
    return [
        (insulting if y else prose)(rng, rng.randint(20, 200)) for y in labels
    ], labels


@pytest.fixture(scope="module")
def model():
    texts, labels = make_labelled_corpus(0, 400)
    texts += [
        apply_random_edits(random.Random(n), DUPLICATED_TOXIC_TEXT, 1)
        for n in range(20)
    ]
    sample = LabelledTexts(
        Ragged.of_bytes(texts), np.array(labels + [1] * 20), np.ones(420)
    )
    return toxicity.train_crf(sample, steps=60)


def test_marginals_match_brute_force_enumeration():
    lengths = np.array([5, 0, 1, 7] * 20)
    logits = Ragged.of_lengths(
        np.random.default_rng(0).normal(0, 2, lengths.sum()), lengths
    )
    unary_marginals, pairwise_marginals = [], []
    for row in filter(len, logits):
        tags = np.array(list(itertools.product([0, 1], repeat=len(row))))
        pairs = tags * np.pad(tags[:, :-1], ((0, 0), (1, 0)))
        path_weights = np.exp(tags @ row + 1.5 * pairs.sum(axis=1))
        unary_marginals += list(path_weights @ tags / path_weights.sum())
        pairwise_marginals += list(path_weights @ pairs / path_weights.sum())
    assert np.allclose(
        toxicity.forward_backward(logits, 1.5), [unary_marginals, pairwise_marginals]
    )


def test_evidence_propagates_along_long_chain():
    logits = np.full(1000, -24.0)
    logits[[0, -1]] = 5, -12
    unary_marginals, _ = toxicity.forward_backward(
        Ragged.of_lengths(logits, [1000]), 24
    )
    assert unary_marginals.min() > 0.99


def test_held_out_accuracy(table, model):
    texts, labels = make_labelled_corpus(1, 300)
    scored = model.score(table(DOC_SCHEMA, enumerate(texts))).collect()
    assert np.mean([(row.score >= 0.5) == labels[row.doc_id] for row in scored]) >= 0.98


def test_spans_use_code_point_offsets_and_cover_unseen_inflections(table, model):
    long_text = f"{prose(random.Random(2), 30_000)} grox snarqy"
    texts = [
        "kévü \U0001f600 Groxhead, snarqing bade groxy",
        DUPLICATED_TOXIC_TEXT,
        long_text,
    ]
    scored = model.score(table(DOC_SCHEMA, enumerate(texts))).collect()
    span_texts = [
        [row.text[span.start : span.end] for span in row.toxic_spans] for row in scored
    ]
    assert span_texts[0] == ["Groxhead, snarqing", "groxy"]
    assert all(
        word.startswith(("grox", "snarq"))
        for span in span_texts[1]
        for word in span.split()
    )
    assert span_texts[2] == ["grox snarqy"]


def test_edge_case_rows_and_column_name_collisions(table, model):
    docs = table(DOC_SCHEMA, make_edge_case_rows()).selectExpr(
        "*", "'x' AS score", "1 AS toxic_spans"
    )
    scored = model.score(docs).collect()
    assert [row[:2] for row in scored] == make_edge_case_rows()
    assert all(0 <= row.score < 0.5 and row.toxic_spans == [] for row in scored)


def test_predicts_non_toxic_without_labels(table):
    model = toxicity.fit_toxicity_model(
        table(DOC_SCHEMA, []), table(LABEL_SCHEMA, [(1, None), (None, 1)])
    )
    assert model.score(table(DOC_SCHEMA, [(1, "grox")])).first().score < 0.5
    assert model.score(table(DOC_SCHEMA, [])).collect() == []
