"""Tests for pattern- and tagger-based PII detection. All addresses and numbers are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import pii, pii_tagger
from postpulse.llm.pii_examples import generate_synthetic_examples
from postpulse.llm.pii_patterns import KINDS, Span, pattern_spans
from postpulse.session import create_local_df
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@._-+ ()aé1",
    "a@b.c",
    "0.",
    "1.2.",
    "255",
    "256",
    "4111111111111111",
    "+1 5550100",
]


def is_valid_pii(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    luhn_sum = sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def enumerate_path_scores(emissions, transitions):
    """Return all possible tag sequences for one window, along with their scores."""
    paths = np.array(
        list(itertools.product(range(len(transitions)), repeat=len(emissions)))
    )
    emission_scores = emissions[np.arange(len(emissions)), paths].sum(axis=1)
    return paths, emission_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    return pii.fit_tagger(
        create_local_df(spark, [(n, prose(rng, 80)) for n in range(100)], DOC_SCHEMA)
    )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_patterns_match_reference_regexes(text):
    expected = [
        Span(kind, *match.span())
        for kind in KINDS
        for match in re.finditer(PATTERNS[kind], text)
        if is_valid_pii(kind, match[0])
    ]
    assert pattern_spans(text) == sorted(expected, key=lambda span: span.start)


def test_patterns_handle_very_long_character_runs():
    assert (
        pattern_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1 +" + "2" * 10**6)
        == []
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 5, 60))
    transitions = rng.normal(size=(5, 5))
    emissions[:, 0, :30] += 3
    for window, actual in enumerate(pii_tagger.viterbi(emissions, transitions).T):
        paths, scores = enumerate_path_scores(emissions[..., window], transitions)
        assert actual.tolist() == paths[scores.argmax()].tolist()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: w.astype(float) for name, w in pii_tagger._init_weights(rng).items()
    }
    symbols = rng.integers(128, size=(4, 1))
    tags = rng.integers(5, size=(4, 1))

    def compute_loss(name, step):
        perturbed = weights | {name: weights[name] + step}
        emissions, _ = pii_tagger._forward_pass(perturbed, symbols)
        paths, scores = enumerate_path_scores(
            emissions[..., 0], perturbed["transitions"]
        )
        return (
            np.logaddexp.reduce(scores) - scores[(paths == tags.T).all(axis=1)].item()
        )

    for name, gradient in pii_tagger._compute_gradients(weights, symbols, tags).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(central_diff, rel=1e-4), name


def test_held_out_accuracy(table, tagger):
    examples = list(
        generate_synthetic_examples([prose(random.Random(1), 2000)], 600, seed=1)
    )
    docs = table(DOC_SCHEMA, enumerate(text for text, _ in examples))
    predictions = pii.find_personal_data(docs, tagger).collect()
    assert (
        np.mean([row.spans == examples[row.doc_id][1] for row in predictions]) >= 0.93
    )
    assert all(set(row.pattern_spans) <= set(row.spans) for row in predictions)


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = prose(random.Random(2), 200)
    phone = "(415) 555-0134"
    starts = range(290, 330)
    actual = tagger.spans(
        [f"{filler[: start - 1]} {phone} {filler}" for start in starts]
    )
    assert actual == [[Span("phone", start, start + len(phone))] for start in starts]


def test_redaction_preserves_other_text_and_columns(table, tagger):
    long_text = prose(random.Random(3), 20_000)
    rows = [
        (1, f"{long_text} é ann@example.org or 415-555-0134 now"),
        (2, "at 10.0.0.1@a.b ok"),
    ]
    docs = table(DOC_SCHEMA, rows + make_edge_case_rows()).selectExpr(
        "*", "1 AS redacted", "2 AS row"
    )
    expected = [
        (1, f"{long_text} é [EMAIL] or [PHONE] now"),
        (2, "at [EMAIL] ok"),
        *make_edge_case_rows(),
    ]
    assert pii.redact(docs, tagger).collect() == [(*row, 1, 2) for row in expected]


def test_edge_case_rows_and_empty_tables(table, tagger):
    docs = table(DOC_SCHEMA, make_edge_case_rows()).selectExpr("*", "1 AS spans")
    assert pii.find_personal_data(docs, tagger).collect() == [
        (*r, [], []) for r in make_edge_case_rows()
    ]
    empty_df = table(DOC_SCHEMA, [])
    assert (
        pii.find_personal_data(empty_df, pii.fit_tagger(empty_df, steps=2)).collect()
        == []
    )
