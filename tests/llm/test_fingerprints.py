"""Tests that the fingerprint collision rate matches the generalised Jaccard similarity."""

import random
from collections import Counter

import pytest

from postpulse.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows, generate_chinese_text

# Each case holds the term weights for a pair of texts.
CASES = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1], [2]),
    ([3, 1, 7], [2, 5, 7]),
    ([40, 1], [10, 2]),
]
NUM_TRIALS = 500


def test_collision_rate_matches_generalised_jaccard_similarity(table):
    rows = [
        (
            case,
            trial,
            side,
            " ".join(f"t{trial}x{n} " * weight for n, weight in enumerate(weights)),
        )
        for case, weight_pair in enumerate(CASES)
        for trial in range(NUM_TRIALS)
        for side, weights in enumerate(weight_pair)
    ]
    docs = table("c int, trial int, side int, text string", rows)
    fingerprints = {
        row[:3]: row[3]
        for row in compute_fingerprints(docs, docs.columns[:3], samples=32).collect()
    }
    pairs = [
        (c, left, fingerprints[c, trial, 1])
        for (c, trial, side), left in fingerprints.items()
        if not side
    ]
    similarities = table("c int, a string, b string", pairs).withColumn(
        "rate", fingerprint_similarity("a", "b")
    )
    for case, rate in similarities.groupBy("c").avg("rate").collect():
        # The tolerance is four standard deviations of a rate estimated from 16,000 samples.
        expected = sum(map(min, *CASES[case])) / sum(map(max, *CASES[case]))
        assert rate == pytest.approx(expected, abs=0.016)


def test_ignores_term_order_case_and_punctuation(table):
    terms = [f"w{n % 17}" for n in range(60)]
    shuffled = random.Random(0).sample(terms, len(terms))
    docs = table(
        DOC_SCHEMA,
        [(1, " ".join(terms)), (2, ",\n".join(shuffled).upper()), (3, "other")],
    )
    fingerprints = dict(compute_fingerprints(docs).collect())
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]


def test_edge_case_rows_and_column_name_collisions(table):
    docs = table(DOC_SCHEMA, make_edge_case_rows()).selectExpr(
        "*", "1 AS terms", "2 AS weight", "3 AS fingerprint"
    )
    result = compute_fingerprints(docs, keys=["doc_id", "weight"])
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in set(make_edge_case_rows())
    )
    assert {(row.weight, len(row.fingerprint)) for row in rows} == {(2, 256)}
    assert (
        len({row.fingerprint for row in rows if row.doc_id in (9001, 9002, 9003)}) == 1
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_empty_table_and_null_fingerprint(table):
    assert compute_fingerprints(table(DOC_SCHEMA, [])).collect() == []
    pairs = table("a string, b string", [(None, "abcd"), ("abcd", None)])
    assert pairs.select(fingerprint_similarity("a", "b")).collect() == [
        (None,),
        (None,),
    ]


def test_unsegmented_scripts_are_compared_by_character_bigrams(table):
    rng = random.Random(1)
    text = generate_chinese_text(rng, 929)
    texts = [text, text[:400] + "改" + text[401:], "".join(rng.sample(text, len(text)))]
    fingerprints = dict(
        compute_fingerprints(table(DOC_SCHEMA, enumerate(texts))).collect()
    )
    pairs = table(
        "a string, b string",
        [(fingerprints[0], fingerprints[1]), (fingerprints[0], fingerprints[2])],
    )
    (edited_score,), (shuffled_score,) = pairs.select(
        fingerprint_similarity("a", "b")
    ).collect()
    assert edited_score > 0.9 and shuffled_score < 0.1
