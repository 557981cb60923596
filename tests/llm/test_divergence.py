"""Tests that the divergence audit, which skips empty quadrants, matches dense brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import divergence as audit
from postpulse.llm.divergence import TermShares, audit_sources, divergence
from postpulse.llm.quadtree import Quadtree, row_distances
from tests.llm.corpus import make_edge_case_rows, prose, words
from tests.support.compare import assert_rows_equal

SOURCE_SCHEMA = "lang string, source string, text string"


def brute_force_divergences(rows, min_documents, top_k):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([field or "" for field in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        shares = {
            source: compute_smoothed_shares(freqs, vocab)
            for source, freqs in sources.items()
        }
        q = compute_smoothed_shares(sum(sources.values(), Counter()), vocab)
        for source, p in shares.items():
            others = {
                name: other_shares
                for name, other_shares in shares.items()
                if name != source
            }
            pairs = {
                name: sum(chi_square_term(p[t], r[t]) for t in vocab)
                for name, r in others.items()
            }
            terms = {
                t: chi_square_term(p[t], q[t])
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, top_k)):
                ranked = sorted(values, key=lambda item: (-values[item], item.encode()))
                for rank, item in enumerate(ranked[:limit], 1):
                    yield lang, source, part, item, values[item], rank


def compute_smoothed_shares(counts, vocab):
    total = sum(counts[term] + 2 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}


def chi_square_term(p, q):
    return (p - q) ** 2 // (p + q)


def build_quadtrees(matrices, defaults):
    shape = max(map(len, matrices)), matrices[0].shape[1]
    return [
        Quadtree.of(*np.nonzero(matrix), matrix[matrix > 0], default, shape)
        for matrix, default in zip(matrices, defaults)
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40),
    st.integers(1, 40),
    st.integers(0, 150),
    st.sampled_from([0, 0.01, 0.5]),
)
def test_quadtree_distances_match_dense_sum(left_height, right_height, width, density):
    rng = np.random.default_rng(width)
    shapes = [(left_height, width), (right_height, width)]
    matrices = [rng.integers(1, 10**9, s) * (rng.random(s) < density) for s in shapes]
    defaults = [rng.integers(1, 1000, len(matrix)) for matrix in matrices]
    left, right = build_quadtrees(matrices, defaults)
    padded = [np.pad(matrix, [(0, 0), (0, left.width - width)]) for matrix in matrices]
    p, q = (
        np.where(matrix > 0, matrix, default[:, None])
        for matrix, default in zip(padded, defaults)
    )
    assert (
        row_distances(left, right, divergence)
        == chi_square_term(p[:, None], q).sum(axis=-1)
    ).all()


def test_empty_quadrants_are_scored_without_traversal():
    block_diagonal = np.repeat(np.eye(128, dtype=int), 16, axis=1)
    eval_counts = []

    def divergence_spy(p, q):
        eval_counts.append(np.broadcast(p, q).size)
        return divergence(p, q)

    row_distances(
        *build_quadtrees([block_diagonal] * 2, [np.arange(1, 129)] * 2), divergence_spy
    )
    assert sum(eval_counts) < 0.07 * 128 * block_diagonal.size


def test_skewed_source_across_multiple_blocks_and_strips(table, hot_keys):
    rng = random.Random(0)
    terms_by_source = {f"s{n}": words(rng, 8) for n in range(30)}
    rows = []
    for n in range(450):
        source = rng.choice(list(terms_by_source)) if n % 3 else "s0"
        text = " ".join(
            [prose(rng, 12).title(), *rng.choices(terms_by_source[source], k=5)]
        )
        rows.append((rng.choice(["en", "fr"]), source, text))
    shares = TermShares.of(table(SOURCE_SCHEMA, rows), 3)
    expected = list(brute_force_divergences(rows, 3, 4))
    reports = {
        "pair": shares.source_divergences(7, 100),
        "term": shares.distinctive_terms(4),
    }
    for part, report in reports.items():
        assert_rows_equal(
            report, [(*row[:2], *row[3:]) for row in expected if row[2] == part]
        )


def test_edge_case_rows_and_column_name_collisions(table):
    rows = [
        ("en", f"s{n % 3}", text) for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    rows += [
        (None, None, "É É é a_B"),
        ("", "", "É\xa0b 1b"),
        (None, "x", "É A"),
        ("", "y", None),
    ]
    rows += [
        ("mute", "a", "once"),
        ("mute", "b", "123"),
        *[("alone", "a", "word word")] * 2,
    ]
    docs = table(SOURCE_SCHEMA, rows).selectExpr(
        "*", "1 AS term", "2 AS n", "3 AS share"
    )
    assert_rows_equal(
        audit_sources(docs, min_documents=2), brute_force_divergences(rows, 2, 10)
    )


def test_shares_stay_exact_for_counts_beyond_ten_billion(table):
    counts = table(
        "n bigint, total bigint, n_terms bigint", [(7 * 10**12, 10**14, 10**8)]
    )
    expected = 1 + 10**9 * (7 * 10**12 + 2) // (10**14 + 2 * 10**8)
    assert_rows_equal(counts.select(audit._smoothed_share("n", "total")), [(expected,)])


def test_empty_table(table):
    assert audit_sources(table(SOURCE_SCHEMA, [])).collect() == []
