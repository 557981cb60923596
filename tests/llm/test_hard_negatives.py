"""Tests that multi-index mining matches brute force and scores far fewer rows on clustered data."""

import math
import random

import numpy as np
import pytest

from postpulse.errors import PostpulseError
from postpulse.llm.hard_negatives import IndexOptions, mine_hard_negatives
from postpulse.llm.multi_index import (
    MultiIndex,
    TopKAccumulator,
    fit_codebooks,
    multi_sequence,
)
from postpulse.llm.vectors import NO_SCORE, quantize
from tests.support.compare import assert_rows_equal

VECTOR_SCHEMA = "vec_id bigint, label string, vector array<bigint>"


def brute_force_hard_negatives(rows, anchors, k=5, percents=(80, 100)):
    for anchor_id, anchor_label, anchor in anchors:
        ranked = sorted(
            (-math.sumprod(anchor, v), n, label)
            for n, label, v in rows
            if n != anchor_id
        )
        positives = [
            (n, -negated_score)
            for negated_score, n, label in ranked
            if label == anchor_label
        ]
        negatives = [
            (n, -negated_score)
            for negated_score, n, label in ranked
            if label != anchor_label
        ]
        for positive_id, positive_score in positives[:k]:
            low, high = (percent * positive_score for percent in percents)
            in_range = [
                (n, score) for n, score in negatives if low <= 100 * score <= high
            ]
            for rank, (negative_id, score) in enumerate(in_range[:k], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def test_multi_sequence_yields_each_cell_once_by_descending_sum():
    first = np.array([3.0, -1, 3, 8])
    second = np.array([0.0, 7, 2])
    cells = list(multi_sequence(first, second))
    assert len(set(cells)) == len(cells) == 12
    assert (np.diff([first[i] + second[j] for i, j in cells]) <= 0).all()


def test_search_finds_exact_top_k_per_window_without_full_scan():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (2, 8, 8))
    subvectors = [codebook[rng.integers(0, 8, 20_000)] for codebook in centroids]
    vectors = np.hstack(subvectors) + rng.integers(-6, 7, (20_000, 16))
    queries, scored_counts = vectors[:50], []
    scores = queries @ vectors.T
    upper_bounds = scores.max(axis=1, keepdims=True) * np.array([10, 8]) // 10
    top_k = TopKAccumulator(upper_bounds * 8 // 10, upper_bounds, 5)

    def filter_spy(query_indices, row_indices):
        scored_counts.append(len(query_indices) * len(row_indices))
        return True

    MultiIndex.of(vectors, fit_codebooks(vectors[:2000], 32)).search(
        queries, top_k, filter_spy
    )
    for window in range(2):
        high = upper_bounds[:, window, None]
        in_range = np.where(
            (scores >= high * 8 // 10) & (scores <= high), scores, NO_SCORE
        )
        assert (top_k.scores[:, window] == np.sort(in_range)[:, :-6:-1]).all()
    assert sum(scored_counts) < 0.15 * scores.size


@pytest.mark.parametrize("percents", [(80, 100), (-50, 120)])
def test_multiple_shards_with_ties_and_duplicate_vectors(table, percents):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice("aaabbc"),
            [rng.randint(-4, 4) if n % 3 else 2 for _ in range(5)],
        )
        for n in range(-100, 500)
    ]
    options = IndexOptions(words=4, sample_rows=30, block_values=400)
    vectors = table(VECTOR_SCHEMA, rows)
    anchors = table(VECTOR_SCHEMA, rows[::4])
    result = mine_hard_negatives(vectors, anchors, 3, 3, percents, options)
    assert_rows_equal(result, brute_force_hard_negatives(rows, rows[::4], 3, percents))


def test_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (0, 1, [10.0, 0.0]),
        (0, 1, [10.0, 0.0]),
        (1, 1, [10.0]),
        (1, 2, [99.0]),
        (2, 1, []),
    ]
    rows += [
        (3, 1, [-5.0]),
        (4, 2, [8.0, 3.0]),
        (5, 2, [7.0]),
        (6, 2, [0.0, 1.0]),
        (7, 2, [-5.0]),
    ]
    rows += [(8, None, [9.0]), (None, 2, [9.0]), (9, 2, None), (10, 2, [9.0, None])]
    rows += [(11, 2, [9.0, math.nan]), (12, 2, [9.0, math.inf]), (13, 3, [11.0])]
    embeddings = table("vec_id bigint, label int, embedding array<float>", rows)
    vectors = quantize(embeddings, 1, ["label"]).selectExpr(
        "*", "1 AS lows", "2 AS score"
    )
    anchors = table(
        "vec_id bigint, highs int", [(n, 0) for n in (0, 0, 8, 13, 77, None)]
    )
    assert_rows_equal(
        mine_hard_negatives(vectors, anchors),
        [(0, 1, 1, 4, 100, 80), (0, 2, 1, 6, 0, 0)],
    )


def test_overflow_raises_only_for_selected_scores(table):
    rows = [(0, "a", [2**60, 1]), (1, "a", [5, 1]), (2, "b", [5, 0]), (3, "b", [5, 2])]
    rows += [(4, "b", [2**60, 0]), (5, "b", [4, 1]), (6, "b", [4, 0])]
    anchors = table(VECTOR_SCHEMA, rows[:1])
    assert_rows_equal(
        mine_hard_negatives(table(VECTOR_SCHEMA, rows), anchors),
        brute_force_hard_negatives(rows, rows[:1]),
    )
    with pytest.raises(PostpulseError, match="overflow"):
        mine_hard_negatives(table(VECTOR_SCHEMA, [*rows, (7, "a", [9, 0])]), anchors)


def test_empty_table(table):
    assert (
        mine_hard_negatives(
            table(VECTOR_SCHEMA, []), table(VECTOR_SCHEMA, [])
        ).collect()
        == []
    )
