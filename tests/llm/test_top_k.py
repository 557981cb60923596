"""Tests that histogram-based top-k selection matches a full sort of the scores."""

import math
import random

import duckdb
import pytest

from postpulse.errors import PostpulseError
from postpulse.llm import jobs
from postpulse.llm.top_k import top_k
from postpulse.llm.vectors import quantize
from tests.support.compare import assert_rows_equal

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-math.sumprod(query, vector), n)
            for n, vector in candidates
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_matches_brute_force_with_ties_across_blocks(table):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-9, 9) if n % 3 else 9 for _ in range(4)])
        for n in range(-50, 250)
    ]
    actual = top_k(
        table(VECTOR_SCHEMA, rows[::4]), table(VECTOR_SCHEMA, rows), k=5, block_rows=64
    )
    assert_rows_equal(actual, brute_force_top_k(rows[::4], rows, 5))


def test_edge_case_rows_and_fewer_than_k_candidates(table):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [2.0]),
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
        (8, [0.0, 1.0]),
    ]
    embeddings = table(
        "vec_id bigint, embedding array<float>, vector int", [(*r, 0) for r in rows]
    )
    vectors = quantize(embeddings, 4).selectExpr("*", "1 AS floor", "2 AS score")
    actual = top_k(vectors.filter("vec_id = 1"), vectors, 5)
    assert_rows_equal(actual, [(1, 1, 2, 8), (1, 2, 3, 0), (1, 3, 8, -4)])


def test_empty_tables(table):
    assert (
        top_k(table(VECTOR_SCHEMA, [(1, [1])]), table(VECTOR_SCHEMA, []), 3).collect()
        == []
    )


def test_raises_on_score_overflow(table):
    large_vectors = table(VECTOR_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PostpulseError, match="overflow"):
        top_k(large_vectors, large_vectors, 1)


def test_large_components_are_exact_when_returned_scores_fit_int64(table):
    rows = [
        (0, [256 * 10**7, 0]),
        (1, [2**61, 2**61 + 1]),
        (2, [-(2**62), -(2**62)]),
        (3, [2, -1]),
    ]
    rows += [(4, [-3, 3]), (5, [1, 1]), (6, [0, 0])]
    queries = rows[:2]
    candidates = [*rows[2:], (0, [-(2**40), 0])]
    actual = top_k(table(VECTOR_SCHEMA, queries), table(VECTOR_SCHEMA, candidates), 4)
    assert_rows_equal(actual, brute_force_top_k(queries, candidates, 4))


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(jobs.get_reference_sql("nearest_vectors")).fetchall()
    assert_rows_equal(jobs.nearest_vectors(spark, sample_dir), expected)
