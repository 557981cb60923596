"""Check hypothesis tests on likes and comments against closed-form and brute-force results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postpulse.functions.probability import student_t_two_sided_p_value
from postpulse.operators import dispersion, inference, nonparametric
from tests.support.compare import assert_rows_equal
from tests.support.datasets import COMMENTS, LIKES


def collect_by_test(df):
    return {row.test: row for row in df.collect()}


def test_known_p_values(counts):
    results = collect_by_test(inference.relationship_tests(counts(LIKES, COMMENTS)))
    assert results["correlation"].estimate == pytest.approx(-0.651370, abs=1e-6)
    p_values = [results[name].p_value for name in ("correlation", "paired", "student")]
    assert p_values == pytest.approx([0.011618, 0.898541, 0.870152], abs=1e-6)


def test_swapping_metrics_preserves_p_values(counts):
    posts = counts(LIKES, COMMENTS)
    swapped = inference.relationship_tests(posts, "comments", "likes")
    original = inference.relationship_tests(posts)
    assert_rows_equal(
        swapped.select("test", "p_value"), original.select("test", "p_value")
    )


def test_student_t_p_value_for_small_and_large_degrees_of_freedom(table):
    cases = [
        (2.0, 1.0, 1 - 2 * math.atan(2) / math.pi),
        (-2.0, 2.0, 1 - 2 / math.sqrt(6)),
        (0.0, 30.0, 1.0),
        (5.0, 1e12, math.erfc(5 / math.sqrt(2))),
    ]
    df = table(
        "t double, dof double", [*cases, (5.0, 1e6), (5.0, 1e6 + 1), (None, 3.0)]
    )
    p_values = [
        p
        for (p,) in df.select(
            student_t_two_sided_p_value(F.col("t"), F.col("dof"))
        ).collect()
    ]
    assert p_values[:4] == pytest.approx([p for _, _, p in cases], rel=1e-9, abs=0)
    assert p_values[4] == pytest.approx(p_values[5], rel=1e-7, abs=0)
    assert p_values[6] is None


def test_perfect_correlation_and_constant_difference(counts):
    results = collect_by_test(
        inference.relationship_tests(counts([1, 4, 9, 11], [3, 6, 11, 13]))
    )
    assert results["correlation"][3:] == (1.0, None, 2.0, 0.0, True)
    assert results["paired"][3:] == (-2.0, None, 3.0, None, None)


def test_constant_columns_yield_null_statistics_across_partitions(counts):
    results = inference.relationship_tests(counts([1] * 147, [3] * 147).repartition(3))
    assert_rows_equal(
        results.select("test", "estimate", "t_stat", "dof", "p_value"),
        [
            ("correlation", None, None, 145.0, None),
            ("paired", -2.0, None, 146.0, None),
            ("student", -2.0, None, 292.0, None),
            ("welch", -2.0, None, None, None),
        ],
    )


def test_incomplete_pairs_are_dropped_and_correlation_test_needs_three_pairs(counts):
    results = collect_by_test(
        inference.relationship_tests(counts([1, 2, None, 9], [1, 5, 7, None]))
    )
    assert results["correlation"][1:] == (2, 2, 1.0, None, None, None, None)
    assert results["paired"].dof == 1


def test_rank_correlations_match_brute_force(counts):
    rng = np.random.default_rng(5)
    x = rng.geometric(0.2, 300)
    y = np.append(x[1:] // 2 + rng.geometric(0.05, 299) - 1, 2**40)
    signs_x = np.sign(x[:, None] - x)
    signs_y = np.sign(y[:, None] - y)
    kendall = (signs_x * signs_y).sum() / math.sqrt(
        np.abs(signs_x).sum() * np.abs(signs_y).sum()
    )
    spearman = pd.Series(x).rank().corr(pd.Series(y).rank())
    actual = nonparametric.rank_correlation(counts(x.tolist(), y.tolist()))
    assert_rows_equal(actual, [(300, spearman, kendall)])


def test_equal_counts_show_no_difference(counts):
    posts = counts([2, 2, 5], [2, 2, 5])
    assert_rows_equal(nonparametric.signed_rank_test(posts), [(0, 0.0, None, None)])
    assert_rows_equal(nonparametric.distribution_distance(posts), [(3, 0.0, 0, 1.0)])
    assert_rows_equal(nonparametric.paired_permutation_test(posts), [(3, 0.0, 1.0)])


def exact_permutation_p_value(differences):
    pmf = Counter({0: 1.0})
    for difference in differences:
        next_pmf = Counter()
        for total, probability in pmf.items():
            next_pmf[total + difference] += probability / 2
            next_pmf[total - difference] += probability / 2
        pmf = next_pmf
    return sum(p for total, p in pmf.items() if abs(total) >= abs(sum(differences)))


@pytest.mark.parametrize(
    "differences",
    [
        [1, 1, 2],
        [1] * 38 + [-1] * 26,
        [1] * 110 + [-1] * 90,
        [900, 3, 2] + [1] * 80 + [-2] * 37,
    ],
    ids=["few posts", "64 posts", "200 posts", "viral post"],
)
def test_permutation_p_value_is_close_to_exact_and_deterministic(counts, differences):
    posts = counts(
        [5 + difference for difference in differences], [5] * len(differences)
    )
    result = nonparametric.paired_permutation_test(posts).first()
    assert result.mean_diff == pytest.approx(np.mean(differences))
    assert result.p_value == pytest.approx(
        exact_permutation_p_value(differences), abs=0.02
    )
    assert nonparametric.paired_permutation_test(posts.repartition(3)).first() == result


@pytest.mark.parametrize("n", [3, 64, 65, 1000])
def test_binomial_quantiles_match_exact_cdf(table, n):
    trials = table("size bigint, n_posts bigint", [(1, n)])
    quantiles = (
        nonparametric._with_binomial_quantiles(trials, ["size"], 10_000, 0)
        .first()
        .quantiles
    )
    exact_cdf = np.cumsum(
        [math.comb(n, successes) / 2**n for successes in range(n + 1)]
    )
    assert np.allclose(
        np.bincount(quantiles, minlength=n + 1).cumsum() / 10_000, exact_cdf, atol=1e-4
    )


def test_negative_binomial_fit_avoids_collect_list_on_high_cardinality_input(spark):
    posts = spark.range(32_000).selectExpr("id AS likes")
    fitted = dispersion.fit_negative_binomial(posts, ["likes"])
    assert "collect_list" not in fitted._jdf.queryExecution().optimizedPlan().toString()
    shape = 1 / fitted.collect()[0].dispersion
    values = np.arange(32_000)
    mean_digamma_difference = np.mean(values[::-1] / (shape + values))
    assert mean_digamma_difference == pytest.approx(
        math.log1p(values.mean() / shape), rel=1e-8
    )
