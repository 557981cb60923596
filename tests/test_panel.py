"""Pooled, between-group and within-group slopes match ordinary least squares (OLS)."""

import numpy as np
import pytest

from postpulse.operators.panel import grouped_slopes
from tests.support.compare import assert_rows_equal
from tests.support.scans import count_shuffled_rows


@pytest.fixture
def slopes(table):
    schema = "author bigint, x double, y double"
    return lambda rows: grouped_slopes(table(schema, rows), "author", "x", "y")


def fit_with_clustered_errors(design, y, authors):
    """Return the first OLS coefficient and its cluster-robust (sandwich) standard error."""
    xtx_inv = np.linalg.inv(design.T @ design)
    coefficients = xtx_inv @ design.T @ y
    scores = design * (y - design @ coefficients)[:, None]
    cluster_scores = np.array(
        [scores[authors == author].sum(axis=0) for author in np.unique(authors)]
    )
    covariance = (
        xtx_inv
        @ cluster_scores.T
        @ cluster_scores
        @ xtx_inv
        * len(cluster_scores)
        / (len(cluster_scores) - 1)
    )
    return float(coefficients[0]), float(np.sqrt(covariance[0, 0]))


def test_slopes_and_standard_errors_match_ols_with_author_dummies(slopes):
    rng = np.random.default_rng(0)
    authors = np.repeat(np.arange(12), rng.integers(2, 30, 12))
    x = rng.normal(authors)
    y = rng.normal(3 * authors - x, 1 + authors / 4)
    dummies = (authors[:, None] == np.arange(12)).astype(float)
    projection = dummies @ np.linalg.pinv(dummies)
    ones = np.ones(len(x))
    fits = {
        "pooled": fit_with_clustered_errors(np.column_stack([x, ones]), y, authors),
        "between": fit_with_clustered_errors(
            np.column_stack([projection @ x, ones]), projection @ y, authors
        ),
        "within": fit_with_clustered_errors(np.column_stack([x, dummies]), y, authors),
    }
    assert fits["within"][0] < 0 < fits["pooled"][0]
    actual = slopes(zip(authors.tolist(), x.tolist(), y.tolist()))
    assert_rows_equal(actual, [(name, 12, len(x), *fit) for name, fit in fits.items()])


def test_nulls_are_ignored_and_single_author_has_slope_but_no_standard_error(slopes):
    rows = [
        (1, 0.1, 1.0),
        (1, 0.6, 2.0),
        (None, 5.0, 0.0),
        (2, None, 1.0),
        (3, 1.0, None),
    ]
    expected = [(name, 1, 2, 2.0, None) for name in ("pooled", "within")]
    assert_rows_equal(slopes(rows), [*expected, ("between", 1, 2, None, None)])


def test_constant_predictor_has_null_slope(slopes):
    rows = [(n % 3, 0.1, float(n)) for n in range(20)]
    expected = [(name, 3, 20, None, None) for name in ("pooled", "between")]
    assert_rows_equal(slopes(rows), [*expected, ("within", 0, 0, None, None)])


def test_skewed_author_is_aggregated_before_shuffle(spark):
    df = spark.range(200_000).selectExpr(
        "least(id, 5) AS author", "id % 7 AS x", "id % 14 AS y"
    )
    assert (
        count_shuffled_rows(
            spark, lambda: grouped_slopes(df, "author", "x", "y").collect()
        )
        < 200
    )
