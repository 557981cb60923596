"""Tests for descriptive statistics and outlier detection on small tables with known results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.operators import descriptive, outliers
from postpulse.operators.dispersion import fit_negative_binomial
from postpulse.operators.frequency import frequency_table, quantile
from postpulse.plans.statistics.reports import engagement_statistics_report
from tests.support.compare import assert_matches_definition, assert_rows_equal
from tests.support.datasets import COMMENTS, LIKES


def test_describe_computes_central_tendency_dispersion_and_skewness(counts):
    stats_df = descriptive.describe(counts(LIKES, COMMENTS).repartition(5))
    summary_df = stats_df.select(
        "metric", "mean", "median", "mode", "q1", "q3", "value_range"
    )
    assert_rows_equal(
        summary_df,
        [
            ("likes", 32 / 14, 2.0, 2, 2.0, 2.75, 5),
            ("comments", 33 / 14, 2.5, 3, 2.0, 3.0, 3),
        ],
    )
    assert_rows_equal(
        stats_df.select("metric", "stddev", "population_stddev", "skewness"),
        [
            ("likes", 1.325987, 1.277753, 0.482152),
            ("comments", 0.928783, 0.894997, -0.164701),
        ],
        abs_tol=1e-6,
    )


def test_compares_distributions_by_spread_concentration_and_symmetry(counts):
    comparison_df = descriptive.compare_distributions(counts(LIKES, COMMENTS))
    assert_rows_equal(
        comparison_df,
        [(14, 2, -0.25, 1.427661, "likes", "comments", "comments")],
        abs_tol=1e-6,
    )


def test_mirrored_distributions_tie(counts):
    likes = [0, 0, 1, 3, 7, 7, 20]
    comparison_df = descriptive.compare_distributions(
        counts(likes, [1000 - n for n in likes])
    )
    assert_rows_equal(
        comparison_df.select("wider", "more_concentrated", "more_symmetric"),
        [("tie",) * 3],
    )


def test_describe_handles_single_values_constants_and_nulls(counts):
    stats_df = descriptive.describe(counts([5, None, None], [2, 2, 2]))
    assert_rows_equal(
        stats_df.select(
            "metric", "n_posts", "iqr", "stddev", "skewness", "n_fence_outliers"
        ),
        [("likes", 1, 0.0, None, None, 0), ("comments", 3, 0.0, 0.0, None, 0)],
    )


def test_mode_breaks_ties_by_smallest_value(counts):
    stats_df = descriptive.describe(counts([3, 3, 1, 1, 2], [0] * 5), ["likes"])
    assert stats_df.first()["mode"] == 1


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("many_values", [False, True])
def test_quantiles_of_doubles_match_numpy(table, many_values):
    values = np.random.default_rng(1).normal(size=3001).round(3)
    probabilities = [0, 0.07, 0.25, 0.5, 0.9, 0.999, 1]
    df = table("x double", [(value,) for value in values])
    quantiles_df = frequency_table(df, ["x"], many_values=many_values).agg(
        *map(quantile, probabilities)
    )
    assert_rows_equal(quantiles_df, [np.quantile(values, probabilities).tolist()])


def test_quantile_at_integer_rank_is_exact(spark):
    assert (
        frequency_table(spark.range(101), ["id"]).agg(quantile(0.29)).first()[0] == 29
    )


def test_detects_iqr_and_threshold_outliers(counts):
    posts_df = counts(LIKES, COMMENTS)
    assert_rows_equal(
        outliers.iqr_outliers(posts_df),
        [
            (post_id, "likes", LIKES[post_id - 1], 0.875, 3.875)
            for post_id in (1, 12, 13, 14)
        ],
    )
    assert_rows_equal(
        outliers.threshold_outliers(posts_df), [(12, 4), (13, 4), (14, 5)]
    )


def test_iqr_outliers_handles_null_group_key(counts):
    posts_df = counts(LIKES, COMMENTS).withColumn("team", F.lit(None).cast("string"))
    assert outliers.iqr_outliers(posts_df, by=["team"]).count() == 4


def test_trimming_keeps_values_at_exactly_three_sigma(counts):
    boundary_values = [0, 6] + [3] * 17
    masked_outlier_values = [1] * 17 + [50, 5000]
    trimmed_df = outliers.trim_outliers(counts(boundary_values, masked_outlier_values))
    assert_rows_equal(
        trimmed_df,
        [("likes", 0, 0, 19, 3.0, 1.0, 6), ("comments", 2, 2, 17, 1.0, 0.0, 1)],
    )


def test_gini_matches_pairwise_mean_difference_formula(counts):
    values = np.array(LIKES)
    expected = np.abs(values[:, None] - values).sum() / (2 * len(values) * values.sum())
    gini_df = descriptive.concentration(counts(LIKES, [0] * len(LIKES))).select(
        "metric", "gini"
    )
    assert_rows_equal(gini_df, [("likes", expected), ("comments", None)])


def test_negative_binomial_recovers_dispersion_and_handles_all_zeros(counts):
    likes = np.random.default_rng(3).negative_binomial(2, 0.25, 20_000).tolist()
    fits = {
        row.metric: row
        for row in fit_negative_binomial(counts(likes, [0] * 20_000)).collect()
    }
    assert fits["likes"].dispersion == pytest.approx(0.5, rel=0.05)
    assert fits["comments"][1:] == (20_000, 0, 0, 0, 1, 1)


def test_report_rerun_overwrites_all_tables(spark, sample_dir, awkward_dir, folder):
    for data_dir in (sample_dir, awkward_dir):
        engagement_statistics_report(spark, data_dir, folder.path)
    for table_name, extra_columns, definition_name in [
        ("post_counts", ["created_at"], "post_engagement"),
        ("frequencies", ["n_at_most", "n_total"], "engagement_distribution"),
        ("fence_outliers", [], "iqr_outliers"),
        ("cutoff_outliers", [], "threshold_outliers"),
    ]:
        assert_matches_definition(
            (folder / table_name).read_table().drop(*extra_columns),
            definition_name,
            awkward_dir,
        )
