"""Relationships between likes and comments per post. Per-period results are overall and monthly."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.periods import week_start
from postpulse.operators import descriptive, inference, nonparametric
from postpulse.plans.inputs import read_counts, read_counts_by_period


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between likes and comments."""
    return inference.pair_moments(read_counts(spark, data_dir)).select("n", "r")


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether likes and comments are correlated."""
    return inference.correlation_test(read_counts(spark, data_dir))


def paired_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired test of the mean difference between likes and comments per post."""
    return inference.paired_difference_test(read_counts(spark, data_dir))


def two_sample_test(
    spark: SparkSession, data_dir: str, equal_variance: bool = True
) -> DataFrame:
    """Test whether likes and comments have the same mean, treating them as independent samples."""
    return inference.two_sample_test(
        read_counts(spark, data_dir), equal_variance=equal_variance
    )


def relationship_tests_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the correlation and difference tests for each week, with a Bonferroni correction."""
    weekly_counts = read_counts(spark, data_dir).withColumn(
        "week_start", week_start("created_at")
    )
    tests = inference.relationship_tests(weekly_counts, by=["week_start"])
    return inference.with_bonferroni(tests).drop("n_dropped")


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of likes and comments, which is robust to viral outliers."""
    return nonparametric.rank_correlation(
        read_counts_by_period(spark, data_dir), by=["period"]
    )


def signed_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare likes and comments with a signed-rank test, which does not assume normality."""
    return nonparametric.signed_rank_test(
        read_counts_by_period(spark, data_dir), by=["period"]
    )


def paired_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired permutation test of the mean difference between likes and comments."""
    counts = read_counts_by_period(spark, data_dir)
    return nonparametric.paired_permutation_test(counts, by=["period"])


def distribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between the distributions of likes and comments."""
    return nonparametric.distribution_distance(
        read_counts_by_period(spark, data_dir), by=["period"]
    )


def likes_comments_joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate posts by likes and comments, with expected frequencies under independence."""
    return descriptive.joint_distribution(read_counts(spark, data_dir))
