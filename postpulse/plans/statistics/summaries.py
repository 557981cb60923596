"""Descriptive statistics for likes and comments per post. Posts with none count as zero."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.periods import explode_time_grains
from postpulse.operators import descriptive, dispersion
from postpulse.operators.engagement import METRICS
from postpulse.operators.relational import union_all, fill_missing_keys
from postpulse.plans.inputs import read_counts, read_counts_by_period

CENTRE_AND_SPREAD_COLUMNS = (
    "n_posts",
    "mean",
    "median",
    "mode",
    "q1",
    "q3",
    "iqr",
    "stddev",
    "min_value",
    "max_value",
)


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes, comments and total engagement of every post."""
    return read_counts(spark, data_dir).drop("created_at")


def likes_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes of every post."""
    return read_counts(spark, data_dir, "like").select("post_id", "likes")


def comments_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments of every post."""
    return read_counts(spark, data_dir, "comment").select("post_id", "comments")


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute and relative frequencies of like and comment counts per post."""
    return descriptive.distribution(read_counts(spark, data_dir))


def _select_statistics(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return descriptive.describe(read_counts(spark, data_dir)).selectExpr(
        "metric", *columns
    )


def engagement_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean likes and comments per post."""
    return _select_statistics(spark, data_dir, "mean")


def engagement_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median likes and comments per post."""
    return _select_statistics(spark, data_dir, "median")


def engagement_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of likes and comments per post, breaking ties by the smallest value."""
    return _select_statistics(spark, data_dir, "mode")


def engagement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact, linearly interpolated quartiles of likes and comments per post."""
    return _select_statistics(spark, data_dir, "q1", "median AS q2", "q3")


def engagement_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interquartile range of likes and comments per post."""
    return _select_statistics(spark, data_dir, "iqr")


def engagement_stddev(
    spark: SparkSession, data_dir: str, population: bool = False
) -> DataFrame:
    """Return the sample (default) or population standard deviation of likes and comments."""
    return _select_statistics(
        spark, data_dir, "population_stddev AS stddev" if population else "stddev"
    )


def engagement_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and range of likes and comments per post."""
    return _select_statistics(spark, data_dir, "min_value", "max_value", "value_range")


def engagement_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewness of likes and comments per post."""
    return _select_statistics(spark, data_dir, "skewness")


def engagement_summary_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for likes and comments per post, grouped by author."""
    posts_with_author = read_counts(spark, data_dir).filter(F.isnotnull("user_id"))
    return descriptive.describe(posts_with_author, by=["user_id"]).select(
        "user_id", "metric", *CENTRE_AND_SPREAD_COLUMNS, "population_stddev"
    )


def engagement_summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for likes and comments by publication day, week and month."""
    keys = ["grain", "period_start"]
    counts = read_counts(spark, data_dir).select(
        *METRICS, explode_time_grains("created_at")
    )
    return descriptive.describe(counts, by=keys).select(
        *keys, "metric", *CENTRE_AND_SPREAD_COLUMNS
    )


def compare_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the spread, concentration and symmetry of likes and comments by period."""
    return descriptive.compare_distributions(
        read_counts_by_period(spark, data_dir), by=["period"]
    )


def engagement_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of likes and comments across posts and across authors."""
    post_counts = read_counts(spark, data_dir)
    author_counts = (
        post_counts.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(*[F.sum(metric).alias(metric) for metric in METRICS])
    )
    counts_by_unit = {"post": post_counts, "author": author_counts}
    combined_counts = union_all(
        df.withColumn("unit", F.lit(unit)) for unit, df in counts_by_unit.items()
    )
    return fill_missing_keys(
        descriptive.concentration(combined_counts, by=["unit"]),
        {"unit": list(counts_by_unit), "metric": METRICS},
        zero=["n_units", "total"],
    )


def count_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a negative binomial distribution to likes and comments to measure overdispersion."""
    return dispersion.fit_negative_binomial(
        read_counts_by_period(spark, data_dir), by=["period"]
    )
