"""Jobs that detect outlier posts and measure their effect on engagement statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import outliers
from postpulse.operators.outliers import FENCE_FACTOR, LIKE_CUTOFF
from postpulse.plans.inputs import read_counts


def iqr_outliers(
    spark: SparkSession, data_dir: str, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Return posts whose likes or comments fall outside the IQR fences."""
    return outliers.iqr_outliers(read_counts(spark, data_dir), factor=factor)


def author_relative_outliers(
    spark: SparkSession, data_dir: str, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Return posts whose likes or comments fall outside their author's IQR fences."""
    posts_with_author = read_counts(spark, data_dir).filter(F.isnotnull("user_id"))
    return outliers.iqr_outliers(
        posts_with_author, by=["user_id"], factor=factor
    ).selectExpr(
        "post_id",
        "metric",
        "user_id",
        "value",
        "lower_fence",
        "upper_fence",
        "if(value < lower_fence, 'low', 'high') AS side",
    )


def threshold_outliers(
    spark: SparkSession, data_dir: str, at_least: int = LIKE_CUTOFF
) -> DataFrame:
    """Return posts whose like count is at or above a fixed threshold."""
    return outliers.threshold_outliers(read_counts(spark, data_dir), at_least=at_least)


def outlier_extremity(
    spark: SparkSession,
    data_dir: str,
    metric: str = "likes",
    at_least: int = LIKE_CUTOFF,
) -> DataFrame:
    """Return posts at or above a threshold for `metric`, with their empirical CDF values."""
    outliers_df = outliers.outlier_extremity(
        read_counts(spark, data_dir), metric, at_least
    )
    return outliers_df.drop("n_posts_above")


def like_outlier_extremity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts with 4 or more likes and their positions in the distribution's upper tail."""
    outliers_df = outliers.outlier_extremity(read_counts(spark, data_dir))
    return outliers_df.withColumnRenamed("value", "likes")


def outlier_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure outlier influence on like and comment means, standard deviations and correlation."""
    return outliers.outlier_influence(read_counts(spark, data_dir))


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim outliers until none remain, so extreme outliers cannot mask smaller ones."""
    return outliers.trim_outliers(read_counts(spark, data_dir))
