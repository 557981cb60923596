"""Derived input tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.periods import explode_all_time_and_month
from postpulse.operators.engagement import post_engagement
from postpulse.operators.examples import build_examples
from postpulse.sources.tables import Dataset
from postpulse.storage.workspace import materialize


def read_counts(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> DataFrame:
    """Return each post's ID, author, creation time, `likes`, `comments` and `engagement`.

    If `kind` is set, other interaction kinds are filtered out at the scan.
    """
    dataset = Dataset(spark, data_dir)
    interactions = (
        dataset.interactions.filter(F.col("kind") == kind)
        if kind
        else dataset.interactions
    )
    return post_engagement(dataset.posts.drop("content"), interactions)


def read_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `read_counts` exploded into two `period` rows per post: 'all' and its month."""
    return read_counts(spark, data_dir).withColumn(
        "period", explode_all_time_and_month("created_at")
    )


def read_examples(
    spark: SparkSession, data_dir: str, include_activity: bool = False
) -> DataFrame:
    """Return each post's features, counts, label and split, materialised for reuse."""
    dataset = Dataset(spark, data_dir)
    return materialize(
        build_examples(dataset.posts, dataset.interactions, include_activity)
    )
