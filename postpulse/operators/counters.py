"""Like and comment counts for posts where only polled totals are collected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.engagement import METRICS
from postpulse.operators.relational import latest_per_key


def latest_counters(readings: DataFrame) -> DataFrame:
    """Return each post's latest reading, with null for counters that were hidden or failed to poll.

    Nulls are never forward-filled from older readings, since counters can also decrease.
    """
    latest = latest_per_key(readings, "post_id", ["read_at", "reading_id"])
    return latest.withColumns(
        {name: F.when(F.col(name) >= 0, F.col(name)) for name in METRICS}
    )


def get_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the distinct readings that have a negative counter."""
    return readings.filter((F.col("likes") < 0) | (F.col("comments") < 0)).distinct()


def count_null_counters(counters: DataFrame) -> DataFrame:
    """Return `n_unknown`, the number of posts with a null counter, per `metric`."""
    null_counts = counters.agg(
        *[F.count_if(F.isnull(name)).alias(name) for name in METRICS]
    )
    return null_counts.unpivot([], list(METRICS), "metric", "n_unknown")
