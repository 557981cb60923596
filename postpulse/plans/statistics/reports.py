"""Jobs that write reports on likes and comments from interaction events or polled counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import counters, descriptive, inference, outliers
from postpulse.operators.engagement import METRICS
from postpulse.operators.frequency import frequency_table
from postpulse.plans.inputs import read_counts
from postpulse.plans.statistics.summaries import CENTRE_AND_SPREAD_COLUMNS
from postpulse.sources.tables import Dataset
from postpulse.storage.location import Location
from postpulse.storage.workspace import resolve_output_folder

_SHAPE_AND_OUTLIER_COLUMNS = ("skewness", "n_fence_outliers", "n_cutoff_outliers")


def write_statistics(counts: DataFrame, folder: Location) -> DataFrame:
    """Write the per-post counts and their statistics report, and return the summary."""
    post_counts = (folder / "post_counts").write_table(counts)
    frequencies = (folder / "frequencies").write_table(
        descriptive.with_shares(frequency_table(post_counts, METRICS))
    )
    summary = descriptive.summarise_both_metrics(frequencies).select(
        "metric", *CENTRE_AND_SPREAD_COLUMNS, "value_range", *_SHAPE_AND_OUTLIER_COLUMNS
    )
    tables = {
        "fence_outliers": outliers.filter_outside_fences(
            post_counts, outliers.compute_fences(frequencies)
        ),
        "cutoff_outliers": outliers.threshold_outliers(post_counts),
        "summary": summary,
    }
    return folder.write_tables(tables)["summary"]


def write_tests(counts: DataFrame, folder: Location) -> DataFrame:
    """Write and return the results of the four hypothesis tests on likes and comments."""
    return (folder / "tests").write_table(
        inference.relationship_tests(counts).drop("n_dropped")
    )


def engagement_statistics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report descriptive statistics and outliers for likes and comments per post.

    Writes `post_counts`, `frequencies`, `fence_outliers`, `cutoff_outliers` and `summary`.
    Returns `summary`.
    """
    return write_statistics(
        read_counts(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def likes_comments_relationship_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test both the correlation of likes and comments and the difference of their means.

    Both are needed because correlated counts can still have different means. Writes and
    returns `tests`.
    """
    return write_tests(
        read_counts(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def counter_statistics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise likes and comments from each post's latest polled counters, ignoring nulls.

    Writes `failed_readings`, `latest_counts` and `summary`. Returns `summary`.
    """
    readings = Dataset(spark, data_dir).counter_readings
    folder = resolve_output_folder(spark, output_dir)
    tables = {
        "failed_readings": counters.get_invalid_readings(readings),
        "latest_counts": counters.latest_counters(readings),
    }
    latest_counts = folder.write_tables(tables)["latest_counts"]
    summary = (
        descriptive.summarise_both_metrics(frequency_table(latest_counts, METRICS))
        .join(F.broadcast(counters.count_null_counters(latest_counts)), "metric")
        .select(
            "metric",
            "n_unknown",
            *CENTRE_AND_SPREAD_COLUMNS,
            *_SHAPE_AND_OUTLIER_COLUMNS
        )
    )
    return (folder / "summary").write_table(summary)


def counter_relationship_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the relationship tests on polled posts with non-null like and comment counters.

    Writes and returns `tests`.
    """
    latest_counts = counters.latest_counters(Dataset(spark, data_dir).counter_readings)
    tests = inference.relationship_tests(latest_counts)
    return (resolve_output_folder(spark, output_dir) / "tests").write_table(tests)
