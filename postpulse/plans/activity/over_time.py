"""Jobs that analyse engagement over time."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import cubes, sketches, survival, trends
from postpulse.operators.outliers import LIKE_CUTOFF
from postpulse.plans.inputs import read_counts
from postpulse.sources.tables import Dataset
from postpulse.storage.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)


def daily_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily posts, likes and comments, with a seven-day moving average of engagement."""
    dataset = Dataset(spark, data_dir)
    return trends.daily_trend(dataset.posts, dataset.interactions)


def engagement_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of reactions by post age, to show when counts stabilise."""
    dataset = Dataset(spark, data_dir)
    return trends.age_curve(dataset.posts, dataset.interactions)


@scratch_scope()
def time_to_like_cutoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at_least: int = LIKE_CUTOFF,
) -> DataFrame:
    """Estimate the time to reach the like outlier threshold by length band, with right-censoring.

    Writes `curves` (Kaplan-Meier) and `band_tests` (one-vs-rest log-rank), and returns `curves`.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    risk_table = materialize(
        survival.build_risk_table_by_length(
            dataset.posts, dataset.interactions, at_least
        )
    )
    tables = {
        "curves": survival.kaplan_meier(risk_table, "length_band"),
        "band_tests": survival.log_rank_test(risk_table, "length_band"),
    }
    return folder.write_tables(tables)["curves"]


def engagement_cube(
    spark: SparkSession, data_dir: str, rollup: bool = False
) -> DataFrame:
    """Count reactions and their posts and actors by month, length and kind, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return cubes.engagement_cube(dataset.posts, dataset.interactions, rollup)


def top_posts_by_week(
    spark: SparkSession, data_dir: str, k: int = trends.NUM_TOP_POSTS
) -> DataFrame:
    """Return each week's top `k` posts by engagement."""
    return trends.top_posts_by_week(read_counts(spark, data_dir), k)


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reacting users per date over rolling 1-, 7- and 30-day windows."""
    return sketches.rolling_active_users(Dataset(spark, data_dir).interactions)
