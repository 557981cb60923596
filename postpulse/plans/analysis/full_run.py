"""Statistics, relationship tests and popularity prediction in one resumable run."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.models.evaluation import METRIC_RATIOS
from postpulse.operators.descriptive import compare_summaries
from postpulse.operators.engagement import (
    REACTION_COLUMNS,
    deduplicate_reactions,
    with_counts,
)
from postpulse.plans.prediction.training import write_prediction_run
from postpulse.plans.statistics.reports import write_statistics, write_tests
from postpulse.sources.tables import Dataset
from postpulse.storage.batches import CommitLog
from postpulse.storage.location import Location
from postpulse.storage.workspace import resolve_output_folder

_log = logging.getLogger(__name__)


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the statistics, hypothesis test and prediction stages, and publish the key findings.

    Each input fingerprint gets its own directory under `runs`, containing `statistics`,
    `relationship`, `prediction` and the single-row `findings` table, which is returned. An
    interrupted run resumes from its first incomplete stage. Only completed runs are committed to
    `_published`, so readers never see a mix of results from different inputs.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    run_name = build_run_name(dataset, "posts", "interactions")
    findings = run_analysis(dataset.posts, dataset.interactions, folder / run_name)
    publish_run(folder, run_name)
    return findings


def build_run_name(dataset: Dataset, *tables: str) -> str:
    """Build the run's relative path from the current fingerprint of `tables`."""
    return f"runs/{dataset.fingerprint(*tables)}"


def publish_run(folder: Location, run_name: str) -> None:
    """Publish a completed run so that `get_published_run` returns it."""
    commit_log = CommitLog(folder / "_published")
    if commit_log.last_note() != {"run": run_name}:
        commit_log.record({"run": run_name})


def get_published_run(folder: Location) -> Location | None:
    """Return the location of the latest published run, or None if there is none."""
    metadata = CommitLog(folder / "_published").last_note()
    return folder / metadata["run"] if metadata else None


def run_analysis(posts: DataFrame, interactions: DataFrame, run: Location) -> DataFrame:
    """Run the stages not yet committed to the progress log of `run`, and return the findings."""
    post_metadata = posts.drop("content")
    read_reactions = (run / "reactions").read_table
    read_post_counts = (run / "statistics" / "post_counts").read_table
    stages = {
        "reactions": lambda dest: dest.write_table(
            deduplicate_reactions(interactions, *REACTION_COLUMNS)
        ),
        "statistics": lambda dest: write_statistics(
            with_counts(post_metadata, read_reactions()), dest
        ),
        "relationship": lambda dest: write_tests(read_post_counts(), dest),
        "prediction": lambda dest: write_prediction_run(posts, read_reactions(), dest),
        "findings": lambda dest: dest.write_table(_summarise_findings(run)),
    }
    progress_log = CommitLog(run / "_progress")
    for stage_name in list(stages)[progress_log.next_number() :]:
        _log.info("running stage %s", stage_name)
        stages[stage_name](run / stage_name)
        progress_log.record({"finished": stage_name})
    return (run / "findings").read_table()


def _summarise_findings(folder: Location) -> DataFrame:
    """Collect the stages' summary tables (seven rows in total) into one row of key metrics."""
    summary = (folder / "statistics" / "summary").read_table()
    by_metric = {row.metric: row for row in summary.collect()}
    by_test = {
        row.test: row
        for row in (folder / "relationship" / "tests").read_table().collect()
    }
    (model_metrics,) = (folder / "prediction" / "metrics").read_table().collect()

    def make_literal(
        name: str, value: float | None, data_type: str = "double"
    ) -> Column:
        return F.lit(value).cast(data_type).alias(name)

    return compare_summaries(summary).select(
        "n_posts",
        make_literal("stddev_likes", by_metric["likes"].stddev),
        make_literal("stddev_comments", by_metric["comments"].stddev),
        make_literal("n_like_outliers", by_metric["likes"].n_cutoff_outliers, "bigint"),
        "wider",
        "more_concentrated",
        "more_symmetric",
        make_literal("r", by_test["correlation"].estimate),
        make_literal("paired_p_value", by_test["paired"].p_value),
        make_literal("student_p_value", by_test["student"].p_value),
        *[make_literal(name, model_metrics[name]) for name in METRIC_RATIOS],
    )
