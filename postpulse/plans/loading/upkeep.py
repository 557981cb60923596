"""Incremental table maintenance. Rerunning a job resumes from the state in its output directory."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.maintenance.bucketed_engagement import (
    BucketedEngagement,
    estimate_bucket_count,
)
from postpulse.maintenance.engagement_table import EngagementTable
from postpulse.maintenance.history_table import HistoryTable, get_posts_to_recompute
from postpulse.maintenance.post_table import PostTable
from postpulse.maintenance.windows import DEFAULT_NUM_BATCHES, split_into_time_windows
from postpulse.sources.deliveries import ProcessedFileLog
from postpulse.sources.tables import Dataset
from postpulse.storage.workspace import resolve_output_folder, scratch_scope


def merge_post_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Merge updates, deletes and late-arriving inserts, and return the current posts.

    Maintains `current_posts`. Each batch of revisions is committed atomically.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "current_posts"
    table = PostTable(folder)
    file_log = ProcessedFileLog(folder)
    for _ in file_log.new_rows(dataset, "posts"):
        table.start_from(dataset.posts)
    for (revisions,) in file_log.new_rows(dataset, "post_revisions"):
        for window in split_into_time_windows(revisions, "revised_at", batches):
            table.merge(revisions.filter(window.holds("revised_at")))
    return table.read()


def refresh_engagement_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update per-post counts with new interactions, including late-arriving ones.

    Maintains `engagement`, which tracks the input files already processed. Later runs read only
    unprocessed files, regardless of the timestamps they contain.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "engagement"
    table = EngagementTable(folder)
    for posts, interactions in ProcessedFileLog(folder).new_rows(
        dataset, "posts", "interactions"
    ):
        table.refresh(posts, interactions, batches)
    return table.read()


@scratch_scope()
def repair_prior_engagement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct author histories that were undercounted at publication, and return the corrections.

    Maintains `author_history`: each post's point-in-time value at publication, followed by
    corrections for late-arriving interactions that had already occurred by then. Later runs
    recompute only the authors affected by new input files.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "author_history"
    table = HistoryTable(folder)
    file_log = ProcessedFileLog(folder)
    for new_inputs in file_log.new_rows(dataset, "posts", "interactions"):
        posts = (
            dataset.posts
            if file_log.is_empty()
            else get_posts_to_recompute(dataset.posts, *new_inputs)
        )
        table.update(posts, dataset.interactions)
    return table.corrections()


def bucketed_post_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write posts and their counts as co-bucketed tables, and join them without a shuffle.

    Writes `posts` and `counts`. The number of `buckets` is fixed on the first run, and defaults to
    an estimate based on the size of the posts table.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    buckets = buckets or estimate_bucket_count(dataset.posts)
    bucketed_tables = BucketedEngagement.store(
        folder, dataset.posts, dataset.interactions, buckets
    )
    return bucketed_tables.read().select(
        "post_id", "user_id", "likes", "comments", "engagement"
    )
