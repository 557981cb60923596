"""Backfills that replay stored tables through a streaming job in batches until fully processed.

Rerunning with the same `output_dir` resumes where the previous run stopped. To process a live
folder instead, pass the same job a stream from `postpulse.streaming.sources.read_stream`.
"""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.bursts import MIN_RATE, WINDOW_MINUTES, BurstRule
from postpulse.operators.engagement import materialise_reactions
from postpulse.plans.prediction.training import MODEL_FILE, load_or_train_model
from postpulse.sources.deliveries import ProcessedFileLog
from postpulse.sources.tables import Dataset
from postpulse.storage.workspace import resolve_output_folder
from postpulse.streaming.alerts import LikeAlerts
from postpulse.streaming.bursts import BurstAlerts
from postpulse.streaming.counts import HourlyCounts, LatestCounters, PostCounts
from postpulse.streaming.feed import FeedIngest
from postpulse.streaming.first_day import FirstDayCounts, union_posts_and_reactions
from postpulse.streaming.job import StreamJob
from postpulse.streaming.learning import (
    TRAINING_DAYS,
    ModelUpdater,
    build_arrival_events,
)
from postpulse.streaming.scoring import PostScorer
from postpulse.streaming.sources import (
    replay,
    replay_in_order,
    estimate_replay_partitions,
    estimate_replay_state_partitions,
)
from postpulse.streaming.statistics import LiveStatistics


def _run_backfill(job: StreamJob, dataset: Dataset, table: str) -> DataFrame:
    return _catch_up(job, replay(dataset, table, job.folder), dataset.read(table))


def _catch_up(job: StreamJob, stream: DataFrame, source_df: DataFrame) -> DataFrame:
    return job.catch_up(
        stream,
        estimate_replay_partitions(source_df),
        estimate_replay_state_partitions(source_df),
    )


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest collector lines as posts and interactions, quarantining invalid lines."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _run_backfill(FeedIngest(folder), dataset, "feed_lines")


def stream_post_engagement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain like and comment counts per post, handling late and duplicate interactions."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _run_backfill(PostCounts(folder, dataset.posts), dataset, "interactions")


def stream_engagement_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update means, standard deviations, correlation and outlier count as engagement changes."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _run_backfill(LiveStatistics(folder, dataset.posts), dataset, "interactions")


def stream_hourly_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count likes and comments per event-time hour, and those that arrived over a day late."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _run_backfill(HourlyCounts(folder), dataset, "interactions")


def stream_like_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise one alert per post as soon as it reaches 4 likes."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _run_backfill(LikeAlerts(folder, dataset.posts), dataset, "interactions")


def stream_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_rate: int = MIN_RATE,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Open an alert when a post receives a burst of reactions, and close it when the burst ends."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    job = BurstAlerts(folder, dataset.posts, BurstRule(min_rate, window_minutes))
    return _run_backfill(job, dataset, "interactions")


def stream_first_day_engagement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine post and interaction streams to count engagement in each post's first 24 hours."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    stream = union_posts_and_reactions(
        replay(dataset, "posts", folder), replay(dataset, "interactions", folder)
    )
    return _catch_up(FirstDayCounts(folder), stream, dataset.interactions)


def stream_latest_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each polled post's latest counters from out-of-order readings."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return _run_backfill(LatestCounters(folder), dataset, "counter_readings")


def stream_score_new_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_file: str | None = None,
) -> DataFrame:
    """Predict each new post's popularity as it arrives, from a saved model and author history.

    Without `model_file`, the first run trains and saves a model that later runs reuse.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    if model_file is None and (folder / MODEL_FILE).exists():
        model_file = (folder / MODEL_FILE).path
    reactions = materialise_reactions(dataset.interactions)
    model = load_or_train_model(dataset.posts, reactions, folder, model_file)
    return _run_backfill(
        PostScorer(folder, model, dataset.posts, reactions), dataset, "new_posts"
    )


def stream_model_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    updates: int = 4,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Retrain the model as engagement arrives, and evaluate it on subsequent posts.

    History is replayed in arrival order, split into `updates` batches. Each batch produces one row
    and retrains on posts from the last `training_days`. The final model is also written to
    `model.json`, which records that its target is popularity within a post's first day.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    updater = ModelUpdater(folder, training_days)
    tables = ("posts", "interactions")
    for new_dfs in ProcessedFileLog(folder).new_rows(dataset, *tables):
        events = build_arrival_events(*new_dfs)
        fingerprint = dataset.fingerprint(*tables)
        for stream in replay_in_order(
            events, fingerprint, "arrived_at", folder, updates
        ):
            _catch_up(updater, stream, events)
    if model := updater.model:
        model.save(folder / MODEL_FILE)
    return updater.result()
