"""Streaming like and comment counts: per post, per hour, and from polled counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.periods import truncate_to_hour
from postpulse.functions.posts import is_late
from postpulse.operators.counters import latest_counters
from postpulse.operators.engagement import (
    deduplicate_reactions,
    like_and_comment_counts,
)
from postpulse.operators.outliers import LIKE_CUTOFF
from postpulse.storage.batches import MergeTable, last_write_wins
from postpulse.storage.clustering import build_lookup_table, build_key_range_filter
from postpulse.storage.location import Location
from postpulse.streaming.job import StreamJob


class PostCounts(StreamJob):
    """Count streamed reactions for each of the static `posts`, omitting posts that have none."""

    _SCHEMA = (
        "post_id bigint, user_id bigint, likes bigint, comments bigint, engagement bigint, "
        "first_ts timestamp_ntz, last_ts timestamp_ntz"
    )

    def __init__(self, folder: Location, posts: DataFrame):
        super().__init__(folder)
        self._authors = build_lookup_table(posts.select("post_id", "user_id"))
        self._table = MergeTable(
            folder / "post_counts", self._SCHEMA, last_write_wins("post_id")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_reactions(stream, "post_id", "is_like", "ts")
            .groupBy("post_id")
            .agg(
                *like_and_comment_counts(),
                F.count("*").alias("engagement"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        authors = self._authors.filter(build_key_range_filter(batch, "post_id"))
        self._table.merge(batch_id, batch.join(authors, "post_id"))

    def result(self) -> DataFrame:
        return self._table.read()


class HourlyCounts(StreamJob):
    """Count streamed reactions per event-time hour. Late-arriving rows update earlier counts."""

    _SCHEMA = "hour_start timestamp_ntz, likes bigint, comments bigint, n_late bigint"

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._table = MergeTable(
            folder / "hours", self._SCHEMA, last_write_wins("hour_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_reactions(stream, "is_like", "ts", "collected_at")
            .groupBy(truncate_to_hour("ts").alias("hour_start"))
            .agg(*like_and_comment_counts(), F.count_if(is_late()).alias("n_late"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_id, batch)

    def result(self) -> DataFrame:
        return self._table.read()


class LatestCounters(StreamJob):
    """Maintain the latest counter reading per post from a stream that may be out of order.

    The overall latest reading can be derived from each batch's latest reading, so the output table
    is the only state needed.
    """

    _SCHEMA = (
        "post_id bigint, reading_id bigint, read_at timestamp_ntz, likes bigint, comments bigint, "
        "like_outlier boolean"
    )

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._table = MergeTable(
            folder / "latest_counters", self._SCHEMA, latest_counters
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        latest_readings = latest_counters(batch).withColumn(
            "like_outlier", F.col("likes") >= LIKE_CUTOFF
        )
        self._table.merge(batch_id, latest_readings)

    def result(self) -> DataFrame:
        return self._table.read()
