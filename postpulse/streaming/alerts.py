"""Alerts for posts whose like count reaches the outlier cutoff."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.outliers import LIKE_CUTOFF
from postpulse.session import cached
from postpulse.storage.batches import MergeTable, last_write_wins
from postpulse.storage.clustering import build_lookup_table, build_key_range_filter
from postpulse.storage.location import Location
from postpulse.streaming.job import StreamJob

_EARLIEST_LIKES_SCHEMA = (
    "post_id bigint, likes array<struct<ts: timestamp_ntz, interaction_id: bigint>>"
)
_ALERT_SCHEMA = "post_id bigint, user_id bigint, reached_at timestamp_ntz, within_first_hour boolean"


class LikeAlerts(StreamJob):
    """Consume interactions and emit one alert for each of the static `posts` reaching `cutoff` likes.

    State is bounded to the earliest `cutoff` likes per post. This also deduplicates likes without
    tracking every ID: a duplicate is either already in the state or sorts after the retained likes.
    A late-arriving like with an earlier event time moves the existing alert's `reached_at` earlier.
    """

    def __init__(self, folder: Location, posts: DataFrame, cutoff: int = LIKE_CUTOFF):
        super().__init__(folder)
        self._posts = build_lookup_table(
            posts.select("post_id", "user_id", "created_at")
        )
        self._cutoff = cutoff
        upsert = last_write_wins("post_id")
        self._earliest = MergeTable(
            folder / "earliest_likes", _EARLIEST_LIKES_SCHEMA, upsert
        )
        self._alerts = MergeTable(folder / "alerts", _ALERT_SCHEMA, upsert)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("kind") == "like").select(
            "post_id", "ts", "interaction_id"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Spark applies the rank limit before the shuffle, which limits skew from viral posts.
        post_window = Window.partitionBy("post_id").orderBy("ts", "interaction_id")
        new_likes = (
            batch.distinct()
            .withColumn("place", F.row_number().over(post_window))
            .filter(F.col("place") <= self._cutoff)
            .groupBy("post_id")
            .agg(F.collect_list(F.struct("ts", "interaction_id")).alias("arrived"))
        )
        existing_likes = self._earliest.read(before=batch_id, keys=batch)
        merged_likes = F.sort_array(
            F.coalesce(F.array_union("known", "arrived"), "arrived")
        )
        state_updates = (
            new_likes.join(
                existing_likes.withColumnRenamed("likes", "known"), "post_id", "left"
            )
            .withColumn("likes", F.slice(merged_likes, 1, self._cutoff))
            .filter(~F.col("likes").eqNullSafe(F.col("known")))
            .select("post_id", "likes")
        )
        within_first_hour = F.expr("reached_at < created_at + INTERVAL 1 HOUR")
        with cached(state_updates):
            posts_at_cutoff = state_updates.filter(F.size("likes") == self._cutoff)
            alerts = (
                posts_at_cutoff.join(
                    self._posts.filter(
                        build_key_range_filter(posts_at_cutoff, "post_id")
                    ),
                    "post_id",
                )
                .withColumn("reached_at", F.array_max("likes")["ts"])
                .withColumn("within_first_hour", within_first_hour)
            )
            self._earliest.merge(batch_id, state_updates)
            self._alerts.merge(batch_id, alerts)

    def result(self) -> DataFrame:
        return self._alerts.read()
