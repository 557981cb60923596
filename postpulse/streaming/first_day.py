"""Join post and interaction streams to count engagement in each post's first 24 hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numeric import zero_if_null
from postpulse.functions.posts import in_first_day
from postpulse.operators.engagement import (
    METRICS,
    deduplicate_reactions,
    like_and_comment_counts,
)
from postpulse.operators.relational import union_all
from postpulse.storage.batches import MergeTable
from postpulse.storage.location import Location
from postpulse.streaming.job import StreamJob
from postpulse.streaming.matching import ReactionMatcher

_POST_SCHEMA = "post_id bigint, created_at timestamp_ntz"
_REACTION_SCHEMA = (
    "post_id bigint, interaction_id bigint, is_like boolean, ts timestamp_ntz"
)
_COUNTS_SCHEMA = (
    "post_id bigint, created_at timestamp_ntz, likes bigint, comments bigint, "
    "first_reaction_at timestamp_ntz"
)


def union_posts_and_reactions(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Build the input stream for `FirstDayCounts`. Only post rows have a non-null `created_at`."""
    reactions = deduplicate_reactions(interactions, "post_id", "is_like", "ts")
    return union_all([posts.select("post_id", "created_at"), reactions])


def _aggregate_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("post_id").agg(
        F.max("created_at").alias("created_at"),
        *[zero_if_null(F.sum(metric)).alias(metric) for metric in METRICS],
        F.min("first_reaction_at").alias("first_reaction_at"),
    )


class FirstDayCounts(StreamJob):
    """Count likes and comments in each post's first 24 hours, from `union_posts_and_reactions`.

    A reaction that arrives before its post is counted in the batch containing the post.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._matcher = ReactionMatcher(folder / "seen", _POST_SCHEMA, _REACTION_SCHEMA)
        self._counts = MergeTable(
            folder / "first_day_counts", _COUNTS_SCHEMA, _aggregate_increments
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # A materialized batch stores posts and reactions in separate files. Spark can skip files
        # using a boolean predicate, but not a timestamp_ntz predicate.
        return stream.withColumn("is_post", F.isnotnull("created_at"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        prepared_batch = batch if "is_post" in batch.columns else self.prepare(batch)
        posts = prepared_batch.filter("is_post").select("post_id", "created_at")
        reactions = prepared_batch.filter("NOT is_post").drop("created_at", "is_post")
        increments = (
            self._matcher.match(posts, reactions, batch_id)
            .filter(in_first_day())
            .groupBy("post_id")
            .agg(*like_and_comment_counts(), F.min("ts").alias("first_reaction_at"))
        )
        self._counts.merge(batch_id, union_all([posts, increments]))

    def result(self) -> DataFrame:
        return self._counts.read()
