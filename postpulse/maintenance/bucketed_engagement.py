"""Co-bucketed tables of posts and engagement counts that can be joined without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.engagement import (
    METRICS,
    deduplicate_reactions,
    like_and_comment_counts,
)
from postpulse.session import input_bytes, map_concurrently
from postpulse.storage.buckets import BucketedTables
from postpulse.storage.location import Location

_BYTES_PER_BUCKET = 256 << 20
_MIN_BUCKETS = 8

# Spark's default for spark.sql.sources.bucketing.maxBuckets.
_MAX_BUCKETS = 100_000


def estimate_bucket_count(posts: DataFrame) -> int:
    """Estimate the number of buckets needed for each to fit in a single task."""
    return min(max(input_bytes(posts) // _BYTES_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS)


class BucketedEngagement:
    """The `posts` and `counts` tables, co-bucketed by `post_id`.

    Post text is shuffled only once, on write, however often the counts are replaced or joined to
    it. Individual reactions are not stored, since a viral post would skew its bucket.
    """

    def __init__(self, folder: Location):
        self._tables = BucketedTables(folder)

    @classmethod
    def store(
        cls, folder: Location, posts: DataFrame, interactions: DataFrame, buckets: int
    ) -> "BucketedEngagement":
        """Write both tables, overwriting any existing versions."""
        tables = BucketedTables.create(folder, "post_id", buckets)
        instance = cls(folder)
        writes = (
            lambda: tables.write("posts", posts),
            lambda: instance.recount(interactions),
        )
        map_concurrently(folder.spark, lambda write: write(), writes)
        return instance

    def add_posts(self, posts: DataFrame) -> None:
        """Append posts with new ids. The anti join does not shuffle the existing posts."""
        existing_ids = self._tables.read("posts").select("post_id").hint("merge")
        self._tables.append("posts", posts.join(existing_ids, "post_id", "left_anti"))

    def recount(self, interactions: DataFrame) -> None:
        """Recompute and overwrite `counts` from the given interactions, leaving `posts` unchanged."""
        reactions = deduplicate_reactions(interactions, "post_id", "is_like")
        self._tables.write(
            "counts", reactions.groupBy("post_id").agg(*like_and_comment_counts())
        )

    def read(self) -> DataFrame:
        """Return every post with `likes`, `comments` and `engagement`, via a bucketed merge join."""
        return (
            self._tables.read("posts")
            .join(self._tables.read("counts").hint("merge"), "post_id", "left")
            .fillna(0, list(METRICS))
            .withColumn("engagement", F.col("likes") + F.col("comments"))
        )
