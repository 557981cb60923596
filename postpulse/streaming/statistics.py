"""Live statistics of likes and comments per post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.periods import explode_all_time_and_month
from postpulse.operators import moments
from postpulse.operators.engagement import (
    METRICS,
    deduplicate_reactions,
    like_and_comment_counts,
)
from postpulse.operators.relational import union_all
from postpulse.session import cached
from postpulse.storage.batches import BatchStore, MergeTable, last_write_wins
from postpulse.storage.clustering import build_lookup_table, build_key_range_filter
from postpulse.storage.location import Location
from postpulse.streaming.job import StreamJob


class LiveStatistics(StreamJob):
    """Maintain all-time and monthly statistics for the static `posts` from an interaction stream.

    Statistics are derived from running moment sums per period. Each batch subtracts the old counts
    of changed posts and adds the new ones, so unchanged posts are never re-aggregated.
    """

    def __init__(self, folder: Location, posts: DataFrame):
        super().__init__(folder)
        self._posts = build_lookup_table(posts.select("post_id", "created_at"))
        self._counts = MergeTable(
            folder / "post_counts",
            "post_id bigint, likes bigint, comments bigint",
            last_write_wins("post_id"),
        )
        schema = f"period string, {moments.STATISTICS_SCHEMA}"
        self._published = BatchStore(folder / "published", {"statistics": schema})

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_reactions(stream, "post_id", "is_like")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        old_cols = {m: f"old_{m}" for m in METRICS}
        increments = batch.groupBy("post_id").agg(*like_and_comment_counts())
        previous_counts = self._counts.read(before=batch_id, keys=batch)
        updated_counts = (
            increments.join(
                previous_counts.withColumnsRenamed(old_cols), "post_id", "left"
            )
            .fillna(0)
            .withColumns({m: F.col(m) + F.col(old_cols[m]) for m in METRICS})
            .join(
                self._posts.filter(build_key_range_filter(batch, "post_id")), "post_id"
            )
        )
        with cached(updated_counts):
            period = explode_all_time_and_month("created_at").alias("period")
            deltas = updated_counts.select(period, *moments.moment_deltas())
            statistics = moments.aggregate_moments(
                union_all([self._sums(batch_id), deltas]), ["period"]
            )
            self._counts.merge(batch_id, updated_counts)
            self._published.append(batch_id, {"statistics": statistics})

    def result(self) -> DataFrame:
        return moments.aggregate_moments(self._sums(), ["period"]).drop(
            *moments.MOMENT_SUMS
        )

    def _sums(self, before: int | None = None) -> DataFrame:
        """Return the latest published moment sums, or zero sums for every post if none exist yet."""
        latest_batch_ids = self._published.ledger.numbers(before)[-1:]
        if latest_batch_ids:
            published = self._published.read("statistics", latest_batch_ids)
            return published.select("period", "n_posts", *moments.MOMENT_SUMS)
        return self._posts.select(
            explode_all_time_and_month("created_at").alias("period"),
            F.lit(1).alias("n_posts"),
            *[F.lit(0).alias(name) for name in moments.MOMENT_SUMS],
        )
