"""Per-post counts, updated incrementally from new interactions without reprocessing history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numeric import zero_if_null
from postpulse.functions.periods import timestamp_ntz_literal, epoch_microseconds
from postpulse.maintenance.windows import DEFAULT_NUM_BATCHES, split_into_time_windows
from postpulse.operators.engagement import (
    METRICS,
    deduplicate_reactions,
    like_and_comment_counts,
)
from postpulse.session import cached
from postpulse.storage.batches import MergeTable
from postpulse.storage.location import Location

_SCHEMA = (
    "post_id bigint, likes bigint, comments bigint, engagement bigint, last_ts timestamp_ntz, "
    "last_collected_at timestamp_ntz, is_known boolean"
)

_COUNTED_TABLE_SCHEMAS = {"counted": "interaction_id bigint, collected bigint"}


def _compute_increments(reactions: DataFrame) -> DataFrame:
    return reactions.groupBy("post_id").agg(
        *like_and_comment_counts(),
        F.count("*").alias("engagement"),
        F.max("ts").alias("last_ts"),
        F.max("collected_at").alias("last_collected_at"),
    )


def _sum_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("post_id").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in (*METRICS, "engagement")],
        *[
            F.max(name).alias(name)
            for name in ("last_ts", "last_collected_at", "is_known")
        ],
    )


class EngagementTable:
    """Like and comment counts per post, with idempotent, order-independent updates.

    Duplicates of an interaction share the same `collected_at`, so a batch is deduplicated only
    against the ids already counted in its own collection time window. For newly collected rows that
    set is nearly empty. Counts for unknown posts are stored but hidden until the post arrives.
    """

    def __init__(self, folder: Location):
        self._table = MergeTable(
            folder, _SCHEMA, _sum_increments, _COUNTED_TABLE_SCHEMAS
        )
        self.ledger = self._table.ledger

    def refresh(
        self,
        posts: DataFrame,
        interactions: DataFrame,
        batches: int = DEFAULT_NUM_BATCHES,
    ) -> None:
        """Register new posts and merge uncounted reactions, split into `batches` time windows."""
        new_posts = posts.select("post_id").join(
            self.read(posts), "post_id", "left_anti"
        )
        if not new_posts.isEmpty():
            self._merge(
                new_posts.withColumn("is_known", F.lit(True)), interactions.limit(0)
            )
        for window in split_into_time_windows(interactions, "collected_at", batches):
            batch = interactions.filter(window.holds("collected_at"))
            reactions = deduplicate_reactions(
                batch, "post_id", "is_like", "ts", "collected_at"
            )
            bounds = (
                epoch_microseconds(timestamp_ntz_literal(bound))
                for bound in (window.start, window.end)
            )
            counted_ids = self._table.read_companion("counted").filter(
                F.col("collected").between(*bounds)
            )
            with cached(
                reactions.join(counted_ids, "interaction_id", "left_anti")
            ) as new_reactions:
                if new_reactions.count():
                    self._merge(_compute_increments(new_reactions), new_reactions)

    def read(self, posts: DataFrame | None = None) -> DataFrame:
        """Return one row per known post, optionally restricted to `posts`.

        `last_ts` and `last_collected_at` are the latest timestamps among the post's reactions.
        """
        return self._table.read(keys=posts).filter("is_known").drop("is_known")

    def _merge(self, increments: DataFrame, reactions: DataFrame) -> None:
        counted_ids = reactions.withColumn(
            "collected", epoch_microseconds("collected_at")
        )
        self._table.merge(
            self.ledger.next_number(), increments, {"counted": counted_ids}
        )
