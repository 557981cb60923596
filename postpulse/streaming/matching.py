"""Join streamed reactions to streamed posts, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.engagement import join_posts
from postpulse.operators.relational import union_all
from postpulse.session import overridden
from postpulse.storage.batches import MergeTable
from postpulse.storage.location import Location
from postpulse.storage.workspace import CONCURRENT_WRITER_CONF, materialize


def _filter_pending_reactions(rows: DataFrame) -> DataFrame:
    """Return the buffered reactions whose post has not arrived.

    A row with a null `interaction_id` is a tombstone marking its post as arrived. Compaction drops
    both the tombstone and that post's buffered reactions.
    """
    arrived_post_ids = rows.filter("interaction_id IS NULL").select("post_id")
    return rows.filter("interaction_id IS NOT NULL").join(
        arrived_post_ids, "post_id", "left_anti"
    )


class ReactionMatcher:
    """A stateful join that stores all posts seen so far and buffers unmatched reactions.

    Spark's built-in stream-stream join would retain every reaction indefinitely and put all of a
    viral post's reactions in one partition. Here, matched reactions are emitted and not retained.
    Both schemas must start with `post_id`.
    """

    def __init__(self, folder: Location, post_schema: str, reaction_schema: str):
        self._posts = MergeTable(folder / "posts", post_schema)
        self._waiting = MergeTable(
            folder / "early_reactions", reaction_schema, _filter_pending_reactions
        )

    def match(self, posts: DataFrame, reactions: DataFrame, batch_id: int) -> DataFrame:
        """Return the reactions matched in this batch, with their post's columns. Safe to replay."""
        existing_posts = self._posts.read(before=batch_id, keys=reactions)
        released_reactions = self._waiting.read(before=batch_id, keys=posts)
        if batch_id:
            # Materialize for reuse. The union runs the lookup with the batch's session config.
            released_reactions = materialize(
                reactions.limit(0).unionByName(released_reactions)
            )
        joined = join_posts(
            reactions.unionByName(released_reactions),
            posts.unionByName(existing_posts),
            "left",
        )
        with overridden(joined.sparkSession, CONCURRENT_WRITER_CONF):
            flagged_reactions = materialize(
                joined.withColumn("early", F.isnull("created_at")), ["early"]
            )
        unmatched_reactions = flagged_reactions.filter("early")
        self._posts.merge(batch_id, posts)
        self._waiting.merge(
            batch_id,
            union_all(
                [unmatched_reactions, released_reactions.select("post_id").distinct()]
            ),
        )
        return flagged_reactions.filter("NOT early").drop("early")
