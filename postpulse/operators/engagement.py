"""Aggregate raw interactions into like and comment counts per post.

A *reaction* is an interaction whose kind is exactly 'like' or 'comment'. Reactions are
deduplicated, since the collector may deliver the same one more than once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import in_first_day, is_reaction
from postpulse.operators.skew import join_skewed
from postpulse.storage.workspace import materialize

METRICS = ("likes", "comments")
REACTION_COLUMNS = ("post_id", "ts", "is_like")


def deduplicate_reactions(interactions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per reaction, with `interaction_id` and `columns`, from batch or stream input.

    `columns` may include the derived `is_like`. Request only what is needed to keep the shuffle
    small. Streams keep every id in state with no watermark, since duplicates can arrive
    arbitrarily late.
    """
    reactions = interactions.filter(is_reaction()).withColumn(
        "is_like", F.col("kind") == "like"
    )
    projected = reactions.select("interaction_id", *columns)
    return (
        projected.dropDuplicates(["interaction_id"])
        if projected.isStreaming
        else projected.distinct()
    )


def materialise_reactions(interactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialise deduplicated reactions with `post_id`, `ts`, `is_like` and `extra_columns`.

    Counts, histories and hot-key sampling can all reuse this narrow table, so the raw table is
    scanned and deduplicated only once.
    """
    return materialize(
        deduplicate_reactions(interactions, *REACTION_COLUMNS, *extra_columns)
    )


def join_posts(reactions: DataFrame, posts: DataFrame, how: str = "inner") -> DataFrame:
    """Join reactions to `posts` with a skew join that spreads viral posts across tasks."""
    return join_skewed(reactions, posts, ["post_id"], "interaction_id", how)


def like_and_comment_counts() -> list[Column]:
    """Return aggregate expressions that count reactions as `likes` and `comments`."""
    is_like = F.col("is_like")
    return [F.count_if(is_like).alias("likes"), F.count_if(~is_like).alias("comments")]


def with_counts(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Add `likes`, `comments` and their sum `engagement` to posts, defaulting to 0.

    Reactions are aggregated before the join, so viral posts do not skew it.
    """
    counts = reactions.groupBy("post_id").agg(*like_and_comment_counts())
    return (
        posts.join(counts, "post_id", "left")
        .fillna(0, list(METRICS))
        .withColumn("engagement", F.col("likes") + F.col("comments"))
    )


def post_engagement(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return every post with its `likes`, `comments` and `engagement`."""
    return with_counts(posts, deduplicate_reactions(interactions, "post_id", "is_like"))


def first_day_engagement(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return every post with the `likes`, `comments` and `engagement` of its first 24 hours."""
    reactions = join_posts(
        materialise_reactions(interactions), posts.select("post_id", "created_at")
    )
    return with_counts(posts, reactions.filter(in_first_day()))
