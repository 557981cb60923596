"""Per-user activity metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numeric import zero_if_null
from postpulse.operators.engagement import (
    deduplicate_reactions,
    like_and_comment_counts,
    with_counts,
)
from postpulse.operators.relational import union_all

_ACTIVITY_COLUMNS = (
    "n_posts",
    "likes_received",
    "comments_received",
    "likes_made",
    "comments_made",
    "n_posts_reacted_to",
)


def summarise_user_activity(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Aggregate posts, reactions received and made, and last activity time per active user.

    The author and actor branches reuse the deduplication shuffle, which requires identical upstream
    filters. The not-null filter implied by the join is therefore applied to both, and closed
    accounts (null `user_id`) are filtered on an aggregate, which Spark cannot push into one branch.
    """
    post_interactions = interactions.filter(F.isnotnull("post_id"))
    reactions = deduplicate_reactions(
        post_interactions, "post_id", "user_id", "is_like", "ts"
    )
    author_activity = with_counts(posts, reactions).selectExpr(
        "user_id",
        "1 AS n_posts",
        "likes AS likes_received",
        "comments AS comments_received",
        "created_at AS active_at",
    )
    actor_activity = (
        reactions.groupBy("user_id", "post_id")
        .agg(*like_and_comment_counts(), F.max("ts").alias("active_at"))
        .selectExpr(
            "user_id",
            "1 AS n_posts_reacted_to",
            "likes AS likes_made",
            "comments AS comments_made",
            "active_at",
        )
    )
    return (
        union_all([author_activity, actor_activity])
        .groupBy("user_id")
        .agg(
            *[
                zero_if_null(F.sum(column)).alias(column)
                for column in _ACTIVITY_COLUMNS
            ],
            F.max("active_at").alias("last_active_at"),
            F.bool_or(F.isnotnull("user_id")).alias("has_account"),
        )
        .filter("has_account")
        .drop("has_account")
    )
