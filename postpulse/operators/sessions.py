"""Sessionise each user's likes and comments by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.engagement import (
    like_and_comment_counts,
    materialise_reactions,
)
from postpulse.operators.intervals import (
    to_point_intervals,
    range_join,
    merge_intervals,
)

SESSION_GAP_MINUTES = 30


def sessionise_reactions(
    interactions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per session. A gap strictly longer than `gap_minutes` starts a new session.

    Returns `user_id`, `session_start`, `session_end`, `session_number` (1-based per user),
    `likes`, `comments` and the distinct `n_posts`. Reactions from closed accounts (null `user_id`)
    are excluded.

    Session boundaries are computed first, then reactions are assigned with a binned range join.
    This spreads a continuously active bot account across as many tasks as its rows need.
    """
    gap = timedelta(minutes=gap_minutes)
    reactions = materialise_reactions(
        interactions.filter(F.isnotnull("user_id")), "user_id"
    )
    sessions = merge_intervals(to_point_intervals(reactions), ["user_id"], gap)
    column_renames = {
        "first_at": "session_start",
        "last_at": "session_end",
        "number": "session_number",
    }
    return (
        range_join(reactions, sessions, ["user_id"], "interaction_id", gap)
        .groupBy("user_id", *column_renames)
        .agg(*like_and_comment_counts(), F.count_distinct("post_id").alias("n_posts"))
        .withColumnsRenamed(column_renames)
    )
