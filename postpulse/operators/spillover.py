"""Measure whether a new post drives engagement with its author's other posts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import FIRST_DAY_HOURS, in_first_day
from postpulse.operators.engagement import join_posts, materialise_reactions
from postpulse.operators.intervals import (
    to_point_intervals,
    merge_intervals,
    sum_overlapping_intervals,
)
from postpulse.operators.relational import union_all
from postpulse.storage.workspace import materialize

_DAY = timedelta(hours=FIRST_DAY_HOURS)
_SUM_COLUMNS = ("likes", "comments", "n_posts")


def post_spillover(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count reactions to an author's other posts in the day before and the day after each post.

    Returns `post_id`, `user_id`, `spillover_likes`, `spillover_comments`, `n_posts_reached`
    (distinct posts with spillover reactions) and `day_before_engagement`. All counts are 0 for
    posts without an author.

    Each one-day window is aggregated over all of the author's posts, then the post's own reactions
    are subtracted. The cost stays linear even if an author publishes thousands of posts in a day.
    """
    posts = posts.select("post_id", "user_id", "created_at")
    authored_posts = posts.filter(F.isnotnull("user_id"))
    received_reactions = materialize(
        join_posts(materialise_reactions(interactions), authored_posts)
    )
    reactions = to_point_intervals(received_reactions).selectExpr(
        "*",
        "interaction_id AS id",
        "int(is_like) AS likes",
        "int(NOT is_like) AS comments",
    )
    # Gaps exceed a day between a post's intervals but never within one. A one-day window overlaps
    # one interval if it contains a reaction to the post, else none, so a sum counts distinct posts.
    active_intervals = materialize(
        merge_intervals(reactions, ["user_id", "post_id"], _DAY)
    )
    intervals = union_all(
        [reactions, active_intervals.selectExpr("*", "post_id AS id", "1 AS n_posts")]
    )

    created_at, day = F.col("created_at"), F.lit(_DAY)
    start = F.when(F.col("is_first_day"), created_at).otherwise(created_at - day)
    day_windows = authored_posts.withColumn(
        "is_first_day", F.explode(F.lit([True, False]))
    ).select(
        "post_id",
        "user_id",
        "is_first_day",
        start.alias("start"),
        (start + day).alias("end"),
    )
    own_post_adjustments = (
        reactions.filter(
            (F.col("ts") >= created_at - day) & (F.col("ts") < created_at + day)
        )
        .groupBy("post_id", "user_id", in_first_day().alias("is_first_day"))
        .agg(
            *map(
                F.expr,
                ("-sum(likes) AS likes", "-sum(comments) AS comments", "-1 AS n_posts"),
            )
        )
    )
    sum_exprs = {
        "spillover_likes": "if(is_first_day, likes, 0)",
        "spillover_comments": "if(is_first_day, comments, 0)",
        "n_posts_reached": "if(is_first_day, n_posts, 0)",
        "day_before_engagement": "if(NOT is_first_day, likes + comments, 0)",
    }
    return (
        union_all(
            [
                sum_overlapping_intervals(
                    day_windows, intervals, ["user_id"], _SUM_COLUMNS
                ),
                own_post_adjustments,
                posts,
            ]
        )
        .groupBy("post_id", "user_id")
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()])
    )
