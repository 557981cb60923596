"""Engagement trends by calendar day, post age and week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.periods import day_of, week_start
from postpulse.operators.engagement import (
    deduplicate_reactions,
    join_posts,
    like_and_comment_counts,
)
from postpulse.operators.relational import union_all
from postpulse.storage.workspace import materialize

NUM_TOP_POSTS = 10

_TREND_DAYS = 7


def explode_sliding_windows(daily: DataFrame, window_days: int) -> DataFrame:
    """Explode each row over `window_days` dates from its `activity_date`, with offset `days_ago`.

    Grouping the result by date gives sliding aggregates without an unpartitioned window.
    """
    exploded = daily.withColumn(
        "days_ago", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return exploded.withColumn("activity_date", F.date_add("activity_date", "days_ago"))


def daily_trend(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count posts, likes, comments and distinct actors for every date in the data's range.

    Dates without activity are zero-filled. `engagement_7d_mean` is the trailing seven-day average
    of likes plus comments, including the current date, with a partial window at the start.
    """
    reactions = deduplicate_reactions(
        interactions, "post_id", "user_id", "is_like", "ts"
    )
    by_actor = (
        join_posts(reactions, posts.select("post_id"))
        .groupBy(day_of("ts").alias("activity_date"), "user_id")
        .agg(*like_and_comment_counts())
        .withColumn("n_actors", F.isnotnull("user_id").cast("int"))
    )
    by_post = posts.select(
        day_of("created_at").alias("activity_date"), F.lit(1).alias("n_posts")
    )
    count_cols = ("n_posts", "likes", "comments", "n_actors")
    totals = materialize(
        union_all([by_actor, by_post])
        .groupBy("activity_date")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    calendar = totals.agg(
        F.sequence(F.min("activity_date"), F.max("activity_date")).alias("dates")
    )
    daily = calendar.select(F.explode("dates").alias("activity_date")).join(
        totals, "activity_date", "left"
    )
    return (
        explode_sliding_windows(daily.fillna(0), _TREND_DAYS)
        .groupBy("activity_date")
        .agg(
            *[
                F.expr(f"max(if(days_ago = 0, {name}, null)) AS {name}")
                for name in count_cols
            ],
            F.expr("avg(likes + comments) AS engagement_7d_mean"),
        )
        .filter(F.isnotnull("n_posts"))
    )


def age_curve(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute reaction counts, distinct posts and `cum_share` by `kind` and post age in hours.

    A reaction timestamped before its post gets age 0. Each window partition has one row per hour.
    """
    reactions = deduplicate_reactions(interactions, "post_id", "is_like", "ts")
    age_hours = F.expr("greatest(0, (ts - created_at) div INTERVAL 1 HOUR)")
    by_age = (
        join_posts(reactions, posts.select("post_id", "created_at"))
        .groupBy("is_like", age_hours.alias("age_hours"))
        .agg(
            F.count("*").alias("n_interactions"),
            F.count_distinct("post_id").alias("n_posts"),
        )
    )
    window = Window.partitionBy("is_like")
    reactions = F.sum("n_interactions")
    return by_age.select(
        F.expr("if(is_like, 'like', 'comment') AS kind"),
        "age_hours",
        "n_interactions",
        "n_posts",
        (reactions.over(window.orderBy("age_hours")) / reactions.over(window)).alias(
            "cum_share"
        ),
    )


def top_posts_by_week(engagement: DataFrame, k: int = NUM_TOP_POSTS) -> DataFrame:
    """Return each week's top `k` posts by engagement, with their share of the weekly total.

    Spark applies the rank limit before the shuffle, so each task emits at most `k` posts per week.
    """
    weekly = engagement.withColumn("week_start", week_start("created_at"))
    totals = weekly.groupBy("week_start").agg(F.sum("engagement").alias("week_total"))
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("engagement"), "post_id"
    )
    return (
        weekly.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .join(totals, "week_start")
        .select(
            "week_start",
            "place",
            "post_id",
            "user_id",
            "engagement",
            F.try_divide("engagement", "week_total").alias("week_share"),
        )
    )
