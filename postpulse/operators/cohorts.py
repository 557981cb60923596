"""Weekly user retention, with cohorts defined by each user's first active week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.periods import week_start
from postpulse.functions.posts import is_reaction
from postpulse.storage.workspace import materialize


def get_active_weeks(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return one row per `user_id` and `week` in which the user posted, liked or commented."""
    post_weeks = posts.select("user_id", week_start("created_at").alias("week"))
    reaction_weeks = interactions.filter(is_reaction()).select(
        "user_id", week_start("ts").alias("week")
    )
    return (
        post_weeks.union(reaction_weeks)
        .filter("user_id IS NOT NULL AND week IS NOT NULL")
        .distinct()
    )


def compute_cohort_retention(active_weeks: DataFrame) -> DataFrame:
    """Return `cohort_size`, `n_active` and their ratio `retention` per cohort and week offset.

    Rows are keyed by `cohort_week` and `weeks_since`. Expects the output of `get_active_weeks`,
    where even the most active user has only one row per week. Every cohort is tracked through the
    last week with any activity, and weeks without activity are filled with 0.
    """
    counts = materialize(
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("n_active"))
    )
    week_spine = (
        counts.filter("week = cohort_week")
        .withColumn("last_week", counts.agg(F.max("week")).scalar())
        .selectExpr(
            "cohort_week",
            "explode(sequence(0, int(datediff(last_week, cohort_week) div 7))) AS weeks_since",
            "n_active AS cohort_size",
        )
    )
    return (
        week_spine.withColumn(
            "week", F.date_add("cohort_week", 7 * F.col("weeks_since"))
        )
        .join(counts, ["cohort_week", "week"], "left")
        .fillna(0, ["n_active"])
        .selectExpr(
            *week_spine.columns, "n_active", "n_active / cohort_size AS retention"
        )
    )
