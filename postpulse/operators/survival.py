"""Survival analysis of the time posts take to reach a like threshold, with right-censoring.

A naive proportion treats a recent post as one that never reached the threshold. Here a post is
*at risk* from publication until it reaches the threshold or the observation period ends, and
contributes only those hours (Kaplan and Meier, 1958). Posts are aggregated by group and hour before
sorting, so window partitions scale with the time span of the data rather than the number of posts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.probability import normal_two_sided_p_value
from postpulse.operators.bands import LENGTH_BANDS, assign_length_bands
from postpulse.operators.cubes import NULL_LABEL, SUBTOTAL_LABEL
from postpulse.operators.outliers import LIKE_CUTOFF

# Largest rank limit that Spark pushes down below the shuffle (WindowGroupLimit).
MAX_LIKE_CUTOFF = 1000


def with_time_to_likes(
    posts: DataFrame, interactions: DataFrame, min_likes: int
) -> DataFrame:
    """Add the event flag `reached` and `age_hours`, the time to `min_likes` likes or to censoring.

    The observation period ends at the latest post, and later likes are ignored. Ages are whole
    hours, clamped to 0 if the likes are timestamped before the post. Duplicate likes share a rank,
    so they count once, and each task shuffles only the first few likes of a viral post.
    """
    if not 1 <= min_likes <= MAX_LIKE_CUTOFF:
        raise ValueError(f"the cut-off must lie between 1 and {MAX_LIKE_CUTOFF} likes")
    rank_window = Window.partitionBy("post_id").orderBy("ts", "interaction_id")
    event_times = (
        interactions.filter(F.col("kind") == "like")
        .withColumn("place", F.dense_rank().over(rank_window))
        .filter(F.col("place") == min_likes)
        .groupBy("post_id")
        .agg(F.min("ts").alias("reached_at"))
    )
    return (
        posts.join(event_times, "post_id", "left")
        .withColumn("now", posts.agg(F.max("created_at")).scalar())
        .selectExpr(
            *posts.columns,
            "coalesce(reached_at <= now, false) AS reached",
            "greatest(0, (least(reached_at, now) - created_at) div INTERVAL 1 HOUR) AS age_hours",
        )
    )


def build_risk_table(
    durations: DataFrame, group_col: str, groups: Sequence[str]
) -> DataFrame:
    """Count at-risk posts and events at every observed age, for each of `groups` and for 'all'.

    `n_at_risk` counts posts at risk at the start of the hour, and `n_reached` counts events in it.
    `total_at_risk` and `total_reached` are the same counts across all groups.
    """
    counts_by_age = durations.groupBy(F.col(group_col).alias("own"), "age_hours").agg(
        F.count("*").alias("left"), F.count_if("reached").alias("reached")
    )
    is_member = f"{group_col} IN (own, '{SUBTOTAL_LABEL}')"
    at_risk_window = Window.partitionBy(group_col).orderBy(F.desc("age_hours"))
    return (
        counts_by_age.withColumn(group_col, F.explode(F.lit([*groups, SUBTOTAL_LABEL])))
        .groupBy(group_col, "age_hours")
        .agg(
            *[
                F.expr(f"sum(if({is_member}, `{n}`, 0)) AS n_{n}")
                for n in ("left", "reached")
            ],
            *[F.sum(n).alias(f"total_{n}") for n in ("left", "reached")],
        )
        .withColumn("n_at_risk", F.sum("n_left").over(at_risk_window))
        .withColumn("total_at_risk", F.sum("total_left").over(at_risk_window))
        .filter("n_at_risk > 0")
        .drop("n_left", "total_left")
    )


def kaplan_meier(risk_table: DataFrame, group_col: str) -> DataFrame:
    """Estimate each group's cumulative `share_reached` at the end of every hour with an event.

    `std_error` uses Greenwood's formula, and is null once the survival estimate drops to zero.
    """
    age_window = Window.partitionBy(group_col).orderBy("age_hours")
    at_risk = F.col("n_at_risk").cast("double")
    events = F.col("n_reached")
    log_survival = F.when(
        events < at_risk, F.sum(F.log1p(-events / at_risk)).over(age_window)
    )
    relative_variance = F.sum(F.try_divide(events, at_risk * (at_risk - events))).over(
        age_window
    )
    return risk_table.filter(events > 0).select(
        *(group_col, "age_hours", "n_at_risk", "n_reached"),
        F.coalesce(-F.expm1(log_survival), F.lit(1.0)).alias("share_reached"),
        (F.exp(log_survival) * F.sqrt(relative_variance)).alias("std_error"),
    )


def log_rank_test(risk_table: DataFrame, group_col: str) -> DataFrame:
    """Run a one-vs-rest log-rank test for each group.

    Returns `n_posts`, `n_reached`, `expected`, `z_stat` and `p_value`. `z_stat` is positive for a
    group that reaches the threshold sooner, and null when there is nothing to compare.
    """
    at_risk = F.col("total_at_risk")
    events = F.col("total_reached")
    share = F.col("n_at_risk") / at_risk
    variance = (
        events * share * (1 - share) * F.try_divide(at_risk - events, at_risk - 1)
    )
    observed_minus_expected = F.sum(F.col("n_reached") - events * share)
    return (
        risk_table.filter(F.col(group_col) != SUBTOTAL_LABEL)
        .groupBy(group_col)
        .agg(
            F.max("n_at_risk").alias("n_posts"),
            F.sum("n_reached").alias("n_reached"),
            F.sum(events * share).alias("expected"),
            F.try_divide(observed_minus_expected, F.sqrt(F.sum(variance))).alias(
                "z_stat"
            ),
        )
        .withColumn("p_value", normal_two_sided_p_value(F.col("z_stat")))
    )


def build_risk_table_by_length(
    posts: DataFrame, interactions: DataFrame, min_likes: int = LIKE_CUTOFF
) -> DataFrame:
    """Build the time-to-likes risk table by `length_band` ('none' for posts without text)."""
    label = F.coalesce(F.col("length_band").cast("string"), F.lit(NULL_LABEL))
    banded_posts = assign_length_bands(posts, "created_at").withColumn(
        "length_band", label
    )
    durations = with_time_to_likes(banded_posts, interactions, min_likes)
    return build_risk_table(
        durations, "length_band", [*map(str, LENGTH_BANDS), NULL_LABEL]
    )
