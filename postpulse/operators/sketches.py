"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.periods import day_of
from postpulse.functions.posts import is_reaction
from postpulse.operators.engagement import deduplicate_reactions, join_posts
from postpulse.operators.relational import union_all
from postpulse.operators.trends import explode_sliding_windows
from postpulse.session import get_shuffle_partitions

QUANTILE_PERCENTS = (25, 50, 75, 90, 99)
ACTIVE_SPAN_DAYS = (1, 7, 30)
HEAVY_HITTER_MIN_SHARE = 0.001

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers give a standard error of 0.8%. Small sets use less memory.
_HLL_LG_CONFIG_K = 14


def _coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce so the number of sketches to merge scales with cluster size, not table size."""
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    percents: Sequence[int] = QUANTILE_PERCENTS,
) -> DataFrame:
    """Return an approximate quantile per group, `metric` and `quantile_pct`.

    `value` is always an observed value, and `n_posts` is exact.
    """
    fractions = [percent / 100 for percent in percents]
    quantiles = df.groupBy(*by).agg(
        F.count("*").alias("n_posts"),
        *[
            F.percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias(name)
            for name in columns
        ],
    )
    values_by_percent = F.map_from_arrays(F.lit(list(percents)), "values")
    return (
        quantiles.unpivot([*by, "n_posts"], list(columns), "metric", "values")
        .select("*", F.explode(values_by_percent).alias("quantile_pct", "value"))
        .select(*by, "metric", "quantile_pct", "n_posts", "value")
    )


def estimate_author_audience(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each author's exact `n_interactions` received and approximate distinct actor count."""
    authored_posts = posts.filter(F.isnotnull("user_id")).select("post_id", "user_id")
    reactions = deduplicate_reactions(interactions, "post_id", "user_id")
    received_reactions = join_posts(
        reactions.withColumnRenamed("user_id", "actor_id"), authored_posts
    )
    return (
        union_all([received_reactions, authored_posts])
        .groupBy("user_id")
        .agg(
            F.count("interaction_id").alias("n_interactions"),
            F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", _HLL_LG_CONFIG_K)).alias(
                "audience"
            ),
        )
    )


def rolling_active_users(
    interactions: DataFrame, window_days: Sequence[int] = ACTIVE_SPAN_DAYS
) -> DataFrame:
    """Estimate distinct active users in each rolling window, for every date with a reaction.

    Interactions are scanned once to build daily sketches, which are merged for each window.
    Sketches ignore duplicates, so no deduplication is needed.
    """
    daily_sketches = (
        _coalesce_for_sketching(
            interactions.filter(is_reaction() & F.isnotnull("user_id"))
        )
        .groupBy(day_of("ts").alias("activity_date"))
        .agg(F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"))
    )
    return (
        explode_sliding_windows(daily_sketches, max(window_days))
        .withColumn("span_days", F.explode(F.lit(list(window_days))))
        .filter(F.col("days_ago") < F.col("span_days"))
        .groupBy("activity_date", "span_days")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
            F.min("days_ago").alias("days_quiet"),
        )
        .filter(F.col("days_quiet") == 0)
        .drop("days_quiet")
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the values of `column` that account for more than `min_share` of its non-null rows.

    The first scan builds a Misra-Gries summary with 2 / `min_share` counters, which has no false
    negatives. The second scan counts only those candidates, so `estimated_rows` is actually exact.
    """
    ids = df.select(F.col(column).alias("entity_id")).filter(F.isnotnull("entity_id"))
    summary = _coalesce_for_sketching(ids).freqItems(["entity_id"], min_share / 2)
    candidates = summary.select(F.explode("entity_id_freqItems").alias("candidate"))
    # Unmatched rows are grouped under a null candidate, so the same scan also gives the total.
    counts = (
        ids.join(
            F.broadcast(candidates), F.col("entity_id") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("entity_id"))
        .agg(F.count("*").alias("estimated_rows"))
    )
    return (
        counts.agg(
            F.collect_list(F.struct("entity_id", "estimated_rows")).alias("counted"),
            F.sum("estimated_rows").alias("n_total"),
        )
        .select(F.inline("counted"), "n_total")
        .filter(
            F.isnotnull("entity_id")
            & (F.col("estimated_rows") > min_share * F.col("n_total"))
        )
    )
