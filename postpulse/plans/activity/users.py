"""Jobs that analyse user activity and interactions between users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.posts import is_reaction
from postpulse.operators import cohorts, influence, sessions, sketches, spillover, users
from postpulse.operators.relational import union_all
from postpulse.sources.tables import Dataset


def user_interaction_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's posts, reactions received and reactions made."""
    dataset = Dataset(spark, data_dir)
    return users.summarise_user_activity(dataset.posts, dataset.interactions)


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by influence, giving more weight to reactions from influential users."""
    dataset = Dataset(spark, data_dir)
    return influence.influence_rank(dataset.posts, dataset.interactions)


def user_reaction_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = sessions.SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionise each user's likes and comments to measure session duration and activity."""
    return sessions.sessionise_reactions(
        Dataset(spark, data_dir).interactions, gap_minutes
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    dataset = Dataset(spark, data_dir)
    return cohorts.compute_cohort_retention(
        cohorts.get_active_weeks(dataset.posts, dataset.interactions)
    )


def post_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions to the author's other posts before and during each post's first day."""
    dataset = Dataset(spark, data_dir)
    return spillover.post_spillover(dataset.posts, dataset.interactions)


def approx_author_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reacting users per author, to separate reach from repeat engagement."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_author_audience(dataset.posts, dataset.interactions)


def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    min_share: float = sketches.HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Find heavy-hitter posts and accounts without maintaining a count for every ID.

    Likes and comments are not deduplicated, since duplicates also contribute to processing load.
    """
    raw_reactions = Dataset(spark, data_dir).interactions.filter(is_reaction())
    return union_all(
        sketches.find_heavy_hitters(raw_reactions, key, min_share).select(
            F.lit(entity).alias("entity"), "*"
        )
        for entity, key in (("post", "post_id"), ("actor", "user_id"))
    )
