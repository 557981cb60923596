"""Build the model's input: features, popularity labels and the train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import content_length, first_day_end, split_bucket
from postpulse.operators import history
from postpulse.operators.engagement import (
    first_day_engagement,
    materialise_reactions,
    with_counts,
)
from postpulse.operators.frequency import quantile_subquery
from postpulse.storage.workspace import materialize

FEATURES = ("content_length", "prior_engagement")
POPULAR_QUANTILE = 0.5
TRAIN_PERCENT = 80
SPLIT_SALT = "s"


def replace_content_with_length(posts: DataFrame) -> DataFrame:
    """Replace `content` with `content_length` to avoid shuffling the full text."""
    return posts.withColumn("content_length", content_length()).drop("content")


def with_history(
    posts: DataFrame, received_events: DataFrame, made_events: DataFrame | None = None
) -> DataFrame:
    """Add `prior_engagement` from `received_events`, and `prior_activity` from any `made_events`."""
    events = {"prior_engagement": received_events}
    if made_events is not None:
        events["prior_activity"] = made_events
    return history.with_prior_event_counts(posts, events)


def with_features(posts: DataFrame, received_events: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns to posts, given their authors' received-reaction events."""
    return with_history(replace_content_with_length(posts), received_events)


def build_new_post_features(
    new_posts: DataFrame, posts: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Build `FEATURES` for posts to be scored, using the existing history without adding to it."""
    return with_features(
        new_posts, history.received_events_for_new_posts(new_posts, posts, reactions)
    )


def with_label(
    df: DataFrame,
    quantile: float = POPULAR_QUANTILE,
    threshold: float | Column | None = None,
) -> DataFrame:
    """Add `threshold` and `label`, which is 1 where `engagement` is strictly above the threshold.

    The threshold defaults to the exact `quantile` of engagement over all rows.
    """
    if threshold is None:
        threshold = quantile_subquery(df, "engagement", quantile)
    return df.withColumn("threshold", F.lit(threshold).cast("double")).withColumn(
        "label", F.expr("int(engagement > threshold)")
    )


def first_day_labels(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Label posts by engagement in their first 24 hours, to avoid bias towards older posts.

    A post is `mature` once the data covers its entire first day. Only mature posts contribute to
    the threshold and get a label.
    """
    max_ts = interactions.agg(F.max("ts")).scalar()
    is_mature = F.coalesce(first_day_end() <= max_ts, F.lit(False)).alias("mature")
    first_day_counts = materialize(
        first_day_engagement(posts, interactions).select(
            "post_id", "engagement", is_mature
        )
    )
    threshold = quantile_subquery(
        first_day_counts.filter("mature"), "engagement", POPULAR_QUANTILE
    )
    return with_label(first_day_counts, threshold=threshold).select(
        "post_id",
        F.col("engagement").alias("first_day_engagement"),
        "mature",
        "threshold",
        F.expr("if(mature, label, null) AS label"),
    )


def with_split(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, salt: str = SPLIT_SALT
) -> DataFrame:
    """Add `bucket` and `split` ('train' or 'test').

    Both come from a hash of `post_id`, so the split is stable as data is added or repartitioned.
    """
    split = F.when(F.col("bucket") < train_percent, "train").otherwise("test")
    return df.withColumn("bucket", split_bucket(salt)).withColumn("split", split)


def is_train() -> Column:
    """Return a predicate that selects the training set."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return a predicate that selects the held-out test set."""
    return F.col("split") == "test"


def build_examples(
    posts: DataFrame, interactions: DataFrame, include_activity: bool = False
) -> DataFrame:
    """Return every post with its features, engagement counts, popularity label and split."""
    reactions = materialise_reactions(
        interactions, *(["user_id"] if include_activity else [])
    )
    return build_examples_from_reactions(posts, reactions, include_activity)


def build_examples_from_reactions(
    posts: DataFrame,
    reactions: DataFrame,
    include_activity: bool = False,
    threshold: float | None = None,
) -> DataFrame:
    """Build examples from the output of `materialise_reactions`, optionally with a fixed `threshold`."""
    made_events = history.made_reaction_events(reactions) if include_activity else None
    labelled = with_label(
        with_counts(replace_content_with_length(posts), reactions), threshold=threshold
    )
    return with_split(
        with_history(
            labelled, history.received_reaction_events(posts, reactions), made_events
        )
    )
