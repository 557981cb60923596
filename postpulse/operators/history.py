"""Point-in-time features, computed from an author's events strictly before each of their posts.

Posts and events are unioned into one timeline per user, and each post takes the running totals at
its position. Unlike a join on `ts < created_at`, this is linear in the size of a user's history,
and `with_running_totals` distributes the timeline of a very active user across many tasks.

An *event* DataFrame has `user_id`, a timestamp `at`, an `id` and a `weight`, the number of events
that the row represents.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.periods import hours_interval, timestamp_ntz_literal
from postpulse.operators.engagement import join_posts, materialise_reactions
from postpulse.operators.relational import union_all
from postpulse.operators.running import with_running_totals

RECENT_DAYS = 30

# Posts sort before events with the same timestamp, so those events do not count as prior.
_POST_SOURCE = 0


def to_events(df: DataFrame, event_time: Column, id_col: str) -> DataFrame:
    """Convert each row with a non-null `user_id` to an event."""
    return df.filter(F.isnotnull("user_id")).select(
        "user_id",
        event_time.alias("at"),
        F.col(id_col).alias("id"),
        F.lit(1).alias("weight"),
    )


def _attribute_to_authors(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Join reactions to known posts, replacing the reacting `user_id` with the author's."""
    return join_posts(reactions.drop("user_id"), posts.select("post_id", "user_id"))


def received_reaction_events(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Return an event for each reaction an author received on one of `posts`."""
    return to_events(
        _attribute_to_authors(posts, reactions), F.col("ts"), "interaction_id"
    )


def received_events_for_new_posts(
    new_posts: DataFrame, posts: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return `received_reaction_events`, pre-aggregated to the granularity `new_posts` need.

    Reactions that predate every new post, usually the vast majority, become one event per post.
    """
    (min_created_at,) = new_posts.agg(F.min("created_at")).collect()[0]
    predates_new_posts = (
        F.col("ts") < timestamp_ntz_literal(min_created_at)
        if min_created_at
        else F.lit(True)
    )
    aggregated_events = (
        reactions.filter(predates_new_posts)
        .groupBy("post_id")
        .agg(F.max("ts").alias("at"), F.count("*").alias("weight"))
        .join(posts.filter(F.isnotnull("user_id")), "post_id")
        .select("user_id", "at", F.col("post_id").alias("id"), "weight")
    )
    return aggregated_events.unionByName(
        received_reaction_events(posts, reactions.filter(~predates_new_posts))
    )


def made_reaction_events(reactions: DataFrame) -> DataFrame:
    """Return an event for each reaction a user made, including those to unknown posts."""
    return to_events(reactions, F.col("ts"), "interaction_id")


def published_post_events(posts: DataFrame) -> DataFrame:
    """Return an event for each post a user published."""
    return to_events(posts, F.col("created_at"), "post_id")


def aggregate_events(events: DataFrame, *by: str) -> DataFrame:
    """Aggregate events to one per user and group. Valid for posts created after the group's events."""
    return events.groupBy("user_id", *by).agg(
        F.max("at").alias("at"),
        F.max("id").alias("id"),
        F.sum("weight").alias("weight"),
    )


def with_prior_event_counts(
    posts: DataFrame,
    events: Mapping[str, DataFrame],
    latest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a column per entry in `events`, counting the author's events strictly before `created_at`.

    Each count is a sum of event weights. `latest` maps additional output columns to a key of
    `events`; each gets the timestamp of the latest prior event. A post without an author has no
    events.
    """
    latest = latest or {}
    source_ids = {
        name: source_id for source_id, name in enumerate(events, _POST_SOURCE + 1)
    }
    key_aliases = {"user_id": "user_id", "created_at": "at", "post_id": "id"}
    payload_cols = [name for name in posts.columns if name not in key_aliases]
    # Pack the other post columns into a struct, so the union adds only one null to each event row.
    post_rows = posts.select(
        *[F.col(name).alias(alias) for name, alias in key_aliases.items()],
        F.lit(_POST_SOURCE).alias("source"),
        *([F.struct(*payload_cols).alias("post")] if payload_cols else []),
    )
    timeline = union_all(
        [
            post_rows,
            *[
                events[name].withColumn("source", F.lit(n))
                for name, n in source_ids.items()
            ],
        ]
    )

    def col_for_source(name: str, column: str) -> Column:
        return F.when(F.col("source") == source_ids[name], F.col(column))

    totals = with_running_totals(
        timeline,
        by=["user_id"],
        order=["at", "source", "id"],
        sums={name: col_for_source(name, "weight") for name in events},
        maxima={column: col_for_source(name, "at") for column, name in latest.items()},
        keep=F.col("source") == _POST_SOURCE,
    )
    post_cols = [
        F.col(key_aliases.get(name, f"post.{name}")).alias(name)
        for name in posts.columns
    ]
    return totals.select(*post_cols, *events, *latest)


def _count_prior_events(
    posts: DataFrame, output_col: str, events: DataFrame
) -> DataFrame:
    counts = with_prior_event_counts(
        posts.select("post_id", "user_id", "created_at"), {output_col: events}
    )
    return counts.select("post_id", "user_id", output_col)


def prior_engagement(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count the reactions each post's author had received before it, as `prior_engagement`."""
    reactions = materialise_reactions(interactions)
    return _count_prior_events(
        posts, "prior_engagement", received_reaction_events(posts, reactions)
    )


def point_in_time_engagement(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each post's `prior_engagement` and `known_at_creation`, the part collected by then."""
    reactions = _attribute_to_authors(
        posts, materialise_reactions(interactions, "collected_at")
    )
    event_times = {
        "known_at_creation": F.greatest("ts", "collected_at"),
        "prior_engagement": F.col("ts"),
    }
    events = {
        name: to_events(reactions, ts, "interaction_id")
        for name, ts in event_times.items()
    }
    counts = with_prior_event_counts(
        posts.select("post_id", "user_id", "created_at"), events
    )
    return counts.drop("created_at")


def prior_activity(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count the reactions each post's author had made before it, as `prior_activity`."""
    reactions = materialise_reactions(interactions, "user_id")
    return _count_prior_events(posts, "prior_activity", made_reaction_events(reactions))


def recent_history(
    posts: DataFrame, interactions: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """Count the author's posts, reactions received and reactions made in the `days` before each post.

    The lookback window includes its start and excludes the post's own timestamp. Each count is the
    running total at the end of the window minus that at its start. `previous_post_at` is the time
    of the author's previous post, even if it is outside the window.
    """
    reactions = materialise_reactions(interactions, "user_id")
    events = {
        "recent_posts": published_post_events(posts),
        "recent_received": received_reaction_events(posts, reactions),
        "recent_made": made_reaction_events(reactions),
    }
    sign = F.col("sign")
    created_at = F.col("created_at")
    window_bounds = posts.withColumn("sign", F.explode(F.lit([1, -1]))).select(
        "post_id",
        "user_id",
        "sign",
        F.when(sign > 0, created_at)
        .otherwise(created_at - hours_interval(24 * days))
        .alias("created_at"),
    )
    return (
        with_prior_event_counts(
            window_bounds, events, latest={"previous_post_at": "recent_posts"}
        )
        .groupBy("post_id")
        .agg(
            *[F.sum(sign * F.col(name)).alias(name) for name in events],
            F.max("previous_post_at").alias("previous_post_at"),
        )
    )
