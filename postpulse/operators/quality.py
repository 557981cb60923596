"""Data quality checks for collected posts and interactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.errors import InvalidKeyError
from postpulse.functions.numeric import zero_if_null
from postpulse.functions.posts import is_late, is_reaction
from postpulse.operators.engagement import deduplicate_reactions, join_posts
from postpulse.operators.relational import inline_named_rows, union_all


def validate_primary_key(df: DataFrame, column: str) -> None:
    """Raise `InvalidKeyError` unless `column` is non-null and unique."""
    n_rows, n_non_null, n_distinct = df.agg(
        F.count("*"), F.count(column), F.count_distinct(column)
    ).collect()[0]
    if n_distinct < n_rows:
        raise InvalidKeyError(
            f"{column} must be filled and unique, but of {n_rows} rows "
            f"{n_rows - n_non_null} lack it and {n_non_null - n_distinct} repeat it"
        )


def _deduplicate_and_join_posts(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Deduplicate interactions and add `n_copies`, `unknown_post` and the post's `created_at`."""
    deduplicated = interactions.groupBy(*interactions.columns).agg(
        F.count("*").alias("n_copies")
    )
    post_lookup = posts.select(
        "post_id", "created_at", F.lit(False).alias("unknown_post")
    )
    return join_posts(deduplicated, post_lookup, "left").fillna(True, ["unknown_post"])


def _is_other_kind() -> Column:
    return ~F.coalesce(is_reaction(), F.lit(False))


def classify_interactions(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Deduplicate interactions and add `n_copies` and `status`.

    The status is the first match among 'other_kind', 'unknown_post' and 'accepted'.
    """
    status = (
        F.when(_is_other_kind(), "other_kind")
        .when(F.col("unknown_post"), "unknown_post")
        .otherwise("accepted")
    )
    return _deduplicate_and_join_posts(posts, interactions).select(
        *interactions.columns, "n_copies", status.alias("status")
    )


def _aggregate_checks(
    df: DataFrame, checks: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate each check's (rows checked, rows failed) aggregates and return one row per check."""
    count_columns = ("n_checked", "n_failed")
    totals = df.agg(
        *[
            F.struct(
                *[
                    zero_if_null(n).alias(column)
                    for n, column in zip(counts, count_columns)
                ]
            ).alias(name)
            for name, counts in checks.items()
        ]
    )
    rows = {
        name: {column: F.col(name)[column] for column in count_columns}
        for name in checks
    }
    return totals.select(inline_named_rows("check_name", rows))


def run_quality_checks(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return `n_checked` and `n_failed` per `check_name`. An input row can fail several checks."""
    row_count = F.count("*")

    def make_check(failure_condition: Column) -> tuple[Column, Column]:
        return row_count, F.count_if(failure_condition)

    duplicate_check = (F.sum("n_copies"), F.sum("n_copies") - row_count)
    post_checks = {
        "author_missing": make_check(F.isnull("user_id")),
        "content_missing": make_check(F.isnull("content") | (F.col("content") == "")),
    }
    interaction_checks = {
        "repeated_row": duplicate_check,
        "other_kind": make_check(_is_other_kind()),
        "unknown_post": make_check(F.col("unknown_post")),
        "actor_missing": make_check(F.isnull("user_id")),
        "before_post": make_check(F.col("ts") < F.col("created_at")),
        "collected_early": make_check(F.col("collected_at") < F.col("ts")),
        "collected_late": make_check(is_late()),
    }
    likes_with_actor = interactions.filter(
        (F.col("kind") == "like") & F.isnotnull("user_id")
    )
    likes_per_actor = (
        deduplicate_reactions(likes_with_actor, "post_id", "user_id")
        .groupBy("post_id", "user_id")
        .agg(row_count.alias("n_copies"))
    )
    return union_all(
        [
            _aggregate_checks(posts, post_checks),
            _aggregate_checks(
                _deduplicate_and_join_posts(posts, interactions), interaction_checks
            ),
            _aggregate_checks(likes_per_actor, {"repeated_like": duplicate_check}),
        ]
    )
