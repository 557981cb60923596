"""Like and comment statistics derived from additive sums, so they can be updated incrementally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.numeric import correlation_from_covariance, zero_if_null
from postpulse.operators.engagement import METRICS
from postpulse.operators.outliers import LIKE_CUTOFF

# One post's contribution to each sum. The sums are exact, so retracting a post adds no rounding error.
MOMENT_SUMS = {
    "sum_likes": "{likes}",
    "sum_comments": "{comments}",
    "sum_likes_likes": "cast({likes} AS decimal(18)) * cast({likes} AS decimal(18))",
    "sum_likes_comments": "cast({likes} AS decimal(18)) * cast({comments} AS decimal(18))",
    "sum_comments_comments": "cast({comments} AS decimal(18)) * cast({comments} AS decimal(18))",
    "sum_outliers": f"int({{likes}} >= {LIKE_CUTOFF})",
}

# Schema of the per-group statistics returned by `aggregate_moments`.
STATISTICS_SCHEMA = (
    "n_posts bigint, mean_likes double, mean_comments double, stddev_likes double, "
    "stddev_comments double, r double, n_like_outliers bigint, "
) + ", ".join(f"{name} decimal(38)" for name in MOMENT_SUMS)


def moment_deltas() -> list[Column]:
    """Return each sum's delta from a post's `old_likes` and `old_comments` to its current counts."""
    old_cols = {m: f"old_{m}" for m in METRICS}
    new_cols = {m: m for m in METRICS}
    return [
        (
            F.expr(template.format(**new_cols)) - F.expr(template.format(**old_cols))
        ).alias(name)
        for name, template in MOMENT_SUMS.items()
    ]


def aggregate_moments(
    df: DataFrame, by: Sequence[str] = (), tallies: Sequence[str] = ()
) -> DataFrame:
    """Sum `n_posts`, the extra counts in `tallies` and `MOMENT_SUMS` per group, then derive statistics."""
    sums = df.groupBy(*by).agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in ("n_posts", *tallies)],
        *[
            zero_if_null(F.sum(name)).cast("decimal(38)").alias(name)
            for name in MOMENT_SUMS
        ],
    )
    scaled_cov = {
        (x, y): F.expr(f"double(n_posts * sum_{x}_{y} - sum_{x} * sum_{y})")
        for x, y in [
            ("likes", "likes"),
            ("likes", "comments"),
            ("comments", "comments"),
        ]
    }
    n_pairs = F.expr("double(n_posts) * (n_posts - 1)")
    return sums.withColumns(
        {
            **{
                f"mean_{m}": F.expr(f"try_divide(double(sum_{m}), n_posts)")
                for m in METRICS
            },
            **{
                f"stddev_{m}": F.sqrt(F.try_divide(scaled_cov[m, m], n_pairs))
                for m in METRICS
            },
            "r": correlation_from_covariance(
                scaled_cov[METRICS], *[scaled_cov[m, m] for m in METRICS]
            ),
            "n_like_outliers": F.col("sum_outliers").cast("long"),
        }
    )
