"""Detect outlier posts and measure their effect on summary statistics."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postpulse.functions.numeric import pearson, sample_variance
from postpulse.operators.engagement import METRICS
from postpulse.operators.frequency import (
    frequency_table,
    unpivot_metrics,
    per_metric_subquery,
    quantile,
)
from postpulse.operators.relational import fill_missing_keys
from postpulse.operators.skew import join_skewed
from postpulse.session import create_local_df
from postpulse.storage.workspace import materialize

# Posts with at least this many likes are outliers under the fixed-threshold rule.
LIKE_CUTOFF = 4

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
FENCE_FACTOR = 1.5


def _fence_columns(factor: float, window: WindowSpec | None = None) -> list[Column]:
    q1 = quantile(0.25, window)
    q3 = quantile(0.75, window)
    margin = factor * (q3 - q1)
    return [(q1 - margin).alias("lower_fence"), (q3 + margin).alias("upper_fence")]


def compute_fences(frequencies: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Compute `lower_fence` and `upper_fence` per `metric` from an ungrouped frequency table."""
    return frequencies.groupBy("metric").agg(*_fence_columns(factor))


def with_fences(
    frequencies: DataFrame, by: Sequence[str] = (), factor: float = FENCE_FACTOR
) -> DataFrame:
    """Add the per-group `lower_fence` and `upper_fence` to every row of a frequency table."""
    return frequencies.select(
        "*", *_fence_columns(factor, Window.partitionBy(*by, "metric"))
    )


def is_outside_fences() -> Column:
    """Return whether `value` is strictly outside the fences; boundary values are not outliers."""
    return ~F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))


def filter_outside_fences(
    df: DataFrame, fences: DataFrame, columns: Sequence[str] = METRICS
) -> DataFrame:
    """Return the posts outside the given fences.

    `fences` is the output of `compute_fences`. It has one row per metric, so it is broadcast.
    """
    values = unpivot_metrics(df, columns, ["post_id"])
    outliers = values.join(F.broadcast(fences), "metric").filter(is_outside_fences())
    return outliers.select("post_id", "metric", "value", "lower_fence", "upper_fence")


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str] = METRICS,
    by: Sequence[str] = (),
    factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Return one row per post and `metric` whose `value` is outside its group's fences.

    There can be as many groups as authors, so per-group fences are not broadcast. Posts are joined
    to their group's outlier values instead.
    """
    if not by:
        return filter_outside_fences(
            df, compute_fences(frequency_table(df, columns), factor), columns
        )
    posts = materialize(df.select("post_id", *by, *columns))
    join_keys = [*by, "metric", "value"]
    outlier_values = with_fences(
        frequency_table(posts, columns, by), by, factor
    ).filter(is_outside_fences())
    values = unpivot_metrics(posts, columns, ["post_id", *by])
    fences = outlier_values.select(*join_keys, "lower_fence", "upper_fence")
    return join_skewed(values, fences, join_keys, "post_id", match_nulls=True)


def threshold_outliers(
    df: DataFrame,
    column: str = "likes",
    at_least: float = LIKE_CUTOFF,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `post_id` and `value` of posts at or above a fixed threshold."""
    return df.filter(F.col(column) >= at_least).select(
        "post_id", *by, F.col(column).alias("value")
    )


def outlier_extremity(
    df: DataFrame,
    column: str = "likes",
    at_least: float = LIKE_CUTOFF,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `threshold_outliers` with each outlier's position in its group's distribution.

    `cum_share` is the fraction of posts at or below its value; `n_posts_above` counts the rest.
    """
    posts = materialize(df.select("post_id", *by, column))
    tail_stats = frequency_table(posts, [column], by).select(
        *by,
        "value",
        F.expr("n_at_most / n_total AS cum_share"),
        F.expr("n_total - n_at_most AS n_posts_above"),
    )
    outliers = threshold_outliers(posts, column, at_least, by)
    return join_skewed(
        outliers, tail_stats, [*by, "value"], "post_id", match_nulls=True
    )


def outlier_influence(df: DataFrame) -> DataFrame:
    """Summarise likes and comments with and without outliers.

    Returns the means, standard deviations and correlation for each `scope`: 'all' (every post),
    'below_cutoff' (likes below `LIKE_CUTOFF`) and 'inside_fences' (both metrics within the fences).
    """
    fences = per_metric_subquery(
        compute_fences(frequency_table(df, METRICS)),
        METRICS,
        F.struct("lower_fence", "upper_fence"),
    )

    def is_inside_fences(metric: str) -> Column:
        fence = F.col("limits")[metric]
        return F.col(metric).between(fence["lower_fence"], fence["upper_fence"])

    scopes = {
        "all": F.lit(True),
        "below_cutoff": F.col("likes") < LIKE_CUTOFF,
        "inside_fences": is_inside_fences("likes") & is_inside_fences("comments"),
    }
    scope = F.explode(
        F.array(*[F.when(condition, name) for name, condition in scopes.items()])
    )
    summary = (
        df.withColumn("limits", fences)
        .select(*METRICS, scope.alias("scope"))
        .filter(F.isnotnull("scope"))
        .groupBy("scope")
        .agg(
            F.count("*").alias("n_posts"),
            *[F.avg(metric).alias(f"mean_{metric}") for metric in METRICS],
            *[
                F.sqrt(sample_variance(metric)).alias(f"stddev_{metric}")
                for metric in METRICS
            ],
            pearson(*METRICS).alias("r"),
        )
    )
    return fill_missing_keys(summary, {"scope": list(scopes)}, zero=["n_posts"])


@dataclass(frozen=True)
class _TrimmedSums:
    """Exact aggregates of one metric over the posts that have not been trimmed."""

    n: int = 0
    total: int = 0
    squares: int = 0
    smallest: int | None = None
    largest: int | None = None

    @property
    def mean(self) -> float | None:
        return self.total / self.n if self.n else None

    @property
    def stddev(self) -> float | None:
        return (
            math.sqrt(self._scatter / (self.n * (self.n - 1))) if self.n > 1 else None
        )

    @property
    def _scatter(self) -> int:
        return self.n * self.squares - self.total**2

    def tighter_bounds(self, n_stddevs: int) -> tuple[int, int] | None:
        """Return integer bounds within `n_stddevs` of the mean, or None if nothing needs trimming.

        Integer arithmetic ensures that a value exactly on the boundary is retained.
        """
        if self.n < 2:
            return None
        scaled_margin = math.isqrt(
            n_stddevs**2 * self.n * self._scatter // (self.n - 1)
        )
        lower = -((scaled_margin - self.total) // self.n)
        upper = (self.total + scaled_margin) // self.n
        if lower <= self.smallest and self.largest <= upper:
            return None
        return max(lower, self.smallest), min(upper, self.largest)


def trim_outliers(
    df: DataFrame, columns: Sequence[str] = METRICS, n_stddevs: int = 3
) -> DataFrame:
    """Sigma-clip integer values at `n_stddevs` standard deviations from the mean until convergence.

    Returns one row per `metric` with the number of trimming rounds, the counts of removed and
    retained posts, and the mean, standard deviation and maximum of the retained values. Posts are
    scanned once. Each round then aggregates their frequency table to one row per metric.
    """
    frequencies = materialize(
        frequency_table(df, columns).select("metric", "value", "n_posts")
    )
    initial_sums = _sums_by_metric(frequencies, {name: F.lit(True) for name in columns})
    current_sums = dict(initial_sums)
    n_rounds = dict.fromkeys(columns, 0)
    while True:
        bounds = {
            name: sums.tighter_bounds(n_stddevs) for name, sums in current_sums.items()
        }
        conditions = {
            name: F.col("value").between(*limits)
            for name, limits in bounds.items()
            if limits
        }
        if not conditions:
            break
        current_sums.update(_sums_by_metric(frequencies, conditions))
        for name in conditions:
            n_rounds[name] += 1
    rows = [
        (
            name,
            n_rounds[name],
            initial_sums[name].n - sums.n,
            sums.n,
            sums.mean,
            sums.stddev,
            sums.largest,
        )
        for name, sums in current_sums.items()
    ]
    schema = (
        "metric string, n_rounds int, n_removed bigint, n_kept bigint, mean double, "
        "stddev double, max_kept bigint"
    )
    return create_local_df(df.sparkSession, rows, schema)


def _sums_by_metric(
    frequencies: DataFrame, conditions: Mapping[str, Column]
) -> dict[str, _TrimmedSums]:
    predicate = F.lit(False)
    for name, condition in conditions.items():
        predicate |= (F.col("metric") == name) & condition
    sums = (
        frequencies.filter(predicate)
        .groupBy("metric")
        .agg(
            F.sum("n_posts"),
            F.expr("sum(cast(value AS decimal(38)) * n_posts)"),
            F.expr("sum(cast(value AS decimal(38)) * value * n_posts)"),
            F.min("value"),
            F.max("value"),
        )
    )
    metric_sums = {
        metric: _TrimmedSums(*map(int, aggregates))
        for metric, *aggregates in sums.collect()
    }
    return {name: metric_sums.get(name, _TrimmedSums()) for name in conditions}
