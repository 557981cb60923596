"""Descriptive statistics for per-post counts: central tendency, spread and shape.

Operators take a DataFrame with one row per post, the count columns to describe and optional
grouping columns `by`. Nulls are ignored independently for each column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.numeric import ZERO_TOLERANCE, zero_if_null
from postpulse.operators.engagement import METRICS
from postpulse.operators.frequency import frequency_table, quantile
from postpulse.operators.outliers import LIKE_CUTOFF, is_outside_fences, with_fences
from postpulse.operators.relational import fill_missing_keys


def with_shares(frequencies: DataFrame) -> DataFrame:
    """Add the relative frequency `share` and cumulative `cum_share` to a frequency table."""
    shares = {
        "share": F.expr("n_posts / n_total"),
        "cum_share": F.expr("n_at_most / n_total"),
    }
    return frequencies.withColumns(shares)


def distribution(
    df: DataFrame, columns: Sequence[str] = METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_posts`, `share` and the cumulative `cum_share` per `metric` and `value`."""
    return with_shares(frequency_table(df, columns, by)).drop("n_at_most", "n_total")


def describe(
    df: DataFrame, columns: Sequence[str] = METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact statistics per group and `metric`; see `summarise` for the columns.

    Select only the columns you need, as Spark prunes the rest.
    """
    return summarise(frequency_table(df, columns, by), by)


def summarise(frequencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a frequency table to one row of statistics per group and `metric`.

    Centre: `mean`, `median`, `mode` (the smallest on ties). Spread: `q1`, `q3`, `iqr`, `stddev`
    (sample; null for one post), `population_stddev`, `min_value`, `max_value`, `value_range`.
    Shape: `skewness` (null if constant). Counts: `n_posts`, `n_fence_outliers`, and for likes
    `n_cutoff_outliers`.
    """
    keys = [*by, "metric"]
    weighted_value = F.expr("double(value) * n_posts")
    mean = F.sum(weighted_value).over(Window.partitionBy(*keys)) / F.col("n_total")
    deviations = with_fences(frequencies, by).withColumn(
        "deviation", F.col("value") - mean
    )

    def count_posts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_posts")).otherwise(0))

    stats = deviations.groupBy(*keys).agg(
        F.sum("n_posts").alias("n_posts"),
        (F.sum(weighted_value) / F.sum("n_posts")).alias("mean"),
        quantile(0.5).alias("median"),
        F.expr("min(struct(-n_posts, value)).value").alias("mode"),
        quantile(0.25).alias("q1"),
        quantile(0.75).alias("q3"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        count_posts_if(is_outside_fences()).alias("n_fence_outliers"),
        count_posts_if(F.col("value") >= LIKE_CUTOFF).alias("n_cutoff_outliers"),
        F.expr("sum(n_posts * deviation * deviation)").alias("squares"),
        F.expr("sum(n_posts * deviation * deviation * deviation)").alias("cubes"),
    )
    derived_exprs = {
        "iqr": "q3 - q1",
        "value_range": "max_value - min_value",
        "stddev": "sqrt(try_divide(squares, n_posts - 1))",
        "population_stddev": "sqrt(squares / n_posts)",
        "skewness": "if(min_value < max_value, sqrt(n_posts) * cubes / pow(squares, 1.5), null)",
        "n_cutoff_outliers": "if(metric = 'likes', n_cutoff_outliers, null)",
    }
    columns = {name: F.expr(expr) for name, expr in derived_exprs.items()}
    return stats.withColumns(columns).drop("squares", "cubes")


def summarise_both_metrics(frequencies: DataFrame) -> DataFrame:
    """Run `summarise`, always returning rows for likes and comments even if they have no values."""
    summary = fill_missing_keys(
        summarise(frequencies),
        {"metric": METRICS},
        zero=["n_posts", "n_fence_outliers"],
    )
    n_cutoff_outliers = F.expr(
        "if(metric = 'likes', coalesce(n_cutoff_outliers, 0), null)"
    )
    return summary.withColumn("n_cutoff_outliers", n_cutoff_outliers)


def compare_distributions(
    df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()
) -> DataFrame:
    """Compare the spread and shape of `x` and `y` per group.

    `wider` names the column with the larger range, `more_concentrated` the one with the smaller
    standard deviation and `more_symmetric` the one with the smaller absolute skewness. Each is
    'tie' if the two are equal within tolerance.
    """
    return compare_summaries(describe(df, [x, y], by), x, y, by)


def compare_summaries(
    summary: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()
) -> DataFrame:
    """Compute `compare_distributions` from existing `describe` output."""

    def get_stat(metric: str, statistic: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col(statistic)))

    def argmin(x_stat: Column, y_stat: Column) -> Column:
        is_tie = F.abs(x_stat - y_stat) <= ZERO_TOLERANCE * F.greatest(
            x_stat, y_stat, F.lit(1)
        )
        return F.when(is_tie, "tie").when(x_stat < y_stat, x).when(x_stat > y_stat, y)

    return summary.groupBy(*by).agg(
        zero_if_null(F.max("n_posts")).alias("n_posts"),
        (get_stat(x, "value_range") - get_stat(y, "value_range")).alias("range_diff"),
        (get_stat(x, "iqr") - get_stat(y, "iqr")).alias("iqr_diff"),
        F.try_divide(get_stat(x, "stddev"), get_stat(y, "stddev")).alias(
            "stddev_ratio"
        ),
        argmin(-get_stat(x, "value_range"), -get_stat(y, "value_range")).alias("wider"),
        argmin(get_stat(x, "stddev"), get_stat(y, "stddev")).alias("more_concentrated"),
        argmin(F.abs(get_stat(x, "skewness")), F.abs(get_stat(y, "skewness"))).alias(
            "more_symmetric"
        ),
    )


def concentration(
    df: DataFrame, columns: Sequence[str] = METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Measure how concentrated each metric's `total` is across the `n_units` rows of a group.

    Returns the share of zero-valued rows, the top 1% of rows' share of the total, and the Gini
    coefficient. The Gini coefficient avoids pairwise comparisons by weighting each value by the
    number of rows below it minus the number above it.
    """
    contributions = frequency_table(df, columns, by).selectExpr(
        "*",
        "n_at_most - n_posts AS n_below",
        "n_total - n_at_most AS n_above",
        "least(n_posts, greatest(0, (n_total + 99) div 100 - n_above)) AS n_in_top",
        "value * n_posts AS held",
        "double(held) * (n_below - n_above) AS differences",
    )
    return contributions.groupBy(*by, "metric").agg(
        F.expr("sum(n_posts) AS n_units"),
        F.expr("sum(held) AS total"),
        F.expr("sum(if(value = 0, n_posts, 0)) / sum(n_posts) AS zero_share"),
        F.expr("try_divide(sum(value * n_in_top), sum(held)) AS top_percent_share"),
        F.expr("try_divide(sum(differences) / sum(n_posts), sum(held)) AS gini"),
    )


def joint_counts(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return `n_posts` for each observed (`x`, `y`) pair, dropping rows where either is null."""
    return (
        df.dropna(subset=[x, y]).groupBy(*by, x, y).agg(F.count("*").alias("n_posts"))
    )


def joint_distribution(
    df: DataFrame, x: str = "likes", y: str = "comments"
) -> DataFrame:
    """Cross-tabulate `x` and `y`; `lift` is the observed over expected count under independence."""
    cells = joint_counts(df, x, y)
    marginals = cells.withColumns(
        {
            "n_total": cells.agg(F.sum("n_posts")).scalar(),
            "n_with_x": F.sum("n_posts").over(Window.partitionBy(x)),
            "n_with_y": F.sum("n_posts").over(Window.partitionBy(y)),
        }
    )
    return marginals.select(
        x,
        y,
        "n_posts",
        F.expr("n_posts / n_total AS share"),
        F.expr("double(n_with_x) * n_with_y / n_total AS expected_posts"),
    ).withColumn("lift", F.expr("n_posts / expected_posts"))
