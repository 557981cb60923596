"""Fit a negative binomial distribution to per-post counts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.probability import digamma_difference, log_gamma
from postpulse.operators.engagement import METRICS
from postpulse.operators.frequency import frequency_table
from postpulse.operators.relational import join_null_safe
from postpulse.session import get_shuffle_partitions
from postpulse.storage.workspace import materialize

# The grid search covers these bounds on a log scale. Each pass narrows the range to one grid
# interval, and interpolating within the final interval gives a relative error of about 1e-9.
_DISPERSION_BOUNDS = (1e-9, 1e16)
_GRID_INTERVALS = 32
_GRID_SEARCH_PASSES = 4


def fit_negative_binomial(
    df: DataFrame, columns: Sequence[str] = METRICS, by: Sequence[str] = ()
) -> DataFrame:
    """Fit the maximum-likelihood `dispersion` a in variance = m + a * m^2, per group and `metric`.

    Groups whose variance does not exceed their mean get dispersion 0 (Poisson). Also returns
    `n_posts`, `mean`, `log_likelihood`, and the fitted and observed shares of zeros. Posts are
    aggregated to a frequency table, which stays distributed while the fit iterates over it.
    """
    keys = [*by, "metric"]
    n = F.sum("n_posts")
    total = F.expr("sum(cast(value AS decimal(38)) * n_posts)")
    sum_squares = F.expr("sum(cast(value AS decimal(38)) * value * n_posts)")
    frequencies = materialize(
        frequency_table(df, columns, by).select(*keys, "value", "n_posts")
    )
    group_stats = frequencies.groupBy(*keys).agg(
        (total.cast("double") / n).alias("mean"),
        (n * (sum_squares - total) > total * total).alias("overdispersed"),
    )
    dispersion = F.expr("if(overdispersed, exp(estimate), 0D)")
    log_p_zero = F.expr(
        "if(dispersion > 0, -log1p(dispersion * mean) / dispersion, -mean)"
    )
    return (
        _join_group_stats(
            frequencies, _with_mle_dispersion(group_stats, frequencies, keys), keys
        )
        .withColumn("dispersion", dispersion)
        .withColumn("log_zero", log_p_zero)
        .withColumn("log_probability", F.col("log_zero") + _log_pmf_ratio_to_zero())
        .groupBy(*keys)
        .agg(
            F.expr("sum(n_posts) AS n_posts"),
            F.expr("max(mean) AS mean"),
            F.expr("max(dispersion) AS dispersion"),
            F.expr("sum(n_posts * log_probability) AS log_likelihood"),
            F.expr("exp(max(log_zero)) AS fitted_zero_share"),
            F.expr("sum(if(value = 0, n_posts, 0)) / sum(n_posts) AS zero_share"),
        )
    )


def _join_group_stats(
    frequencies: DataFrame, group_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each frequency row to its group's statistics.

    The explicit partition count keeps this small table from being coalesced into a few tasks.
    """
    num_partitions = get_shuffle_partitions(frequencies.sparkSession)
    return join_null_safe(frequencies, group_stats, keys).repartition(
        num_partitions, *keys, "value"
    )


def _with_mle_dispersion(
    group_stats: DataFrame, frequencies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `estimate`, the log dispersion at the likelihood's unique maximum, by grid search."""
    low, high = map(math.log, _DISPERSION_BOUNDS)
    brackets = group_stats.withColumn("low", F.lit(low))
    width = high - low
    shape = F.col("shape")
    log_term = F.log1p(F.col("mean") / shape)
    slope = F.col("n_posts") * (log_term - digamma_difference(shape, F.col("value")))
    is_increasing = F.expr(f"point = 0 OR slope > 0 AND point < {_GRID_INTERVALS}")
    for _ in range(_GRID_SEARCH_PASSES):
        width /= _GRID_INTERVALS
        slopes = (
            _join_group_stats(frequencies, brackets, keys)
            .withColumn(
                "point", F.explode(F.sequence(F.lit(0), F.lit(_GRID_INTERVALS)))
            )
            .withColumn("shape", F.exp(-F.col("low") - F.col("point") * width))
            .groupBy(*group_stats.columns, "low", "point")
            .agg(F.sum(slope).alias("slope"))
        )
        left = F.max(F.when(is_increasing, F.struct("point", "slope")))
        right = F.min(F.when(~is_increasing, F.struct("point", "slope")))
        next_low = F.max("low") + left["point"] * width
        fraction = F.try_divide(
            F.abs(left["slope"]), F.abs(left["slope"]) + F.abs(right["slope"])
        )
        brackets = slopes.groupBy(*group_stats.columns).agg(
            next_low.alias("low"),
            (next_low + F.coalesce(fraction, F.lit(0.5)) * width).alias("estimate"),
        )
    return brackets


def _log_pmf_ratio_to_zero() -> Column:
    """Return ln(P(value) / P(0)) under the fitted distribution."""
    value = F.col("value")
    mean = F.col("mean")
    dispersion = F.col("dispersion")
    shape = 1 / dispersion
    poisson_term = value * F.log(mean)
    nbinom_term = (
        log_gamma(value + shape) - log_gamma(shape) - value * F.log1p(shape / mean)
    )
    log_ratio = F.when(dispersion > 0, nbinom_term).otherwise(poisson_term) - log_gamma(
        value + 1
    )
    return F.when(value > 0, log_ratio).otherwise(0.0)
