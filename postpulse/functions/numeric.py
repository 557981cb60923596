"""Arithmetic and aggregates that return null when undefined, not an error or a spurious value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-12


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def zero_if_negligible(value: Column | str) -> Column:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    column = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(column) < ZERO_TOLERANCE, 0.0).otherwise(column)


def correlation_from_covariance(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    """Return the correlation clamped to [-1, 1], or null if either variance is 0 or null."""
    ratio = F.try_divide(covariance, F.sqrt(variance_x * variance_y))
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def sample_variance(value: Column | str) -> Column:
    """Aggregate: sample variance, exactly 0 for a constant column regardless of merge order."""
    return F.var_samp(value) * (F.min(value) < F.max(value)).cast("int")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson's r. Unlike `corr`, returns null for a constant column in ANSI mode."""
    return correlation_from_covariance(
        F.covar_samp(x, y), sample_variance(x), sample_variance(y)
    )
