"""Tail probabilities and special functions.

Spark SQL has no beta, gamma or error function, so these call the Commons Math library that ships
with Spark. They are intended for aggregated rows; the logistic functions use plain arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this, dof / (dof + t^2) is too close to 1 for the incomplete beta function.
_LARGE_DOF = 1e6

# The asymptotic series of the digamma function is accurate to about 1e-14 at or above this value.
_DIGAMMA_SERIES_START = 16


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    result = F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *[arg.cast("double") for arg in args],
    )
    return result.cast("double")


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return F.when(
        z.isNotNull(), _call_special_function("Erf", "erfc", F.abs(z) / 2**0.5)
    )


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t with `dof` degrees of freedom."""
    exact = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
    equivalent_z = t * (1 - 0.25 / dof) / F.sqrt(1 + t * t / (2 * dof))
    return F.when(t.isNotNull() & (dof <= _LARGE_DOF), exact).when(
        dof > _LARGE_DOF, normal_two_sided_p_value(equivalent_z)
    )


def log_gamma(x: Column) -> Column:
    """Return the natural logarithm of the gamma function, for x > 0."""
    return _call_special_function("Gamma", "logGamma", x)


def digamma_difference(x: Column, step: Column) -> Column:
    """Return digamma(x + step) - digamma(x), numerically stable even when x >> step."""

    def series_without_log(z: Column) -> Column:
        inv_sq = F.pow(z, -2)
        return -0.5 / z - inv_sq * (
            1 / 12 - inv_sq * (1 / 120 - inv_sq * (1 / 252 - inv_sq / 240))
        )

    recurrence_sum = sum(
        step / ((x + n) * (x + n + step)) for n in range(_DIGAMMA_SERIES_START)
    )
    shifted_x = x + _DIGAMMA_SERIES_START
    series = series_without_log(shifted_x + step) - series_without_log(shifted_x)
    return recurrence_sum + F.log1p(step / shifted_x) + series


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-logit))


def log_loss(logit: Column, label: Column) -> Column:
    """Return ln(1 + exp(logit)) - label * logit, without overflow for large logits."""
    return F.greatest(logit, F.lit(0.0)) - label * logit + F.log1p(F.exp(-F.abs(logit)))
