"""Logistic regression model that predicts which posts become popular."""

import logging
import math
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postpulse.errors import (
    ConvergenceError,
    ModelMismatchError,
    NothingToLearnError,
    TrainingDataError,
)
from postpulse.functions.numeric import ZERO_TOLERANCE, sample_variance
from postpulse.functions.probability import log_loss, sigmoid
from postpulse.operators.examples import FEATURES
from postpulse.operators.relational import inline_named_rows
from postpulse.session import cached, create_local_df
from postpulse.storage.location import Location

DECISION_THRESHOLD = 0.5

# Column name for each term in reports that have one row per model.
TERM_COLUMNS = {
    "intercept": "intercept",
    "content_length": "length_coefficient",
    "prior_engagement": "history_coefficient",
}

# The 97.5th percentile of the standard normal distribution.
Z_CRITICAL = 1.959964

# Relative step size. Newton's method converges quadratically, so the error left is about its square.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 150

# A warm start that needs more steps than this is no better than a cold start.
_MAX_WARM_START_STEPS = 10

# One misclassified post has a higher loss than this, so a lower total implies separable classes.
_SEPARABLE_LOSS = 0.25

# Matrices with a larger condition number are treated as singular.
_MAX_CONDITION_NUMBER = 1e13

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PopularityModel:
    """A fitted model, with unstandardised `coefficients` keyed by feature name.

    It predicts whether `label_metric` is strictly greater than `label_threshold`. Scoring is a plain
    column expression, so it needs no feature vectors and also works on streaming DataFrames.
    """

    intercept: float
    coefficients: dict[str, float]
    penalty: float = 0.0
    label_metric: str = "engagement"
    label_threshold: float | None = None

    @property
    def terms(self) -> dict[str, float]:
        """The intercept followed by the coefficients."""
        return {"intercept": self.intercept, **self.coefficients}

    def logit(self) -> Column:
        """Return the log-odds of a post being popular."""
        effects = (weight * F.col(name) for name, weight in self.coefficients.items())
        return sum(effects, F.lit(self.intercept))

    def score(self, df: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
        """Add `logit`, `probability` and `prediction` to feature rows. Labels are not required."""
        return with_predictions(df.withColumn("logit", self.logit()), threshold)

    def require_match(self, examples: DataFrame) -> None:
        """Raise `ModelMismatchError` unless the examples match the model's features and label definition."""
        required_columns = (*self.coefficients, self.label_metric, "threshold", "label")
        if missing := [
            name for name in required_columns if name not in examples.columns
        ]:
            raise ModelMismatchError(
                f"the examples lack the model's {', '.join(missing)}"
            )
        if not examples.filter(F.col("threshold") != self.label_threshold).isEmpty():
            raise ModelMismatchError(
                f"the model predicts {self.label_metric} above {self.label_threshold}, "
                "but the examples are labelled by another threshold"
            )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `term` with its `coefficient`."""
        return create_local_df(
            spark, self.terms.items(), "term string, coefficient double"
        )

    def save(self, file: Location) -> None:
        """Save the model as JSON, which preserves full precision."""
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> "PopularityModel":
        """Load a saved model."""
        return cls(**file.read_json())


def with_predictions(df: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Derive `probability` from `logit`, and add `prediction`, which is 1 strictly above `threshold`."""
    return df.withColumn("probability", sigmoid(F.col("logit"))).withColumn(
        "prediction", (F.col("probability") > threshold).cast("int")
    )


def fit(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    penalty: float = 0.0,
    balanced: bool = False,
    start: PopularityModel | None = None,
) -> PopularityModel:
    """Fit `label` on `features` by maximum likelihood, with an intercept.

    `penalty` is the L2 (ridge) regularisation strength on the standardised coefficients. `balanced`
    gives both classes the same total weight. Constant features get a coefficient of 0. If `train`
    has a `threshold` column, the model records it as the label threshold.

    Posts with identical features and label are pre-aggregated into one weighted row. The likelihood
    is unchanged, but each solver pass scans far fewer rows. Passing a model fitted on similar data
    as `start` warm-starts the solver, which saves most passes and converges to the same optimum.

    Raises `TrainingDataError` if there are no rows, a single class, or null or infinite values.
    """
    threshold = (
        F.col("threshold")
        if "threshold" in train.columns
        else F.lit(None).cast("double")
    )
    aggregated = train.groupBy(
        *[F.col(name).cast("double") for name in (*features, "label")]
    ).agg(F.count("*").alias("weight"), F.max(threshold).alias("threshold"))
    with cached(aggregated):
        profile = _profile_and_validate(aggregated, features)
        weighted = (
            _balance_class_weights(aggregated, profile) if balanced else aggregated
        )
        scales = {
            name: scale for name, scale in zip(features, profile.stddevs) if scale > 0
        }
        if scales:
            model = _fit_coefficients(weighted, scales, profile.n, penalty, start)
        else:
            odds = (
                1 if balanced else profile.n_popular / (profile.n - profile.n_popular)
            )
            model = PopularityModel(math.log(odds), {})
    coefficients = {name: model.coefficients.get(name, 0.0) for name in features}
    return PopularityModel(
        model.intercept, coefficients, penalty, label_threshold=profile.threshold
    )


def _profile_and_validate(aggregated: DataFrame, features: Sequence[str]) -> Row:
    finite_checks = [
        F.coalesce(F.abs(name) < math.inf, F.lit(False)) for name in features
    ]
    profile = aggregated.agg(
        F.expr("sum(weight) AS n"),
        F.expr("max(threshold) AS threshold"),
        F.expr("sum(if(label = 1, weight, 0)) AS n_popular"),
        F.expr("bool_and(label <=> 0 OR label <=> 1) AS labelled"),
        F.array(*[F.bool_and(condition) for condition in finite_checks]).alias(
            "usable"
        ),
        F.array(*[_weighted_stddev(name) for name in features]).alias("stddevs"),
    ).collect()[0]
    if not profile.n:
        raise NothingToLearnError("there are no training rows")
    invalid_features = [
        name for name, is_valid in zip(features, profile.usable) if not is_valid
    ]
    if invalid_features:
        raise TrainingDataError(
            f"null or infinite values in feature {', '.join(invalid_features)}"
        )
    if not profile.labelled:
        raise TrainingDataError("every training label must be 0 or 1")
    if profile.n_popular in (0, profile.n):
        raise NothingToLearnError(
            f"all {profile.n} training rows belong to a single class"
        )
    return profile


def _weighted_stddev(column: str) -> Column:
    """Return an aggregate for the sample standard deviation, using `weight` as a frequency weight."""
    value, n = F.col(column), F.col("weight")
    sum_of_squares = F.sum(n * value * value) - F.sum(n * value) ** 2 / F.sum(n)
    return F.when(
        F.min(value) < F.max(value), F.sqrt(sum_of_squares / (F.sum(n) - 1))
    ).otherwise(0.0)


def _balance_class_weights(aggregated: DataFrame, profile: Row) -> DataFrame:
    n_popular = profile.n_popular
    n_unpopular = profile.n - profile.n_popular
    class_size = F.when(F.col("label") == 1, n_popular).otherwise(n_unpopular)
    return aggregated.withColumn(
        "weight", F.col("weight") / class_size * (profile.n / 2)
    )


def _fit_coefficients(
    aggregated: DataFrame,
    scales: dict[str, float],
    n_posts: int,
    penalty: float,
    start: PopularityModel | None,
) -> PopularityModel:
    """Run Newton's method from `start`, or from MLlib's fit if `start` is missing or does not converge.

    MLlib stops once the gradient is small. With heavy-tailed features the likelihood is so flat that
    the coefficients have not converged by then, and would vary with the partitioning. If the classes
    are separable there is no optimum, and the best model found is returned with a warning.
    """
    if start:
        coefficients = {name: start.coefficients.get(name, 0.0) for name in scales}
        initial = PopularityModel(start.intercept, coefficients, penalty)
        with suppress(ConvergenceError):
            model, converged = _refine_with_newton(
                initial, aggregated, scales, n_posts, _MAX_WARM_START_STEPS
            )
            if converged:
                return model
    initial = _fit_with_mllib(aggregated, scales, penalty)
    model, converged = _refine_with_newton(
        initial, aggregated, scales, n_posts, _MAX_NEWTON_STEPS
    )
    if not converged:
        _log.warning(
            "the fit on %s has no unique finite optimum; consider a penalty",
            list(scales),
        )
    return model


def _fit_with_mllib(
    aggregated: DataFrame, scales: dict[str, float], penalty: float
) -> PopularityModel:
    # Standardise here because MLlib's standardisation does not treat weights as frequency weights.
    scaled = aggregated.withColumns(
        {name: F.col(name) / scale for name, scale in scales.items()}
    )
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=penalty, standardization=False
    )
    fitted = regression.fit(
        VectorAssembler(inputCols=list(scales), outputCol="features").transform(scaled)
    )
    coefficients = {
        name: float(coef) / scales[name]
        for name, coef in zip(scales, fitted.coefficients)
    }
    return PopularityModel(fitted.intercept, coefficients, penalty)


def _refine_with_newton(
    model: PopularityModel,
    aggregated: DataFrame,
    scales: dict[str, float],
    n_posts: int,
    steps: int,
) -> tuple[PopularityModel, bool]:
    """Run Newton's method with step halving, and return the model and whether it converged."""

    def build_model(terms: np.ndarray) -> PopularityModel:
        intercept, *coefficients = terms.tolist()
        return PopularityModel(
            intercept, dict(zip(scales, coefficients)), model.penalty
        )

    ridge = n_posts * model.penalty * np.array([0.0, *scales.values()]) ** 2
    best = np.array(list(model.terms.values()))
    best_loss = math.inf
    improvement = math.inf
    step = np.zeros_like(best)
    term_scales = np.array([1.0, *scales.values()])
    for _ in range(steps):
        trial = best + step
        loss, gradient, information = _compute_likelihood_terms(
            build_model(trial), aggregated, F.col("weight")
        )
        loss += ridge @ trial**2 / 2
        if loss > best_loss * (1 + ZERO_TOLERANCE):
            step /= 2
            continue
        best, best_loss, improvement = trial, loss, best_loss - loss
        covariance = _invert_information_matrix(information + np.diag(ridge))
        if covariance is None or loss < _SEPARABLE_LOSS and not model.penalty:
            break
        step = covariance @ (gradient - ridge * best)
        if np.allclose(
            best + step, best, rtol=_CONVERGENCE_TOLERANCE, atol=1e-14 / term_scales
        ):
            return build_model(best + step), True
    else:
        if improvement > best_loss * ZERO_TOLERANCE:
            raise ConvergenceError(f"the fit on {list(scales)} did not converge")
    return build_model(best), False


def _compute_likelihood_terms(
    model: PopularityModel, df: DataFrame, weight: Column
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, log-likelihood gradient and Fisher information matrix in one pass."""
    design_columns = [F.lit(1.0), *map(F.col, model.coefficients)]
    n_terms = len(design_columns)
    probability = F.col("probability")
    residual = weight * (F.col("label") - probability)
    variance = weight * probability * (1 - probability)
    sums = model.score(df).agg(
        F.sum(weight * log_loss(F.col("logit"), F.col("label"))),
        *[F.sum(residual * x) for x in design_columns],
        *[F.sum(variance * (x * y)) for x in design_columns for y in design_columns],
    )
    loss, *totals = [total or 0.0 for total in sums.collect()[0]]
    return (
        loss,
        np.array(totals[:n_terms]),
        np.reshape(totals[n_terms:], (n_terms, n_terms)),
    )


def _invert_information_matrix(information: np.ndarray) -> np.ndarray | None:
    """Return the inverse, or None if singular. Rescaling makes the check independent of feature units."""
    sqrt_diagonal = np.sqrt(np.diag(information))
    if not sqrt_diagonal.all():
        return None
    scaling = np.outer(sqrt_diagonal, sqrt_diagonal)
    if np.linalg.cond(information / scaling) > _MAX_CONDITION_NUMBER:
        return None
    return np.linalg.inv(information / scaling) / scaling


def feature_effects(model: PopularityModel, train: DataFrame) -> DataFrame:
    """Compute the odds ratio of each `feature`, per unit and per standard deviation."""
    stddevs = train.agg(
        *[F.sqrt(sample_variance(f)).alias(f) for f in model.coefficients]
    )
    rows = {
        name: {"coefficient": F.lit(coefficient), "feature_stddev": F.col(name)}
        for name, coefficient in model.coefficients.items()
    }
    return stddevs.select(inline_named_rows("feature", rows)).selectExpr(
        "*",
        "coefficient * feature_stddev AS std_coefficient",
        "exp(coefficient) AS odds_ratio_per_unit",
        "exp(coefficient * feature_stddev) AS odds_ratio_per_sd",
    )


def explain(model: PopularityModel, df: DataFrame, train: DataFrame) -> DataFrame:
    """Score posts and decompose each logit into a training-mean baseline and per-feature effects.

    Adds `baseline_logit`, `<feature>_effect` and `main_reason`, the feature with the largest absolute
    effect. Ties go to the feature whose name sorts last.
    """
    features = list(model.coefficients)
    means = train.agg(*[F.avg(name).alias(name) for name in features]).collect()[0]
    baseline = model.intercept + sum(
        model.coefficients[name] * means[name] for name in features
    )
    effects = {
        name: model.coefficients[name] * (F.col(name) - means[name])
        for name in features
    }
    magnitudes = [
        F.struct(F.abs(e).alias("size"), F.lit(n).alias("name"))
        for n, e in effects.items()
    ]
    return model.score(df).withColumns(
        {
            "baseline_logit": F.lit(baseline),
            **{f"{name}_effect": effect for name, effect in effects.items()},
            "main_reason": F.array_max(F.array(*magnitudes))["name"],
        }
    )


def coefficient_significance(model: PopularityModel, train: DataFrame) -> DataFrame:
    """Run a Wald test per `term`, returning `std_error`, `z_stat` and `significant` at the 5% level.

    These columns are null if the information matrix is singular, for example with a constant feature.
    """
    _, _, information = _compute_likelihood_terms(model, train, F.lit(1.0))
    covariance = _invert_information_matrix(information)
    rows = [
        (*term, None if covariance is None else math.sqrt(covariance[index, index]))
        for index, term in enumerate(model.terms.items())
    ]
    return (
        create_local_df(
            train.sparkSession,
            rows,
            "term string, coefficient double, std_error double",
        )
        .withColumn("z_stat", F.try_divide("coefficient", "std_error"))
        .withColumn("significant", F.abs("z_stat") > Z_CRITICAL)
    )
