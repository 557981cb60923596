"""Compare popularity models across folds, feature sets, penalties, class weights and months.

Each comparison is a set of trials whose models are fitted concurrently and then evaluated in a
single pass. Pass materialised examples to these functions, since every fit reads them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.errors import NothingToLearnError
from postpulse.functions.periods import month_start
from postpulse.functions.probability import log_loss
from postpulse.models import logistic
from postpulse.models.evaluation import (
    OUTCOMES,
    METRIC_RATIOS,
    outcome_counts,
    with_metrics,
)
from postpulse.models.logistic import TERM_COLUMNS, PopularityModel
from postpulse.operators.engagement import deduplicate_reactions
from postpulse.operators.examples import FEATURES, TRAIN_PERCENT, is_test, is_train
from postpulse.operators.frequency import frequency_table, quantile
from postpulse.operators.relational import inline_named_rows
from postpulse.session import map_concurrently, create_local_df
from postpulse.storage.workspace import materialize

NUM_FOLDS = 5
PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)
VALIDATION_PERCENT = 20
RARE_CLASS_QUANTILE = 0.9

_ALL_FEATURES = (*FEATURES, "prior_activity")
FEATURE_SETS = {
    "length": ("content_length",),
    "received": ("prior_engagement",),
    "length_received": ("content_length", "prior_engagement"),
    "length_made": ("content_length", "prior_activity"),
    "all": _ALL_FEATURES,
    "all_log": tuple(f"log_{name}" for name in _ALL_FEATURES),
}

_BACKTEST_SCHEMA = (
    "test_month string, n_train bigint, n_test bigint, threshold double, accuracy double, "
    "precision double, recall double"
)


@dataclass(frozen=True, eq=False)
class Trial:
    """Configuration of a model to fit on the `train` rows and evaluate on the `test` rows."""

    train: Column = field(default_factory=is_train)
    test: Column = field(default_factory=is_test)
    train_label: Column = field(default_factory=lambda: F.col("label"))
    test_label: Column = field(default_factory=lambda: F.col("label"))
    features: Sequence[str] = FEATURES
    penalty: float = 0.0
    balanced: bool = False


def fit_trials(
    examples: DataFrame, trials: Mapping[str, Trial]
) -> dict[str, PopularityModel | None]:
    """Fit a model per trial. A trial maps to None if its training rows are missing a class."""

    def fit_trial(trial: Trial) -> PopularityModel | None:
        train = examples.filter(trial.train).withColumn(
            "label", trial.train_label.cast("int")
        )
        try:
            return logistic.fit(train, trial.features, trial.penalty, trial.balanced)
        except NothingToLearnError:
            return None

    return dict(
        zip(trials, map_concurrently(examples.sparkSession, fit_trial, trials.values()))
    )


def evaluate_trials(
    examples: DataFrame,
    trials: Mapping[str, Trial],
    models: Mapping[str, PopularityModel | None],
) -> DataFrame:
    """Return row counts, coefficients, confusion counts, metrics and `log_loss` per `trial`.

    Coefficients and metrics that require a model are null for trials without one.
    """
    trial_columns = {
        name: {
            "in_train": trial.train,
            "label": F.when(trial.test, trial.test_label.cast("int")),
            "logit": (
                models[name].logit() if models[name] else F.lit(None).cast("double")
            ),
        }
        for name, trial in trials.items()
    }
    evaluation = (
        logistic.with_predictions(
            examples.select(inline_named_rows("trial", trial_columns))
        )
        .groupBy("trial")
        .agg(
            F.count_if("in_train").alias("n_train"),
            F.count("label").alias("n_test"),
            *outcome_counts(),
            F.avg(log_loss(F.col("logit"), F.col("label"))).alias("log_loss"),
        )
    )
    coefficients = create_local_df(
        examples.sparkSession,
        [
            (name, *[model.terms.get(term) if model else None for term in TERM_COLUMNS])
            for name, model in models.items()
        ],
        ", ".join(
            ["trial string", *(f"{name} double" for name in TERM_COLUMNS.values())]
        ),
    )
    results = coefficients.join(F.broadcast(evaluation), "trial", "left")
    return with_metrics(results.fillna(0, ["n_train", "n_test", *OUTCOMES]))


def run_trials(examples: DataFrame, trials: Mapping[str, Trial]) -> DataFrame:
    """Fit and evaluate the trials."""
    return evaluate_trials(examples, trials, fit_trials(examples, trials))


def cross_validate(examples: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Run k-fold cross-validation, returning coefficients and metrics per held-out `fold`."""
    fold = F.col("bucket") % folds
    trials = {str(k): Trial(train=fold != k, test=fold == k) for k in range(folds)}
    return run_trials(examples, trials).select(
        F.col("trial").cast("int").alias("fold"),
        "n_train",
        "n_test",
        *TERM_COLUMNS.values(),
        *METRIC_RATIOS,
    )


def compare_feature_sets(examples: DataFrame) -> DataFrame:
    """Return test metrics for each of `FEATURE_SETS`. `examples` must include `prior_activity`."""
    extended = examples.withColumns(
        {f"log_{name}": F.log1p(name) for name in _ALL_FEATURES}
    )
    trials = {name: Trial(features=features) for name, features in FEATURE_SETS.items()}
    return run_trials(extended, trials).select(
        F.col("trial").alias("feature_set"), "n_test", *METRIC_RATIOS, "log_loss"
    )


def tune_penalty(
    examples: DataFrame, penalties: Sequence[float] = PENALTIES
) -> tuple[DataFrame, PopularityModel]:
    """Return the results per `penalty` and the model with the lowest validation loss.

    Ties go to the smaller penalty. The last buckets of the training split serve as the validation
    set, so the test set is never used for tuning.
    """
    train_filter = F.col("bucket") < TRAIN_PERCENT - VALIDATION_PERCENT
    trials = {
        f"{penalty:g}": Trial(
            train=train_filter, test=is_train() & ~train_filter, penalty=penalty
        )
        for penalty in penalties
    }
    models = fit_trials(examples, trials)
    results = evaluate_trials(examples, trials, models).select(
        F.col("trial").alias("penalty"),
        *TERM_COLUMNS.values(),
        F.col("log_loss").alias("validation_log_loss"),
    )
    rows = results.collect()
    validated = [row for row in rows if row.validation_log_loss is not None]
    if not validated:
        raise NothingToLearnError(
            "tuning needs training rows of both classes and validation rows"
        )
    best = min(
        validated, key=lambda row: (row.validation_log_loss, float(row.penalty))
    ).penalty
    table = create_local_df(
        examples.sparkSession, rows, results.schema.toNullable().toDDL()
    )
    return table.withColumn("chosen", F.col("penalty") == best), models[best]


def compare_class_weights(
    examples: DataFrame, popular_quantile: float = RARE_CLASS_QUANTILE
) -> DataFrame:
    """Compare test results of 'plain' and 'balanced' class weights when popular posts are rare."""
    frequencies = frequency_table(examples, ["engagement"])
    (threshold,) = frequencies.agg(quantile(popular_quantile)).collect()[0]
    label = F.col("engagement") > F.lit(threshold)
    trials = {
        name: Trial(train_label=label, test_label=label, balanced=balanced)
        for name, balanced in (("plain", False), ("balanced", True))
    }
    return run_trials(examples, trials).select(
        F.col("trial").alias("weighting"), *OUTCOMES, "precision", "recall"
    )


def monthly_backtest(examples: DataFrame, interactions: DataFrame) -> DataFrame:
    """Train a model as of the start of each `test_month` and evaluate it on that month's posts.

    The training set is the posts published before the month, labelled by their engagement as of
    the month start. Its median engagement is the `threshold`, which also labels the test posts.
    Months whose training set is missing a class are omitted.
    """
    month_starts = examples.select(month_start("created_at")).distinct().collect()
    months = {start.isoformat()[:7]: start for (start,) in sorted(month_starts)[1:]}
    if not months:
        return create_local_df(examples.sparkSession, [], _BACKTEST_SCHEMA)

    snapshots = materialize(_with_engagement_before(examples, interactions, months))
    medians = (
        frequency_table(snapshots, list(months)).groupBy("metric").agg(quantile(0.5))
    )
    thresholds = dict(medians.collect())
    trials = {
        name: Trial(
            train=F.isnotnull(name),
            test=month_start("created_at") == start,
            train_label=F.col(name) > thresholds[name],
            test_label=F.col("engagement") > thresholds[name],
        )
        for name, start in months.items()
    }
    models = fit_trials(snapshots, trials)
    fitted_months = create_local_df(
        examples.sparkSession,
        [(name, thresholds[name]) for name in months if models[name]],
        "trial string, threshold double",
    )
    return (
        evaluate_trials(snapshots, trials, models)
        .join(F.broadcast(fitted_months), "trial")
        .select(
            F.col("trial").alias("test_month"),
            "n_train",
            "n_test",
            "threshold",
            *METRIC_RATIOS,
        )
    )


def _with_engagement_before(
    examples: DataFrame, interactions: DataFrame, months: Mapping[str, date]
) -> DataFrame:
    """Add a column per month with engagement as of the month start, null if not yet published."""
    counts = (
        deduplicate_reactions(interactions, "post_id", "ts")
        .groupBy("post_id")
        .agg(
            *[
                F.count_if(F.col("ts") < start).alias(name)
                for name, start in months.items()
            ]
        )
    )
    joined = examples.join(counts, "post_id", "left").fillna(0, list(months))
    return joined.select(
        *FEATURES,
        "created_at",
        "engagement",
        *[
            F.when(F.col("created_at") < start, F.col(name)).alias(name)
            for name, start in months.items()
        ],
    )
