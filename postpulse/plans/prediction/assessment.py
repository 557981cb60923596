"""Jobs that evaluate the popularity model on the held-out test set.

If `model_dir` is set, jobs evaluate the saved model instead of fitting one; see `Trained.on`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postpulse.models import evaluation
from postpulse.operators.examples import FEATURES
from postpulse.plans.prediction.training import Trained


def confusion_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count test set posts by label and prediction."""
    return evaluation.confusion_matrix(
        Trained.on(spark, data_dir, model_dir).scored_test
    )


def model_accuracy(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute test accuracy: the fraction of posts classified correctly."""
    return evaluation.with_metrics(confusion_matrix(spark, data_dir, model_dir)).select(
        "accuracy"
    )


def model_precision(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute test precision: the fraction of posts predicted popular that are actually popular."""
    return evaluation.with_metrics(confusion_matrix(spark, data_dir, model_dir)).select(
        "precision"
    )


def model_recall(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute test recall: the fraction of popular posts that are predicted popular."""
    return evaluation.with_metrics(confusion_matrix(spark, data_dir, model_dir)).select(
        "recall"
    )


def missed_popular_posts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the test set's false negatives: popular posts predicted as not popular."""
    false_negatives = evaluation.get_false_negatives(
        Trained.on(spark, data_dir, model_dir).scored_test
    )
    return false_negatives.select(
        "post_id", "user_id", *FEATURES, "engagement", "probability"
    )


def decision_threshold_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the precision-recall trade-off across decision thresholds."""
    return evaluation.threshold_sweep(
        Trained.on(spark, data_dir, model_dir).scored_test
    )


def recall_target_cutoffs(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = evaluation.RECALL_TARGET_PERCENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Select a threshold per recall target on the training set, and evaluate it on the test set."""
    trained = Trained.on(spark, data_dir, model_dir)
    scored_train = trained.model.score(trained.train)
    return evaluation.cutoffs_for_recall(scored_train, trained.scored_test, percents)


def ranking_quality(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute threshold-independent metrics for both splits, with a majority-class baseline."""
    trained = Trained.on(spark, data_dir, model_dir)
    return evaluation.ranking_quality(trained.model.score(trained.examples), ["split"])


def probability_calibration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare predicted probabilities with the observed rate of popular posts."""
    return evaluation.calibration(Trained.on(spark, data_dir, model_dir).scored_test)


def model_errors_by_segment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Break down prediction errors by month, content length and whether the author has history."""
    trained = Trained.on(spark, data_dir, model_dir)
    return evaluation.errors_by_segment(trained.scored_test, trained.train)


def bootstrap_metric_intervals(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for test accuracy, precision and recall."""
    return evaluation.bootstrap_intervals(
        Trained.on(spark, data_dir, model_dir).scored_test
    )
