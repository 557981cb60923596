"""Experiments to improve the popularity model and check its stability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.probability import sigmoid
from postpulse.models import evaluation, forest, regression, selection, text
from postpulse.models.logistic import with_predictions
from postpulse.operators.examples import FEATURES, is_test, is_train
from postpulse.operators.relational import union_all
from postpulse.plans.inputs import read_examples
from postpulse.plans.prediction.training import MODEL_FILE, Trained
from postpulse.sources.tables import Dataset
from postpulse.storage.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)


def cross_validate_popularity_model(
    spark: SparkSession, data_dir: str, folds: int = selection.NUM_FOLDS
) -> DataFrame:
    """Measure the stability of coefficients and metrics across cross-validation folds."""
    return selection.cross_validate(read_examples(spark, data_dir), folds)


def tune_regularisation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the regularisation strength on a validation set, without using the test set.

    Writes the best model, including its penalty, to `model.json`.
    """
    results, best_model = selection.tune_penalty(read_examples(spark, data_dir))
    best_model.save(resolve_output_folder(spark, output_dir) / MODEL_FILE)
    return results


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature sets, measuring author history as reactions received or reactions made."""
    return selection.compare_feature_sets(
        read_examples(spark, data_dir, include_activity=True)
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the data up to the start of each month and evaluate on that month."""
    interactions = Dataset(spark, data_dir).interactions
    return selection.monthly_backtest(read_examples(spark, data_dir), interactions)


def weighted_top_decile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict top-decile posts with and without balanced class weights."""
    return selection.compare_class_weights(read_examples(spark, data_dir))


def engagement_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a post's amount of engagement instead of its binary popularity label."""
    return regression.engagement_regression(read_examples(spark, data_dir))


@scratch_scope()
def challenger_popularity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the logistic regression with a random forest using features known at publication.

    Writes `forest` (an MLlib pipeline that records its feature names), `test_predictions`, and
    `metrics` with one row per model. Returns the random forest's predictions.
    """
    baseline = Trained.on(spark, data_dir, model_dir)
    examples = materialize(forest.with_features(baseline.examples))
    folder = resolve_output_folder(spark, output_dir)
    model = forest.save(forest.fit(examples.filter(is_train())), folder / "forest")

    columns = ("post_id", "label", "logit", "probability", "prediction")
    scored = (folder / "test_predictions").write_table(
        forest.score(model, examples.filter(is_test())).select(*columns)
    )
    metrics = _compare_model_metrics(
        random_forest=scored, logistic_regression=baseline.scored_test
    )
    (folder / "metrics").write_table(metrics)
    return scored.drop("logit")


@scratch_scope()
def text_popularity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = text.NUM_BUCKETS,
    penalty: float = text.PENALTY,
) -> DataFrame:
    """Predict popularity from post text and measure the gain over length and history features.

    Writes `text_models` (the term weights and both classifiers), test set `metrics` for the
    baseline, text-only and combined models, and `test_predictions`, which it returns. The text
    models are reloaded from storage before scoring.
    """
    baseline = Trained.on(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    contents = Dataset(spark, data_dir).posts.select("post_id", "content")
    examples = baseline.examples.select("post_id", *FEATURES, "label", "split")
    examples = materialize(examples.join(contents, "post_id"), ["split"])
    text.fit(examples.filter(is_train()), buckets, penalty).save(folder / "text_models")

    models = text.TextModels.load(folder / "text_models")
    test = examples.filter(is_test()).withColumn(
        "baseline_logit", baseline.model.logit()
    )
    scored = materialize(models.score(test))
    predictions_by_model = {
        name: with_predictions(scored.withColumn("logit", F.col(f"{name}_logit")))
        for name in ("baseline", *text.CLASSIFIER_FEATURES)
    }
    probability_columns = [
        sigmoid(F.col(f"{name}_logit")).alias(f"{name}_probability")
        for name in ("baseline", "text")
    ]
    predictions = predictions_by_model["combined"].select(
        "post_id", "label", "n_terms", *probability_columns, "probability", "prediction"
    )
    tables = {
        "metrics": _compare_model_metrics(**predictions_by_model),
        "test_predictions": predictions,
    }
    return folder.write_tables(tables)["test_predictions"]


def _compare_model_metrics(**predictions_by_model: DataFrame) -> DataFrame:
    """Return one row of ranking and classification metrics per `model`."""
    predictions = union_all(
        df.select(F.lit(name).alias("model"), "label", "logit", "prediction")
        for name, df in predictions_by_model.items()
    )
    classification_metrics = evaluation.classification_metrics(predictions, ["model"])
    return evaluation.ranking_quality(predictions, ["model"]).join(
        F.broadcast(classification_metrics), "model"
    )
