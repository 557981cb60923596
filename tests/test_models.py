"""Tests for model training, persistence and evaluation."""

import math
from unittest import mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from postpulse.errors import NothingToLearnError, TrainingDataError
from postpulse.models import evaluation, forest, logistic
from postpulse.models.logistic import PopularityModel
from postpulse.operators.examples import build_examples
from postpulse.plans.inputs import read_examples
from postpulse.plans.prediction import experiments, training
from postpulse.sources.tables import Dataset
from tests.support.compare import assert_matches_definition, assert_rows_equal

EXAMPLE_SCHEMA = "content_length double, prior_engagement double, label int"

# Each feature triples the odds, taking the positive rate from 1/4 up to 3/4.
TRIPLING_ODDS_ROWS = [
    (length, prior_engagement, int(index < n_popular))
    for length, prior_engagement, n_popular in [
        (20, 0, 1),
        (120, 0, 2),
        (20, 10, 2),
        (120, 10, 3),
    ]
    for index in range(4)
]


@pytest.fixture
def scored(table):
    """Return a factory that builds scored posts from confusion matrix counts."""

    def build(**outcome_counts):
        rows = [
            evaluation.OUTCOMES[name]
            for name, count in outcome_counts.items()
            for _ in range(count)
        ]
        return table("label int, prediction int", rows)

    return build


def test_fit_matches_closed_form_and_round_trips_through_save_and_load(table, folder):
    model = logistic.fit(table(EXAMPLE_SCHEMA, TRIPLING_ODDS_ROWS))
    expected = np.array([-1.2, 0.01, 0.1]) * math.log(3)
    assert list(model.terms.values()) == pytest.approx(expected, rel=1e-9)

    model.save(folder / "model.json")
    loaded = PopularityModel.load(folder / "model.json")
    assert loaded == model
    new_posts = table(
        "content_length bigint, prior_engagement bigint",
        [(220, 10), (20, 0), (120, 10)],
    )
    scores = loaded.score(new_posts).drop("logit")
    assert_rows_equal(scores, [(220, 10, 0.9, 1), (20, 0, 0.25, 0), (120, 10, 0.75, 1)])


@pytest.mark.parametrize("history", [1e7, 1e12])
def test_fit_is_stable_with_extreme_feature_value(table, history):
    model = logistic.fit(table(EXAMPLE_SCHEMA, [*TRIPLING_ODDS_ROWS, (20, history, 1)]))
    expected = np.array([-1.2, 0.01, 0.1]) * math.log(3)
    assert list(model.terms.values()) == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_warm_start_reaches_same_optimum_using_only_newton_steps(table, penalty):
    initial_model = logistic.fit(
        table(EXAMPLE_SCHEMA, [*TRIPLING_ODDS_ROWS, (70, 5, 1)])
    )
    cold_started = logistic.fit(
        table(EXAMPLE_SCHEMA, TRIPLING_ODDS_ROWS), penalty=penalty
    )
    with mock.patch.object(logistic, "LogisticRegression", side_effect=AssertionError):
        warm_started = logistic.fit(
            table(EXAMPLE_SCHEMA, TRIPLING_ODDS_ROWS),
            penalty=penalty,
            start=initial_model,
        )
    assert warm_started.terms == pytest.approx(cold_started.terms, rel=1e-9)


@pytest.mark.parametrize("slope", [-0.2, 50.0])
def test_bad_warm_start_is_discarded(table, caplog, slope):
    initial_model = PopularityModel(
        3.0, {"content_length": slope, "retired_feature": 1.0}
    )
    model = logistic.fit(table(EXAMPLE_SCHEMA, TRIPLING_ODDS_ROWS), start=initial_model)
    expected = np.array([-1.2, 0.01, 0.1]) * math.log(3)
    assert list(model.terms.values()) == pytest.approx(expected, rel=1e-9)
    assert "optimum" not in caplog.text


def test_fit_backtracks_when_newton_step_overshoots(table, caplog):
    model = logistic.fit(
        table(
            EXAMPLE_SCHEMA,
            [*TRIPLING_ODDS_ROWS, (5e4, 1e9, 1), (3e4, 5, 1), (20, 300, 0)],
        )
    )
    assert model.coefficients["prior_engagement"] == pytest.approx(-5.848e-7, rel=1e-3)
    assert "optimum" not in caplog.text


@pytest.mark.parametrize("seed", range(4))
def test_fit_converges_on_heavy_tailed_features(table, seed):
    rng = np.random.default_rng(seed)
    design = np.column_stack([np.ones(60), np.floor(rng.pareto(0.25, (60, 2)))])
    labels = (rng.random(60) < 0.3 + 0.6 * (design[:, 1] > 20)).astype(int)
    model = logistic.fit(
        table(EXAMPLE_SCHEMA, zip(*design.T[1:].tolist(), labels.tolist()))
    )
    fitted = np.exp(-np.logaddexp(0, -design @ list(model.terms.values())))
    standard_errors = np.sqrt(fitted * (1 - fitted) @ design**2)
    assert np.allclose((labels - fitted) @ design / standard_errors, 0, atol=1e-6)


def test_zero_logit_predicts_negative_and_saturated_probabilities_rank_by_logit(table):
    posts = table(
        "post_id bigint, x double", [(1, 0.0), (2, 900.0), (3, 1000.0), (4, -1000.0)]
    )
    top_posts = evaluation.get_top_posts(
        PopularityModel(0.0, {"x": 1.0}).score(posts), k=4
    )
    assert_rows_equal(
        top_posts.select("place", "post_id", "probability", "prediction"),
        [(1, 3, 1.0, 1), (2, 2, 1.0, 1), (3, 1, 0.5, 0), (4, 4, 0.0, 0)],
    )


@pytest.mark.parametrize(
    ("rows", "error", "message"),
    [
        ([], NothingToLearnError, "no training rows"),
        ([(1, 1, 1), (2, 2, 1)], NothingToLearnError, "single class"),
        ([(1, 1, 0), (2, None, 1)], TrainingDataError, "feature prior_engagement"),
        ([(math.nan, 1, 0), (2.0, 2, 1)], TrainingDataError, "feature content_length"),
        ([(1, 1, 0), (2, 2, 1), (3, 3, None)], TrainingDataError, "0 or 1"),
    ],
)
def test_invalid_training_data_raises_descriptive_error(table, rows, error, message):
    with pytest.raises(error, match=message):
        logistic.fit(table(EXAMPLE_SCHEMA, rows))


def test_constant_feature_yields_zero_coefficient_and_null_standard_errors(table):
    train = table(
        EXAMPLE_SCHEMA, [(length, 7, label) for length, _, label in TRIPLING_ODDS_ROWS]
    )
    model = logistic.fit(train)
    assert model.coefficients == pytest.approx(
        {"content_length": 2 * math.log(5 / 3) / 100, "prior_engagement": 0}
    )
    significance = logistic.coefficient_significance(model, train)
    assert_rows_equal(
        significance.select("std_error", "z_stat", "significant"), [(None,) * 3] * 3
    )


def test_perfectly_separable_data_is_classified_correctly(table):
    train = table(
        EXAMPLE_SCHEMA, [(length, length % 3, int(length > 4)) for length in range(10)]
    )
    assert logistic.fit(train).score(train).filter("label != prediction").isEmpty()


def test_classification_metrics_including_zero_denominators(scored):
    actual = evaluation.classification_metrics(scored(tp=7, fp=2, fn=3, tn=8))
    assert_rows_equal(actual, [(7, 2, 3, 8, 0.75, 7 / 9, 0.7)])
    assert_rows_equal(
        evaluation.classification_metrics(scored(tn=2)), [(0, 0, 0, 2, 1.0, None, None)]
    )


def test_bootstrap_intervals_match_row_level_resampling(scored):
    posts = scored(tp=230, fp=70, fn=100, tn=270)
    outcomes = np.array(posts.collect())
    label, prediction = (
        np.random.default_rng(2).choice(outcomes, (4000, len(outcomes))).T
    )
    true_positives = (label & prediction).sum(axis=0)
    resampled = {
        "accuracy": (label == prediction).mean(axis=0),
        "precision": true_positives / prediction.sum(axis=0),
        "recall": true_positives / label.sum(axis=0),
    }
    actual = evaluation.bootstrap_intervals(posts)
    expected = [
        (name, *np.percentile(samples, [2.5, 97.5]))
        for name, samples in resampled.items()
    ]
    assert_rows_equal(
        actual.select("metric", "ci_low", "ci_high"), expected, abs_tol=0.005
    )
    assert_rows_equal(
        actual,
        evaluation.bootstrap_intervals(posts.repartition(3)),
        rel_tol=0,
        abs_tol=0,
    )


def test_bootstrap_interval_is_null_for_undefined_metric(scored):
    actual = evaluation.bootstrap_intervals(scored(fn=1, tn=3)).filter(
        "metric != 'accuracy'"
    )
    assert_rows_equal(
        actual, [("precision", 0, None, None, None), ("recall", 1, 0.0, 0.0, 0.0)]
    )


def test_score_new_posts_uses_given_model_and_is_idempotent(spark, awkward_dir, folder):
    model_file = folder / "given.json"
    PopularityModel(math.log(3), {"content_length": 0.0}).save(model_file)
    for _ in range(2):
        stored = training.score_new_posts(
            spark, awkward_dir, folder.path, model_file.path
        )
    expected = Dataset(spark, awkward_dir).new_posts.select("post_id", F.lit(0.75))
    assert_rows_equal(stored.select("post_id", "probability"), expected)


def test_prediction_run_writes_output_of_each_step(spark, awkward_dir, folder):
    metrics = training.popularity_prediction_run(
        spark, awkward_dir, folder.path
    ).first()
    assert (folder / "examples" / "split=train").read_table().count() == metrics.n_train
    assert (folder / "test_predictions").read_table().count() == metrics.n_test
    model = PopularityModel.load(folder / training.MODEL_FILE)
    assert_matches_definition(
        model.coefficient_table(spark), "fit_popularity_model", awkward_dir
    )


def test_tuning_saves_best_model_with_its_penalty(spark, awkward_dir, folder):
    results = experiments.tune_regularisation(spark, awkward_dir, folder.path)
    (best,) = results.filter("chosen").collect()
    model = PopularityModel.load(folder / training.MODEL_FILE)
    assert (model.penalty, model.intercept) == (float(best.penalty), best.intercept)


def test_random_forest_outperforms_logistic_regression_on_holdout_set(
    spark, sample_dir, folder
):
    rows = experiments.challenger_popularity_model(
        spark, sample_dir, folder.path
    ).collect()
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    pos_scores, neg_scores = (
        np.array([r.probability for r in rows if r.label == y]) for y in (1, 0)
    )
    roc_auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2

    metrics = {row.model: row for row in (folder / "metrics").read_table().collect()}
    assert metrics["random_forest"].roc_auc == pytest.approx(roc_auc)
    assert metrics["logistic_regression"].n_posts == len(rows)
    assert roc_auc > metrics["logistic_regression"].roc_auc
    saved_model = PipelineModel.load((folder / "forest").path)
    assert saved_model.stages[0].getInputCols() == list(forest.FEATURES)


def test_random_forest_is_independent_of_partitioning(spark, awkward_dir):
    features = forest.with_features(read_examples(spark, awkward_dir))
    original_scores, repartitioned_scores = (
        forest.score(forest.fit(train, trees=5), features).select(
            "post_id", "probability"
        )
        for train in (features, features.repartition(3))
    )
    assert_rows_equal(original_scores, repartitioned_scores, rel_tol=0, abs_tol=0)


def test_random_forest_features_do_not_leak_future_data(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    cutoff = "TIMESTAMP_NTZ '2024-02-15 03:00:00'"

    def build_features_before_cutoff(posts, interactions):
        features = forest.with_features(build_examples(posts, interactions))
        return features.filter(f"created_at < {cutoff}").select(
            "post_id", *forest.FEATURES
        )

    snapshot = dataset.posts.filter(
        f"created_at < {cutoff}"
    ), dataset.interactions.filter(f"ts < {cutoff}")
    assert_rows_equal(
        build_features_before_cutoff(*snapshot),
        build_features_before_cutoff(dataset.posts, dataset.interactions),
    )
