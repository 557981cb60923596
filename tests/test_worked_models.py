"""Tests for models and feature reports on small synthetic datasets with hand-computed results."""

import inspect
from dataclasses import replace
from datetime import datetime
from math import log, sqrt
from unittest import mock

import pytest

from postpulse.errors import ModelMismatchError
from postpulse.models import logistic, regression, selection
from postpulse.models.logistic import PopularityModel
from postpulse.operators import feature_analysis
from postpulse.plans.catalog import JOBS
from postpulse.session import create_local_df
from postpulse.sources import schemas
from postpulse.storage.location import Location
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_timestamp, write_dataset

FEATURE_SCHEMA = "content_length bigint, prior_engagement bigint"
CONFUSION_MATRIX_COLUMNS = ("tp", "fp", "fn", "tn")
JANUARY = datetime(2024, 1, 31, 23, 59, 59)
FEBRUARY = datetime(2024, 2, 1)

# Baseline odds are 1:9 and triple for every 16 characters or unit of prior engagement.
LOG_3 = log(3)
MODEL = PopularityModel(
    -2 * LOG_3,
    {"content_length": LOG_3 / 16, "prior_engagement": LOG_3},
    label_threshold=0.0,
)
TRAIN_ROWS = [(1, 0, 0, 0), (2, 16, 0, 1), (3, 32, 1, 1), (4, 48, 3, 1)]
# Predicted probabilities for the test rows are 0.16, 0.25, 0.5, 0.84 and 1.
TEST_ROWS = [
    (11, 8, 0, 0),
    (12, 16, 0, 1),
    (13, 32, 0, 1),
    (14, 24, 2, 0),
    (15, 16, 1000, 1),
]

# Baseline odds are 1:2, and each feature has an odds ratio of 3.
GROUPED_EXAMPLES = [
    (length, prior_engagement, int(index < n_popular))
    for length, prior_engagement, n_popular, n in [
        (0, 0, 1, 3),
        (1, 0, 3, 5),
        (0, 1, 3, 5),
        (1, 1, 9, 11),
    ]
    for index in range(n)
]

JOBS_REUSING_MODEL = [
    name
    for name, job in JOBS.items()
    if "model_dir" in inspect.signature(job).parameters and "challenger" not in name
]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    folder = Location(spark, str(tmp_path_factory.mktemp("saved")))
    MODEL.save(folder / "model.json")
    rows = [
        (*row, JANUARY if row[0] < 13 else FEBRUARY) for row in TRAIN_ROWS + TEST_ROWS
    ]
    schema = f"post_id bigint, {FEATURE_SCHEMA}, label int, created_at timestamp_ntz"
    (folder / "examples").write_table(
        create_local_df(spark, rows, schema).selectExpr(
            "*",
            "7L AS user_id",
            "bigint(label) AS engagement",
            "0D AS threshold",
            "if(post_id < 10, 'train', 'test') AS split",
        )
    )
    return folder


@pytest.fixture(scope="module")
def run(spark, saved, tmp_path_factory):
    """Return a job runner that uses the saved model and fails if the job tries to fit one."""
    data_dir = write_dataset(
        tmp_path_factory.mktemp("new"),
        posts=[(1, 7, "", make_timestamp("08:00"))],
        interactions=[
            (n, 1, 2, "like", make_timestamp(f"1{n}:00"), make_timestamp("13:00"))
            for n in range(3)
        ],
        new_posts=[
            (21, 7, "x" * 56, make_timestamp("12:00")),
            (22, None, "x" * 24, make_timestamp("12:00")),
        ],
    )

    def run_job(name, **options):
        with mock.patch.object(
            logistic, "fit", side_effect=AssertionError("fitted again")
        ):
            return JOBS[name](spark, data_dir, model_dir=saved.path, **options)

    return run_job


@pytest.fixture
def five_posts(table):
    rows = [(10, 0, 0, 0), (20, 0, 2, 0), (20, 0, 2, 0), (30, 1, 4, 1), (50, 9, 12, 1)]
    return table(f"{FEATURE_SCHEMA}, engagement bigint, label int", rows).selectExpr(
        "*", "2D threshold"
    )


@pytest.mark.parametrize("name", JOBS_REUSING_MODEL)
def test_saved_model_is_not_refitted(run, name):
    assert run(name).collect()


@pytest.mark.parametrize(
    "change",
    [
        {"label_threshold": 3.0},
        {"label_metric": "first_day_engagement"},
        {"coefficients": {"hour_of_day": 1.0}},
    ],
)
def test_require_match_rejects_mismatched_model(saved, change):
    with pytest.raises(ModelMismatchError):
        replace(MODEL, **change).require_match((saved / "examples").read_table())


def test_popular_post_with_probability_one_half_is_false_negative(run):
    assert_rows_equal(
        run("missed_popular_posts"), [(12, 7, 16, 0, 1, 0.25), (13, 7, 32, 0, 1, 0.5)]
    )


def test_decision_threshold_is_exclusive(run):
    sweep_df = run("decision_threshold_sweep").filter("cutoff_pct IN (45, 50, 85)")
    expected = [(45, 2, 1, 1, 1, 2 / 3), (50, 1, 1, 2, 1, 0.4), (85, 1, 0, 2, 2, 0.5)]
    assert_rows_equal(
        sweep_df.select("cutoff_pct", *CONFUSION_MATRIX_COLUMNS, "f1"), expected
    )


def test_recall_target_cutoff_is_inclusive(run):
    cutoffs_df = run("recall_target_cutoffs", percents=[66, 67])
    expected = [(66, 0.75, 1, 1, 2, 1), (67, 0.25, 3, 1, 0, 1)]
    assert_rows_equal(
        cutoffs_df.select("target_recall_pct", "cutoff", *CONFUSION_MATRIX_COLUMNS),
        expected,
    )


def test_calibration_puts_probability_one_in_top_band_and_omits_empty_bands(run):
    bands_df = run("probability_calibration").select("band", "n_posts", "n_popular")
    assert_rows_equal(bands_df, [(1, 1, 0), (2, 1, 1), (5, 1, 1), (8, 1, 0), (9, 1, 1)])


def test_segments_split_at_month_boundary_and_above_median(run):
    assert_rows_equal(
        run("model_errors_by_segment").select("segment", *CONFUSION_MATRIX_COLUMNS),
        [
            ("2024-01", 0, 0, 1, 1),
            ("2024-02", 1, 1, 1, 0),
            ("short", 1, 1, 1, 1),
            ("long", 0, 0, 1, 0),
            ("none", 0, 0, 2, 1),
            ("some", 1, 1, 0, 0),
        ],
    )


def test_feature_effects_use_sample_stddev_of_train_split(run):
    assert_rows_equal(
        run("feature_effects").select(
            "feature", "odds_ratio_per_unit", "odds_ratio_per_sd"
        ),
        [
            ("content_length", 3 ** (1 / 16), 3 ** sqrt(5 / 3)),
            ("prior_engagement", 3.0, 3 ** sqrt(2)),
        ],
    )


def test_explanations_use_train_feature_means_as_baseline(run):
    columns = (
        "baseline_logit",
        "content_length_effect",
        "prior_engagement_effect",
        "main_reason",
    )
    assert_rows_equal(
        run("explain_new_post_predictions").select("post_id", *columns),
        [
            (21, LOG_3 / 2, 2 * LOG_3, LOG_3, "content_length"),
            (22, LOG_3 / 2, 0.0, -LOG_3, "prior_engagement"),
        ],
    )


def test_cross_validation_evaluates_on_held_out_fold(table):
    rows = [
        (x, y, label ^ flip, 98 + flip)
        for x, y, label in GROUPED_EXAMPLES
        for flip in (0, 1)
    ]
    assert_rows_equal(
        selection.cross_validate(
            table(f"{FEATURE_SCHEMA}, label int, bucket int", rows), folds=2
        ),
        [
            (0, 24, 24, log(2), -LOG_3, -LOG_3, 7 / 24, 1 / 3, 1 / 16),
            (1, 24, 24, -log(2), LOG_3, LOG_3, 7 / 24, 6 / 21, 6 / 8),
        ],
    )


def test_constant_feature_does_not_change_log_loss(table):
    rows = [(*row, 0, "train") for row in GROUPED_EXAMPLES] + [
        (n, n, n, 0, "test") for n in (0, 1)
    ]
    examples_df = table(
        f"{FEATURE_SCHEMA}, label int, prior_activity bigint, split string", rows
    )
    one_feature_loss = log(2 * 4 / 3) / 2
    two_feature_loss = log(3 / 2 * 11 / 9) / 2
    assert_rows_equal(
        selection.compare_feature_sets(examples_df).select("feature_set", "log_loss"),
        [(name, one_feature_loss) for name in ("length", "received", "length_made")]
        + [(name, two_feature_loss) for name in ("length_received", "all", "all_log")],
    )


def test_only_balanced_weights_predict_minority_class(table):
    train_rows = [(0, 1)] * 23 + [(0, 9)] + [(1, 1)] * 3 + [(1, 9)]
    splits = {"train": train_rows, "test": [(1, 9), (1, 1), (0, 1)]}
    rows = [
        (x, 0, engagement, split)
        for split, posts in splits.items()
        for x, engagement in posts
    ]
    examples_df = table(f"{FEATURE_SCHEMA}, engagement bigint, split string", rows)
    assert_rows_equal(
        selection.compare_class_weights(examples_df),
        [("plain", 0, 0, 1, 2, None, 0.0), ("balanced", 1, 1, 0, 1, 0.5, 1.0)],
    )


def test_backtest_excludes_like_at_month_start_from_training(table):
    posts = [(n, n // 4, 0, 0, JANUARY) for n in range(8)]
    posts += [(8, 1, 0, 1, FEBRUARY), (9, 1, 0, 0, FEBRUARY), (10, 0, 0, 0, FEBRUARY)]
    like_timestamps = {0: JANUARY, 1: FEBRUARY, 5: JANUARY, 6: JANUARY, 7: JANUARY}
    backtest_df = selection.monthly_backtest(
        table(
            f"post_id bigint, {FEATURE_SCHEMA}, engagement bigint, created_at timestamp_ntz",
            posts,
        ),
        table(
            schemas.INTERACTIONS_SCHEMA,
            [(n, n, 2, "like", ts, ts) for n, ts in like_timestamps.items()],
        ),
    )
    assert_rows_equal(backtest_df, [("2024-02", 8, 3, 0.5, 2 / 3, 0.5, 1.0)])


def test_regression_recovers_power_law(table):
    train_rows = [
        (x, y, 2 * (1 + x) * (1 + y) ** 2 - 1, "train") for x in (0, 1) for y in (0, 1)
    ]
    rows = [*train_rows, (0, 0, 3, "test"), (1, 1, 15, "test")]
    examples_df = table(f"{FEATURE_SCHEMA}, engagement bigint, split string", rows)
    expected = (4, 2, log(2), 1.0, 2.0, log(2) / sqrt(2), 0.5)
    assert_rows_equal(regression.engagement_regression(examples_df), [expected])


def test_posts_at_threshold_are_not_popular(five_posts):
    assert_rows_equal(
        feature_analysis.threshold_sensitivity(five_posts, [50, 75, 90]),
        [
            (50, 2.0, 2, 0.4, 0.8, 40.0, 5.0),
            (75, 4.0, 1, 0.2, 0.6, 50.0, 9.0),
            (90, 8.8, 1, 0.2, 0.6, 50.0, 9.0),
        ],
    )


def test_equal_values_share_a_band(five_posts):
    expected = [(1, 1, 3, 0, 0.0, 2.0), (3, 3, 1, 1, 1.0, 4.0), (4, 4, 1, 1, 1.0, 12.0)]
    assert_rows_equal(feature_analysis.popularity_by_bands(five_posts), expected)


def test_drift_keeps_empty_bands(table, five_posts):
    drift_df = feature_analysis.feature_drift(
        five_posts, table(FEATURE_SCHEMA, [(20, 0), (21, 0), (21, 0)])
    )
    counts = [(3, 1), (0, 0), (1, 2), (1, 0)]
    shares = [(3.5 / 7, 0.3), (0.5 / 7, 0.1), (1.5 / 7, 0.5), (1.5 / 7, 0.1)]
    psi = sum(
        (current - baseline) * log(current / baseline) for baseline, current in shares
    )
    expected = [
        ("content_length", n + 1, *counts[n], *shares[n], psi) for n in range(4)
    ]
    assert_rows_equal(drift_df.filter("feature = 'content_length'"), expected)


def test_correlation_averages_tied_ranks_and_is_null_for_constant_column(table):
    rows = [(1, 1, 1, 0), (2, 2, 3, 0), (3, 2, 2, 0), (4, 9, 4, 0)]
    posts_df = table("post_id bigint, x bigint, y bigint, z bigint", rows)
    assert_rows_equal(
        feature_analysis.correlation_matrix(posts_df, ["x", "y", "z"]),
        [
            ("x", "y", 4, 12 / sqrt(205), sqrt(0.9)),
            *[(column, "z", 4, None, None) for column in "xy"],
        ],
    )
