"""Tests that calibration matches isotonic regression by the pool adjacent violators algorithm."""

import random
from collections import defaultdict
from dataclasses import replace
from math import log

import numpy as np
import pytest

from postpulse.errors import ModelMismatchError, NothingToLearnError
from postpulse.models import calibration
from postpulse.models.calibration import Calibration
from postpulse.models.logistic import PopularityModel
from postpulse.plans.prediction.monitoring import (
    CALIBRATION_FILE,
    recalibrate_popularity_model,
)
from postpulse.plans.prediction.training import MODEL_FILE, score_new_posts
from tests.support.compare import assert_rows_equal

MODEL = PopularityModel(-3.0, {"content_length": 0.25})
ROW_SCHEMA = "content_length bigint, label int"


def pool_adjacent_violators(rows):
    """Return the fitted positive rate for each distinct content length, ordered by length."""
    labels_by_length, pools = defaultdict(list), []
    for length, label in sorted(rows):
        labels_by_length[length].append(label)
    for length, labels in labels_by_length.items():
        lengths = [length]
        while pools and np.mean(pools[-1][1]) > np.mean(labels):
            previous_pool = pools.pop()
            lengths, labels = previous_pool[0] + lengths, previous_pool[1] + labels
        pools.append((lengths, labels))
    return {length: np.mean(labels) for lengths, labels in pools for length in lengths}


@pytest.mark.parametrize("trend", [1, -1])
def test_curve_matches_reference_with_interpolation_and_clipping(table, folder, trend):
    rng = random.Random(0)
    lengths = [3 * rng.choice([100, rng.randrange(400)]) for _ in range(3000)]
    rows = [(n, int(rng.random() < 0.5 + trend * (n - 600) / 1300)) for n in lengths]
    calibration.fit(MODEL, table(ROW_SCHEMA, rows)).save(folder / CALIBRATION_FILE)

    test_lengths = range(-5, 1210)
    fitted_rates = pool_adjacent_violators(rows)
    posts_df = table("content_length bigint", zip([*test_lengths, None]))
    scored_df = Calibration.load(folder / CALIBRATION_FILE).score(MODEL, posts_df)
    expected = [
        *zip(
            test_lengths,
            np.interp(test_lengths, list(fitted_rates), list(fitted_rates.values())),
        ),
        (None, None),
    ]
    assert_rows_equal(
        scored_df.select("content_length", "calibrated_probability"), expected
    )


def test_threshold_is_exclusive_and_log_loss_is_clipped(table):
    curve = calibration.fit(
        MODEL, table(ROW_SCHEMA, [(0, 0), (10, 1), (20, 0), (30, 1)])
    )
    scored_df = curve.score(MODEL, table(ROW_SCHEMA, [(0, 1), (15, 1), (25, 1)]))
    predictions_df = scored_df.select("calibrated_probability", "prediction")
    assert_rows_equal(predictions_df, [(0.0, 0), (0.5, 0), (0.75, 1)])
    loss_df = scored_df.agg(calibration.mean_log_loss("calibrated_probability"))
    assert_rows_equal(loss_df, [(-(log(1e-6) + log(0.5) + log(0.75)) / 3,)])
    with pytest.raises(ModelMismatchError):
        curve.score(replace(MODEL, intercept=0.0), scored_df)


def test_fit_rejects_empty_input(table):
    with pytest.raises(NothingToLearnError):
        calibration.fit(MODEL, table(ROW_SCHEMA, []))


def test_saved_calibration_applies_to_new_posts_without_changing_model(
    spark, awkward_dir, folder
):
    model_file = folder / "saved" / MODEL_FILE
    curve_file = folder / CALIBRATION_FILE
    MODEL.save(model_file)
    recalibrate_popularity_model(
        spark, awkward_dir, folder.path, (folder / "saved").path
    )
    assert PopularityModel.load(model_file) == MODEL

    scored_pdf = score_new_posts(
        spark, awkward_dir, None, model_file.path, curve_file.path
    ).toPandas()
    curve = Calibration.load(curve_file)
    expected = np.interp(
        0.25 * scored_pdf.content_length - 3, curve.logits, curve.chances
    )
    assert np.allclose(scored_pdf.calibrated_probability, expected)
    assert (scored_pdf.prediction == (expected > 0.5)).all()
