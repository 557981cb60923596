"""Tests for revised-post analysis and saved model evaluation with hand-computed results."""

import hashlib
import json
from math import log, sqrt

from postpulse.plans.analysis.full_run import get_published_run
from postpulse.plans.analysis.revised import analysis_on_revised_posts
from postpulse.plans.prediction.monitoring import evaluate_saved_model
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_timestamp, write_dataset, write_parquet_file
from tests.test_worked_models import MODEL, LOG_3


def is_train(post_id):
    return int(hashlib.md5(f"s{post_id}".encode()).hexdigest()[:8], 16) % 100 < 80


TRAIN_IDS = [n for n in range(100) if is_train(n)]
TEST_IDS = [n for n in range(100) if not is_train(n)]


def test_rerun_with_new_revisions_overwrites_comparison(spark, tmp_path, folder):
    # In the train split, 1 of 4 empty posts and 3 of 4 one-character posts are liked.
    cases = [
        ("", 1),
        *[("", 0)] * 3,
        *[("x", 1)] * 3,
        ("x", 0),
        ("", 0),
        ("", 0),
        ("x", 1),
    ]
    cases = dict(zip([*TRAIN_IDS[:8], *TEST_IDS[:3]], cases))
    ts = make_timestamp("08:00")
    data_dir = write_dataset(
        tmp_path / "input",
        posts=[(n, None, content, ts) for n, (content, _) in cases.items()],
        interactions=[
            (n, n, 2, "like", ts, ts) for n, (_, liked) in cases.items() if liked
        ],
    )
    columns = [
        "version",
        "n_posts",
        "stddev_likes",
        "threshold",
        "intercept",
        "length_coefficient",
    ]
    columns += [
        "accuracy",
        "precision",
        "recall",
        "n_added",
        "n_removed",
        "n_prediction_changed",
    ]
    expected_collected = (
        11,
        sqrt(3 / 11),
        0.0,
        log(1 / 3),
        log(9),
        1.0,
        1.0,
        1.0,
        0,
        0,
        0,
    )
    initial_df = analysis_on_revised_posts(spark, data_dir, folder.path)
    assert_rows_equal(
        initial_df.select(columns),
        [("collected", *expected_collected), ("revised", *expected_collected)],
    )
    initial_run_path = get_published_run(folder).path

    revisions = [
        (1, TRAIN_IDS[4], None, "", ts, False, ts),
        (2, TEST_IDS[0], None, None, None, True, ts),
        (3, TEST_IDS[3], None, "x", ts, False, ts),
    ]
    write_parquet_file(
        tmp_path / "input" / "post_revisions.parquet", "post_revisions", revisions
    )
    analysis_on_revised_posts(spark, data_dir, folder.path)
    # The liked ratios become 2 of 5 and 2 of 3, and the new test post is a false positive.
    expected_revised = (
        11,
        sqrt(3 / 11),
        0.0,
        log(2 / 3),
        log(3),
        2 / 3,
        0.5,
        1.0,
        1,
        1,
        1,
    )
    comparison_df = (folder / "comparison").read_table()
    assert_rows_equal(
        comparison_df.select(columns),
        [("collected", *expected_collected), ("revised", *expected_revised)],
    )
    assert get_published_run(folder).path != initial_run_path


def test_evaluates_saved_model_on_train_test_and_feed_posts(spark, tmp_path, folder):
    common_fields = {"post_id": 500, "user_id": 7, "ts": "2024-07-01T12:00:00"}
    payloads = [
        {"type": "post", "content": "x" * 16},
        {"type": "like", "interaction_id": 9},
    ]
    feed_events = [common_fields | payload for payload in payloads]
    # Predicted probabilities are 0.1, 0.75 and 0.5 for the posts below, and 0.75 for the feed post.
    data_dir = write_dataset(
        tmp_path / "input",
        posts=[
            (TRAIN_IDS[0], 7, None, make_timestamp("08:00")),
            (TRAIN_IDS[1], None, "x" * 48, make_timestamp("08:00")),
            (TEST_IDS[0], 7, "x" * 16, make_timestamp("10:30")),
        ],
        interactions=[
            (
                n,
                TRAIN_IDS[0],
                2,
                "like",
                make_timestamp(f"1{n}:00"),
                make_timestamp("13:00"),
            )
            for n in range(2)
        ],
        feed_lines=[
            (n, "feed-2024-07-01.jsonl", json.dumps(event))
            for n, event in enumerate(feed_events)
        ],
    )
    MODEL.save(folder / "given.json")
    assert_rows_equal(
        evaluate_saved_model(
            spark, data_dir, folder.path, (folder / "given.json").path
        ),
        [
            (
                "train",
                2,
                0,
                1,
                1,
                0,
                0.0,
                0.0,
                0.0,
                0.0,
                log(40) / 2,
                3 * LOG_3 / sqrt(2),
                0.0,
            ),
            ("test", 1, 0, 0, 0, 1, 1.0, None, None, None, log(2), None, None),
            ("feed", 1, 1, 0, 0, 0, 1.0, 1.0, 1.0, None, log(4 / 3), None, None),
        ],
    )
    assert_rows_equal(
        (folder / "overlooked").read_table().select("post_id"), [(TRAIN_IDS[0],)]
    )
