"""Tests for statistical reports on five synthetic posts with hand-computed results."""

from datetime import date, timedelta
from math import sqrt

import pytest

from postpulse.plans.catalog import JOBS
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_timestamp, write_dataset

NOON = make_timestamp("12:00", 8)
DAY = timedelta(days=1)
FIRST_WEEK = date(2024, 1, 1)
SECOND_WEEK = date(2024, 1, 8)

# Week boundary: post 1 is created in the last second of a week, post 2 in the first of the next.
POSTS = [
    (1, 7, "a", make_timestamp("23:59:59", 7)),
    (2, 7, "", make_timestamp("00:00", 8)),
    (3, None, None, NOON),
    (4, 8, " ", NOON),
    (5, 8, "bb", NOON),
]


def make_interaction(
    interaction_id, post_id, kind, user_id=None, ts=NOON, delay=timedelta()
):
    return interaction_id, post_id, user_id, kind, ts, ts + delay


# After deduplication, posts 1-5 have 0, 4, 4, 1 and 9 likes, and 0, 1, 1, 0 and 2 comments.
INTERACTIONS = [
    *[make_interaction(1, 2, "like", 9, make_timestamp("23:00", 7))] * 2,
    make_interaction(2, 2, "like", 9, make_timestamp("00:59:59", 8)),
    make_interaction(3, 2, "like", None, make_timestamp("01:00", 8)),
    make_interaction(4, 2, "like", 7, make_timestamp("01:00", 8)),
    make_interaction(5, 2, "comment", 8, make_timestamp("00:00", 10)),
    *[
        make_interaction(10 + n, 3, kind)
        for n, kind in enumerate(["like"] * 4 + ["comment"])
    ],
    make_interaction(20, 4, "like"),
    *[
        make_interaction(30 + n, 5, kind)
        for n, kind in enumerate(["like"] * 9 + ["comment"] * 2)
    ],
    make_interaction(50, 99, "like", 9, make_timestamp("00:00", 20), DAY),
    make_interaction(
        51, 1, "Like", 6, make_timestamp("10:00", 9), DAY + timedelta(seconds=1)
    ),
    make_interaction(52, 1, None, 6, make_timestamp("10:00", 9), -DAY),
]

EXPECTED = {
    "outlier_extremity": [(2, 4, 0.8), (3, 4, 0.8), (5, 9, 1.0)],
    "like_outlier_extremity": [(2, 4, 0.8, 1), (3, 4, 0.8, 1), (5, 9, 1.0, 0)],
    "outlier_influence": [
        ("all", 5, 3.6, 0.8, sqrt(12.3), sqrt(0.7), 11.6 / sqrt(49.2 * 2.8)),
        ("below_cutoff", 2, 0.5, 0.0, sqrt(0.5), 0.0, None),
        ("inside_fences", 4, 2.25, 0.5, sqrt(4.25), sqrt(1 / 3), 3.5 / sqrt(12.75)),
    ],
    "likes_comments_joint_distribution": [
        (0, 0, 1, 0.2, 0.4, 2.5),
        (1, 0, 1, 0.2, 0.4, 2.5),
        (4, 1, 2, 0.4, 0.8, 2.5),
        (9, 2, 1, 0.2, 0.2, 5.0),
    ],
    "daily_engagement_trend": [
        (date(2024, 1, 7), 1, 1, 0, 1, 1.0),
        (date(2024, 1, 8), 4, 17, 3, 2, 10.5),
        (date(2024, 1, 9), 0, 0, 0, 0, 7.0),
        (date(2024, 1, 10), 0, 0, 1, 1, 5.5),
    ],
    "engagement_age_curve": [
        ("like", 0, 16, 4, 16 / 18),
        ("like", 1, 2, 1, 1.0),
        ("comment", 0, 3, 2, 0.75),
        ("comment", 48, 1, 1, 1.0),
    ],
    "top_posts_by_week": [
        (FIRST_WEEK, 1, 1, 7, 0, None),
        (SECOND_WEEK, 1, 5, 8, 11, 0.5),
        (SECOND_WEEK, 2, 2, 7, 5, 5 / 22),
        (SECOND_WEEK, 3, 3, None, 5, 5 / 22),
        (SECOND_WEEK, 4, 4, 8, 1, 1 / 22),
    ],
    "user_interaction_levels": [
        (7, 2, 4, 1, 1, 0, 1, make_timestamp("01:00", 8)),
        (8, 2, 10, 2, 0, 1, 1, make_timestamp("00:00", 10)),
        (9, 0, 0, 0, 3, 0, 2, make_timestamp("00:00", 20)),
    ],
    "input_quality_audit": [
        ("author_missing", 5, 1),
        ("content_missing", 5, 2),
        ("repeated_row", 26, 1),
        ("other_kind", 25, 2),
        ("unknown_post", 25, 1),
        ("actor_missing", 25, 18),
        ("before_post", 25, 1),
        ("collected_early", 25, 1),
        ("collected_late", 25, 1),
        ("repeated_like", 4, 1),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("worked"), posts=POSTS, interactions=INTERACTIONS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert_rows_equal(JOBS[name](spark, data_dir), EXPECTED[name])


def test_p_value_adjustment_ignores_weeks_with_null_p_value(spark, data_dir):
    weekly_df = JOBS["relationship_tests_by_week"](spark, data_dir).filter(
        "test = 'correlation'"
    )
    # With two degrees of freedom the p-value is 1 - r.
    r = 8 / sqrt(66)
    assert_rows_equal(
        weekly_df.select(
            "week_start", "estimate", "p_value", "adjusted_p_value", "significant"
        ),
        [(FIRST_WEEK, None, None, None, None), (SECOND_WEEK, r, 1 - r, 1 - r, True)],
    )


def test_train_test_split_boundary_is_between_buckets_79_and_80(spark, tmp_path):
    expected = [(3, 7, "train"), (281, 79, "train"), (24, 80, "test"), (-1, 82, "test")]
    data_dir = write_dataset(
        tmp_path, posts=[(row[0], 1, "", NOON) for row in expected]
    )
    assert_rows_equal(JOBS["train_test_split"](spark, data_dir), expected)
