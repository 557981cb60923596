"""Tests for survival analysis, with posts right-censored at the end of observation."""

from datetime import datetime, timedelta

import pytest

from postpulse.operators import survival
from postpulse.plans.activity.over_time import time_to_like_cutoff
from tests.support.compare import assert_rows_equal
from tests.support.scans import count_shuffled_rows

SURVIVAL_SCHEMA = "arm string, age_hours bigint, reached boolean"
POST_SCHEMA = "post_id bigint, created_at timestamp_ntz"
LIKE_SCHEMA = "interaction_id bigint, post_id bigint, kind string, ts timestamp_ntz"

# Remission times from Freireich et al. (1963), a textbook Kaplan-Meier and log-rank example.
TREATED_EVENT_TIMES = [6, 6, 6, 7, 10, 13, 16, 22, 23]
TREATED_CENSORED_TIMES = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
CONTROL_EVENT_TIMES = [
    1,
    1,
    2,
    2,
    3,
    4,
    4,
    5,
    5,
    8,
    8,
    8,
    8,
    11,
    11,
    12,
    12,
    15,
    17,
    22,
    23,
]


def timestamp_at_hour(hours):
    return datetime(2024, 3, 9) + timedelta(hours=hours)


@pytest.fixture
def textbook(table):
    rows = [("treated", duration, True) for duration in TREATED_EVENT_TIMES]
    rows += [("treated", duration, False) for duration in TREATED_CENSORED_TIMES]
    rows += [("control", duration, True) for duration in CONTROL_EVENT_TIMES]
    return survival.build_risk_table(
        table(SURVIVAL_SCHEMA, rows), "arm", ["treated", "control", "absent"]
    )


def test_kaplan_meier_matches_published_values(textbook):
    curves = survival.kaplan_meier(textbook, "arm").collect()
    expected = [
        (6, 21, 3, 0.1429, 0.0764),
        (7, 17, 1, 0.1933, 0.0869),
        (10, 15, 1, 0.2471, 0.0963),
        (13, 12, 1, 0.3098, 0.1068),
        (16, 11, 1, 0.3725, 0.1141),
        (22, 7, 1, 0.4622, 0.1282),
        (23, 6, 1, 0.5518, 0.1346),
    ]
    assert_rows_equal(
        [row[1:] for row in curves if row.arm == "treated"], expected, abs_tol=1e-4
    )
    assert ("control", 23, 1, 1, 1.0, None) in curves
    assert {row.arm for row in curves} == {"treated", "control", "all"}


def test_log_rank_matches_published_values(textbook):
    z = 16.793**0.5
    expected = [
        ("treated", 21, 9, 19.25, -z, 4.169e-5),
        ("control", 21, 21, 10.75, z, 4.169e-5),
    ]
    assert_rows_equal(survival.log_rank_test(textbook, "arm"), expected, rel_tol=1e-3)


def test_log_rank_statistic_is_null_for_single_group(table):
    risk_df = survival.build_risk_table(
        table(SURVIVAL_SCHEMA, [("a", 1, True), ("a", 2, True)]), "arm", ["a"]
    )
    assert_rows_equal(
        survival.log_rank_test(risk_df, "arm"), [("a", 2, 2, 2.0, None, None)]
    )


def test_duration_ends_at_like_threshold_or_is_censored(table):
    posts_df = table(
        POST_SCHEMA,
        [
            (1, timestamp_at_hour(0)),
            (2, timestamp_at_hour(0)),
            (3, timestamp_at_hour(10)),
            (4, timestamp_at_hour(20)),
            (5, timestamp_at_hour(48)),
        ],
    )
    likes = [
        (1, 1, "like", timestamp_at_hour(1)),
        (2, 1, "like", timestamp_at_hour(30.9)),
        (3, 1, "like", timestamp_at_hour(40)),
    ]
    with_duplicates = [
        (4, 2, "like", timestamp_at_hour(1)),
        (4, 2, "like", timestamp_at_hour(1)),
        (5, 2, "comment", timestamp_at_hour(2)),
    ]
    before_creation = [
        (6, 3, "like", timestamp_at_hour(5)),
        (7, 3, "like", timestamp_at_hour(5)),
    ]
    censored = [
        (8, 4, "like", timestamp_at_hour(21)),
        (9, 4, "like", timestamp_at_hour(49)),
    ]
    interactions_df = table(
        LIKE_SCHEMA, likes + with_duplicates + before_creation + censored
    )
    durations_df = survival.with_time_to_likes(posts_df, interactions_df, 2).drop(
        "created_at"
    )
    assert_rows_equal(
        durations_df,
        [(1, True, 30), (2, False, 48), (3, True, 0), (4, False, 28), (5, False, 0)],
    )
    with pytest.raises(ValueError):
        survival.with_time_to_likes(posts_df, interactions_df, 0)


def test_viral_post_likes_are_not_shuffled(spark, table):
    likes_df = spark.range(100_000).selectExpr(
        *("id AS interaction_id", "id div 99000 AS post_id", "'like' AS kind"),
        "TIMESTAMP_NTZ '2024-03-09 00:00:00' + id * INTERVAL 1 HOUR AS ts",
    )
    durations_df = survival.with_time_to_likes(
        table(POST_SCHEMA, [(0, timestamp_at_hour(0)), (1, timestamp_at_hour(9))]),
        likes_df,
        4,
    )
    expected = [(0, timestamp_at_hour(0), True, 3), (1, timestamp_at_hour(9), False, 0)]
    assert (
        count_shuffled_rows(spark, lambda: assert_rows_equal(durations_df, expected))
        < 100
    )


def test_job_writes_log_rank_result_for_each_length_band(spark, sample_dir, folder):
    curves = time_to_like_cutoff(spark, sample_dir, folder.path).collect()
    log_rank_rows = (folder / "band_tests").read_table().collect()
    n_reached = sum(row.n_reached for row in curves if row.length_band == "all")
    assert sorted(row.length_band for row in log_rank_rows) == [
        "1",
        "2",
        "3",
        "4",
        "none",
    ]
    assert sum(row.n_reached for row in log_rank_rows) == n_reached
    assert sum(row.expected for row in log_rank_rows) == pytest.approx(n_reached)
