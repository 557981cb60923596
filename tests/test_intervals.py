"""Interval merges, joins and sums match naive implementations and avoid per-key cross joins."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from postpulse.operators.intervals import (
    range_join,
    merge_intervals,
    sum_overlapping_intervals,
)
from postpulse.operators.sessions import sessionise_reactions
from postpulse.operators.spillover import post_spillover
from postpulse.sources import schemas
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_timestamp
from tests.support.scans import (
    get_physical_operators,
    count_shuffled_rows,
    count_shuffled_rows_per_task,
)

INTERVAL_SCHEMA = (
    "key int, id bigint, first_at timestamp_ntz, last_at timestamp_ntz, amount bigint"
)
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)


def random_timestamp(rng):
    """Sample a 5-minute grid around the epoch so ties, exact gaps and negative bins are common."""
    return datetime(1970, 1, 1) + 5 * rng.randint(-300, 300) * MINUTE


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(0)
    starts = [random_timestamp(rng) for _ in range(300)]
    return [
        (
            rng.choice([0, 0, 1, 2]),
            n,
            start,
            start + rng.choice([0, 0, 5, 90]) * MINUTE,
            n,
        )
        for n, start in enumerate(starts)
    ]


def make_reaction(interaction_id, post_id, ts, user_id=2, kind="like"):
    return interaction_id, post_id, user_id, kind, ts, ts


def test_merge_intervals_matches_naive_implementation(table, spans):
    merged = defaultdict(list)
    for key, _, start, end, amount in sorted(spans, key=lambda interval: interval[2]):
        if merged[key] and start <= merged[key][-1][1] + 10 * MINUTE:
            prev_start, prev_end, total = merged[key].pop()
            start = prev_start
            end = max(prev_end, end)
            amount = total + amount
        merged[key].append((start, end, amount))
    expected = [
        (key, n, *interval)
        for key, group in merged.items()
        for n, interval in enumerate(group, 1)
    ]
    assert_rows_equal(
        merge_intervals(
            table(INTERVAL_SCHEMA, spans), ["key"], 10 * MINUTE, {"amount": F.sum}
        ),
        expected,
    )


@pytest.mark.parametrize("bin_minutes", [7, 10_000])
def test_range_join_returns_each_match_once(table, spans, hot_keys, bin_minutes):
    rng = random.Random(1)
    rows = [(rng.choice([0, 1, 3, None]), n, random_timestamp(rng)) for n in range(400)]
    points = table("key int, point bigint, ts timestamp_ntz", rows)
    actual = range_join(
        points, table(INTERVAL_SCHEMA, spans), ["key"], "point", bin_minutes * MINUTE
    )
    expected = [
        (point_id, interval_id)
        for key, point_id, ts in rows
        for interval_key, interval_id, start, end, _ in spans
        if interval_key == key and start <= ts <= end
    ]
    assert_rows_equal(actual.select("point", "id"), expected)


def test_sum_overlapping_intervals_matches_naive_range_join(table, spans, hot_keys):
    rng = random.Random(2)
    starts = [random_timestamp(rng) for _ in range(200)]
    rows = [
        (n % 4, n, ts, ts + rng.choice([5, 200]) * MINUTE)
        for n, ts in enumerate(starts)
    ]
    periods = table("key int, period int, start timestamp_ntz, end timestamp_ntz", rows)
    expected = [
        (
            key,
            n,
            sum(s[4] for s in spans if s[0] == key and s[2] < end and s[3] >= start),
        )
        for key, n, start, end in rows
    ]
    assert_rows_equal(
        sum_overlapping_intervals(
            periods, table(INTERVAL_SCHEMA, spans), ["key"], ["amount"]
        ),
        expected,
    )


def test_session_continues_at_exact_gap_and_across_midnight(table):
    after_gap = make_timestamp("00:50", day=2) + TICK
    rows = [
        make_reaction(1, 10, make_timestamp("23:50")),
        make_reaction(2, 11, make_timestamp("23:50"), kind="comment"),
    ] * 2
    rows += [
        make_reaction(3, 10, make_timestamp("00:20", day=2)),
        make_reaction(4, 10, after_gap),
    ]
    rows += [
        make_reaction(5, 10, make_timestamp("00:40", day=2), kind="share"),
        make_reaction(6, 10, make_timestamp("09:00"), None),
    ]
    assert_rows_equal(
        sessionise_reactions(table(schemas.INTERACTIONS_SCHEMA, rows)),
        [
            (2, make_timestamp("23:50"), make_timestamp("00:20", day=2), 1, 2, 1, 2),
            (2, after_gap, after_gap, 2, 1, 0, 1),
        ],
    )


def test_long_session_is_distributed_across_tasks(
    spark, table, hot_keys, plain_shuffles
):
    timestamps = [
        make_timestamp("00:00") + n * timedelta(seconds=1) for n in range(6000)
    ]
    bot_likes = table(
        schemas.INTERACTIONS_SCHEMA,
        [make_reaction(n, n, ts) for n, ts in enumerate(timestamps)],
    )
    expected = [(2, timestamps[0], timestamps[-1], 1, 6000, 0, 6000)]
    rows_per_task = count_shuffled_rows_per_task(
        spark, lambda: assert_rows_equal(sessionise_reactions(bot_likes), expected)
    )
    assert max(rows_per_task) < 0.25 * len(timestamps)


def test_spillover_counts_reactions_to_other_posts_in_half_open_windows(table):
    noon = [None, *(make_timestamp("12:00", day) for day in (1, 2, 3))]
    posts = [
        (1, 7, "", noon[2]),
        (2, 7, "", make_timestamp("00:00")),
        (3, 7, "", noon[2]),
    ]
    posts += [(4, None, "", noon[2]), (5, None, "", noon[2]), (6, 8, "", noon[2])]
    timestamps = [
        noon[1] - TICK,
        noon[1],
        noon[2] - TICK,
        noon[2],
        noon[3] - TICK,
        noon[3],
    ]
    rows = [make_reaction(n, 2, ts) for n, ts in enumerate(timestamps)]
    rows += [
        make_reaction(10 + n, n, noon[2], kind="comment") for n in (1, 4, 6, 99)
    ] * 2
    assert_rows_equal(
        post_spillover(
            table(schemas.POSTS_SCHEMA, posts), table(schemas.INTERACTIONS_SCHEMA, rows)
        ),
        [(1, 7, 2, 0, 1, 2), (2, 7, 0, 0, 0, 0), (3, 7, 2, 1, 2, 2)]
        + [(4, None, 0, 0, 0, 0), (5, None, 0, 0, 0, 0), (6, 8, 0, 0, 0, 0)],
    )


def test_spillover_avoids_quadratic_join_for_skewed_author(spark, table, hot_keys):
    n_posts = 2000
    posts = table(
        schemas.POSTS_SCHEMA,
        [(n, 7, "", make_timestamp("08:00")) for n in range(n_posts)],
    )
    likes = table(
        schemas.INTERACTIONS_SCHEMA,
        [make_reaction(n, n, make_timestamp("09:00")) for n in range(n_posts)],
    )

    def check_spillover():
        expected = [(n, 7, n_posts - 1, 0, n_posts - 1, 0) for n in range(n_posts)]
        assert_rows_equal(post_spillover(posts, likes), expected)

    assert count_shuffled_rows(spark, check_spillover) < 30 * n_posts
    assert not get_physical_operators(spark, check_spillover) & {
        "BroadcastNestedLoopJoin",
        "CartesianProduct",
    }
