"""Tests that burst alerts match a brute-force reference regardless of reaction arrival order."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from postpulse.errors import ConfigurationError
from postpulse.operators.bursts import BurstRule
from postpulse.storage.workspace import materialize
from postpulse.streaming.bursts import BurstAlerts
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_timestamp
from tests.support.faults import Stopped, stop_before_publishing
from tests.support.scans import count_scanned_rows

REACTION_SCHEMA = "interaction_id bigint, post_id bigint, ts timestamp_ntz"
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)


def brute_force_bursts(rows, rule):
    timestamps_by_post = defaultdict(list)
    max_event_time = max(ts for *_, ts in rows)
    for _, post_id, ts in rows:
        timestamps_by_post[post_id].append(ts)
    for post_id, timestamps in timestamps_by_post.items():
        bursts = []
        for ts in sorted(timestamps):
            if (
                rate := sum(
                    ts - rule.window < other_ts <= ts for other_ts in timestamps
                )
            ) >= rule.min_rate:
                if not bursts or ts > bursts[-1][-1][0] + rule.window:
                    bursts.append([])
                bursts[-1].append((ts, rate))
        for burst in bursts:
            hot_times, rates = zip(*burst)
            yield post_id, hot_times[0], hot_times[-1], len(hot_times), max(
                rates
            ), max_event_time > hot_times[-1] + rule.window


@pytest.fixture
def posts(table):
    return table("post_id bigint", [(n,) for n in range(6)])


def test_out_of_order_stream_matches_batch_result_after_restart(
    table, folder, posts, hot_keys
):
    rng, rule = random.Random(0), BurstRule(3, 20)
    timestamps = [
        make_timestamp("00:00") + 5 * rng.randrange(250) * MINUTE for _ in range(450)
    ]
    rows = [
        (n, rng.choice([0, rng.randrange(6)]), ts) for n, ts in enumerate(timestamps)
    ]
    expected = list(brute_force_bursts(rows, rule))
    assert_rows_equal(
        rule.bursts(table(REACTION_SCHEMA, rows)), [burst[:-1] for burst in expected]
    )

    batches = [table(REACTION_SCHEMA, rows[n::3]) for n in range(3)]
    job = BurstAlerts(folder, posts, rule)
    job.store(batches[0], 0)
    with pytest.raises(Stopped), stop_before_publishing("alerts/_applied/1"):
        job.store(batches[1], 1)
    assert_rows_equal(job.result(), brute_force_bursts(rows[::3], rule))

    restarted_job = BurstAlerts(folder, posts, rule)
    for batch_id in (1, 2):
        restarted_job.store(batches[batch_id], batch_id)
    assert_rows_equal(restarted_job.result(), expected)


def test_alerts_open_end_by_event_time_and_merge_on_late_data(table, folder, posts):
    job = BurstAlerts(folder, posts)
    ten_am = make_timestamp("10:00")
    noon = make_timestamp("12:00")
    batches = [
        [
            *[(1, ten_am)] * 4,
            (2, make_timestamp("11:00")),
            (99, make_timestamp("23:00")),
        ],
        [(2, make_timestamp("11:00") + TICK)],
        [(1, noon)] * 5,
        [(1, make_timestamp("11:00"))] * 4,
    ]
    for batch_id, rows in enumerate(batches):
        job.store(
            table(
                REACTION_SCHEMA,
                [(n, *row) for n, row in enumerate(rows, 10 * batch_id)],
            ),
            batch_id,
        )
    assert_rows_equal(
        job.notices(),
        [
            (0, "opened", 1, ten_am, ten_am, 4, 4, False),
            (1, "ended", 1, ten_am, ten_am, 4, 4, True),
            (2, "opened", 1, noon, noon, 5, 5, False),
            (3, "withdrawn", 1, noon, None, None, None, False),
            (3, "grown", 1, ten_am, noon, 13, 5, False),
        ],
    )
    assert_rows_equal(job.result(), [(1, ten_am, noon, 13, 5, False)])


def test_late_row_scan_does_not_grow_with_post_history(spark, table, folder, posts):
    def measure_late_row_scan(n_reactions):
        job = BurstAlerts(folder / str(n_reactions), posts)
        ts_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 10 SECONDS AS ts"
        history_df = spark.range(n_reactions).selectExpr(
            "id AS interaction_id", "1L AS post_id", ts_expr
        )
        job.store(materialize(history_df), 0)
        return count_scanned_rows(
            spark,
            lambda: job.store(
                table(REACTION_SCHEMA, [(-1, 1, make_timestamp("09:00"))]), 1
            ),
        )

    assert 0 < measure_late_row_scan(150_000) <= 1.5 * measure_late_row_scan(15_000)


def test_rejects_rule_change_for_existing_state(folder, posts):
    BurstAlerts(folder, posts)
    with pytest.raises(ConfigurationError, match="min_rate=4"):
        BurstAlerts(folder, posts, BurstRule(min_rate=5))


def test_scan_count_per_batch_is_bounded(spark, folder, posts):
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 7 MINUTES AS ts"
    batch_df = materialize(
        spark.range(3000).selectExpr("id AS interaction_id", "1L AS post_id", ts_expr)
    )
    job = BurstAlerts(folder, posts)
    # Seven scans: four to look up posts, two to compute rates and one to write the timestamps.
    assert count_scanned_rows(spark, lambda: job.store(batch_df, 0)) < 7.1 * 3000
    assert_rows_equal(
        job.result().select("n_hot", "peak_rate", "ended"), [(2997, 9, False)]
    )


def test_empty_batches_and_null_keys_do_not_change_alerts_or_event_time(
    table, folder, posts
):
    job = BurstAlerts(folder, posts)
    ten_am = make_timestamp("10:00")
    invalid_rows = [
        (None, make_timestamp("23:00")),
        (99, make_timestamp("23:00")),
        (1, None),
    ] * 4
    for batch_id, rows in enumerate(
        [[], [(1, ten_am)] * 4, invalid_rows[:2], invalid_rows, []]
    ):
        job.store(
            materialize(table(REACTION_SCHEMA, [(batch_id, *row) for row in rows])),
            batch_id,
        )
    assert_rows_equal(job.notices(), [(1, "opened", 1, ten_am, ten_am, 4, 4, False)])
