"""Tests for grouping set subtotals against per-set aggregation, and for weekly cohort retention."""

import random
from collections import defaultdict
from datetime import date

import pytest

from postpulse.operators import cohorts
from postpulse.operators.cubes import (
    cube_sets,
    engagement_cube,
    rollup_sets,
    aggregate_grouping_sets,
)
from postpulse.sources import schemas
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_timestamp
from tests.support.scans import count_scanned_rows, count_shuffled_rows

DIMENSIONS = ("a", "b", "c")
FACT_SCHEMA = "a int, b string, c boolean, x bigint, y string"


@pytest.mark.parametrize(
    "sets", [cube_sets(DIMENSIONS), rollup_sets(DIMENSIONS), [("c",)]]
)
def test_grouping_sets_scan_once_and_distinguish_nulls_from_subtotals(
    spark, table, folder, sets
):
    rng = random.Random(0)
    column_values = [
        [1, 2, None],
        ["all", None],
        [True, False],
        [*range(30), None],
        ["p", "q", None],
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    groups = defaultdict(list)
    for grouping_set in sets:
        grouping_id = int(
            "".join("0" if name in grouping_set else "1" for name in DIMENSIONS), 2
        )
        for row in rows:
            groups[
                *(
                    v if name in grouping_set else None
                    for name, v in zip(DIMENSIONS, row)
                ),
                grouping_id,
            ] += [row]
    expected = [
        (
            *group_key,
            len(group_rows),
            *(len({row[n] for row in group_rows} - {None}) for n in (3, 4)),
        )
        for group_key, group_rows in groups.items()
    ]
    facts_df = folder.write_table(table(FACT_SCHEMA, rows))
    result_df = aggregate_grouping_sets(
        facts_df, DIMENSIONS, sets, {"n_x": "x", "n_y": "y"}
    )
    assert count_scanned_rows(
        spark, lambda: assert_rows_equal(result_df, expected)
    ) == len(rows)


def test_shuffle_does_not_replicate_values_per_grouping_set(spark):
    facts_df = spark.range(5000).selectExpr(
        "id % 2 a", "id % 3 b", "id % 5 c", "id x", "-id y"
    )
    result_df = aggregate_grouping_sets(
        facts_df, DIMENSIONS, cube_sets(DIMENSIONS), {"n_x": "x", "n_y": "y"}
    )
    rows = []
    assert (
        count_shuffled_rows(spark, lambda: rows.extend(result_df.collect())) < 5 * 5000
    )
    assert len(rows) == 3 * 4 * 6
    assert all(row.n_rows == row.n_x == row.n_y for row in rows)


def test_null_content_is_not_treated_as_subtotal(table):
    posts = [
        (n, 7, content, make_timestamp("08:00"))
        for n, content in enumerate([None, "", "abc"])
    ]
    likes = [
        (
            n,
            n % 3,
            [5, 5, 5, None][n],
            "like",
            make_timestamp("09:00"),
            make_timestamp("09:00"),
        )
        for n in range(4)
    ]
    result_df = engagement_cube(
        table(schemas.POSTS_SCHEMA, posts),
        table(schemas.INTERACTIONS_SCHEMA, likes),
        True,
    )
    band_counts = [("none", 2, 1, 1), ("1", 1, 1, 1), ("4", 1, 1, 1)]
    assert_rows_equal(
        result_df,
        [
            ("2024-01", band, kind, *counts)
            for band, *counts in band_counts
            for kind in ("like", "all")
        ]
        + [(month, "all", "all", 4, 3, 1) for month in ("2024-01", "all")],
    )


def test_cohort_retention_includes_inactive_weeks_and_returning_users(table):
    posts = [
        (1, 1, "", make_timestamp("23:59", day=7)),
        (2, 3, "", make_timestamp("00:00", day=8)),
    ]
    posts += [(3, None, "", make_timestamp("12:00", day=31))]
    events = [(2, "like", 1), (2, "like", 2), (1, "comment", 22), (3, "share", 15)]
    interactions = [
        (n, 9, *user_and_kind, *[make_timestamp("12:00", day)] * 2)
        for n, (*user_and_kind, day) in enumerate(events)
    ]
    active_weeks_df = cohorts.get_active_weeks(
        table(schemas.POSTS_SCHEMA, posts),
        table(schemas.INTERACTIONS_SCHEMA, interactions),
    )
    assert_rows_equal(
        cohorts.compute_cohort_retention(active_weeks_df),
        [(date(2024, 1, 1), week, 2, n, n / 2) for week, n in enumerate([2, 0, 0, 1])]
        + [(date(2024, 1, 8), week, 1, n, n / 1) for week, n in enumerate([1, 0, 0])],
    )
