"""Edge case tests for point-in-time features, labels and influence ranking."""

from datetime import timedelta

import pytest

from postpulse.operators import examples, history
from postpulse.operators.influence import influence_rank
from postpulse.sources import schemas
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_timestamp

POSTS = [
    (1, 10, "hello", make_timestamp("09:00")),
    (2, 10, "çğ😀 ", make_timestamp("10:00")),
    (3, 10, "", make_timestamp("11:00")),
    (4, 20, None, make_timestamp("11:00")),
]

REACTIONS = [
    (1, 1, 20, "like", make_timestamp("09:30")),
    (2, 1, 20, "comment", make_timestamp("10:00")),
    (3, 2, 20, "like", make_timestamp("10:30")),
    (4, 1, 30, "like", make_timestamp("12:00")),
    (5, 99, 10, "like", make_timestamp("09:45")),
]


@pytest.fixture
def tables(table):
    def build(posts, reactions):
        interactions = [(*row, row[-1]) for row in reactions]
        return table(schemas.POSTS_SCHEMA, posts), table(
            schemas.INTERACTIONS_SCHEMA, interactions
        )

    return build


def test_build_examples_computes_features_and_labels(tables):
    result = examples.build_examples(
        *tables(POSTS, REACTIONS * 2), include_activity=True
    )
    columns = [
        "likes",
        "comments",
        "content_length",
        "prior_engagement",
        "prior_activity",
        "label",
    ]
    assert_rows_equal(
        result.select("post_id", *columns),
        [
            (1, 2, 1, 5, 0, 0, 1),
            (2, 1, 0, 4, 1, 1, 1),
            (3, 0, 0, 0, 3, 1, 0),
            (4, 0, 0, 0, 0, 3, 0),
        ],
    )


def test_prior_features_ignore_reactions_at_or_after_post_creation(tables):
    extended = [*REACTIONS, (6, 1, 10, "like", make_timestamp("11:00"))]
    for feature in (history.prior_engagement, history.prior_activity):
        assert_rows_equal(
            feature(*tables(POSTS, extended)), feature(*tables(POSTS, REACTIONS))
        )


def test_null_user_ids_are_not_grouped_together(tables):
    posts = [
        (1, None, "", make_timestamp("09:00")),
        (2, None, "", make_timestamp("11:00")),
    ]
    result = history.recent_history(
        *tables(posts, [(1, 1, None, "like", make_timestamp("10:00"))])
    )
    assert_rows_equal(result, [(1, 0, 0, 0, None), (2, 0, 0, 0, None)])


def test_lookback_window_includes_start_and_excludes_end(tables):
    start = make_timestamp("09:00")
    end = make_timestamp("09:00", day=31)
    posts = [(1, 10, "", start), (2, 10, "", end), (3, 10, "", end)]
    timestamps = [start - timedelta(microseconds=1), start, end]
    reactions = [
        (interaction_id, 1, 10, "like", ts)
        for interaction_id, ts in enumerate(timestamps)
    ]
    assert_rows_equal(
        history.recent_history(*tables(posts, reactions)),
        [(1, 0, 1, 1, None), (2, 1, 1, 1, start), (3, 1, 1, 1, start)],
    )


def test_first_day_label_requires_full_day_of_data(tables):
    share = (9, 77, 1, "share", make_timestamp("10:00", day=2))
    labels = examples.first_day_labels(*tables(POSTS[:3], [*REACTIONS, share]))
    assert_rows_equal(
        labels, [(1, 3, True, 2.0, 1), (2, 1, True, 2.0, 0), (3, 0, False, 2.0, None)]
    )


def test_explicit_threshold_overrides_median(table):
    labelled = examples.with_label(
        table("engagement bigint", [(0,), (1,), (9,)]), threshold=0
    )
    assert_rows_equal(labelled, [(0, 0.0, 0), (1, 0.0, 1), (9, 0.0, 1)])


def test_influence_rank_converges_on_two_user_cycle(tables):
    posts = [(user, user, "", make_timestamp("09:00")) for user in (1, 2)]
    edges = [(1, 2), (2, 1), (3, 1), (1, 1)]
    reactions = [
        (i, post, actor, "like", make_timestamp("10:00"))
        for i, (actor, post) in enumerate(edges)
    ]
    ranks = influence_rank(*tables(posts, reactions), damping=0.5)
    assert_rows_equal(ranks, [(1, 2, 1, 4 / 9), (2, 1, 1, 7 / 18), (3, 0, 1, 1 / 6)])
