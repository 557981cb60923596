"""Approximate aggregations match exact results within their error bounds."""

import numpy as np
import pytest

from postpulse.operators.sketches import find_heavy_hitters
from postpulse.plans.activity.over_time import approx_rolling_active_users
from postpulse.plans.activity.users import approx_author_audience
from postpulse.plans.definitions import load_sql_definition
from postpulse.plans.prediction.features import approx_engagement_quantiles
from tests.support.compare import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_result(data_dir, name):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql_definition(name)).df()


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    posts = compute_exact_result(data_dir, "examples")
    posts_by_period = {
        "all": posts,
        **dict(list(posts.groupby(posts.created_at.dt.strftime("%Y-%m")))),
    }
    rows = approx_engagement_quantiles(spark, data_dir).collect()
    assert len(rows) == len(posts_by_period) * 4 * 5
    for period, metric, percent, n_posts, value in rows:
        values = posts_by_period[period][metric].to_numpy()
        assert n_posts == len(values)
        assert value in values
        assert np.sum(values < value) <= (percent / 100 + 0.001) * n_posts + 1
        assert np.sum(values <= value) >= (percent / 100 - 0.001) * n_posts - 1


def test_audience_is_within_five_percent(spark, data_dir):
    users_by_author = (
        compute_exact_result(data_dir, "received_reactions")
        .groupby("author_id")
        .user_id
    )
    interaction_counts = users_by_author.size()
    audience_sizes = users_by_author.nunique()
    rows = approx_author_audience(spark, data_dir).collect()
    assert {row.user_id for row in rows} == set(
        compute_exact_result(data_dir, "scan_posts").user_id.dropna()
    )
    for author, n_interactions, audience in rows:
        assert n_interactions == interaction_counts.get(author, 0)
        assert audience == pytest.approx(audience_sizes.get(author, 0), rel=0.05)


def test_active_users_are_within_five_percent(spark, data_dir):
    reactions = compute_exact_result(data_dir, "reactions").dropna(subset="user_id")
    days = reactions.ts.map(lambda ts: ts.toordinal())
    rows = approx_rolling_active_users(spark, data_dir).collect()
    assert len(rows) == 3 * days.nunique()
    for date, window_days, estimate in rows:
        in_window = days.between(date.toordinal() - window_days + 1, date.toordinal())
        assert estimate == pytest.approx(
            reactions.user_id[in_window].nunique(), rel=0.05
        )


def test_finds_heavy_hitter_just_above_threshold(spark):
    ids = spark.range(200_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 990 = 0 THEN -1 WHEN id % 2200 = 1 THEN -2 ELSE id END AS id"
    )
    assert_rows_equal(find_heavy_hitters(ids, "id"), [(-1, 203, 200_000)])
