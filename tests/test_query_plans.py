"""Tests for physical plan properties that keep jobs fast on large inputs."""

import re

import pytest

from postpulse.plans.catalog import JOBS
from postpulse.sources.tables import Dataset
from tests.support.scans import count_scanned_rows


@pytest.fixture
def final_plan(spark, sample_dir, capsys):
    def explain(job_name):
        result = JOBS[job_name](spark, sample_dir)
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return explain


def test_post_engagement_prunes_columns_and_pushes_down_filter(final_plan):
    plan = final_plan("post_engagement")
    assert "content" not in plan
    assert "collected_at" not in plan
    assert "PushedFilters: [In(kind, [comment,like])" in plan


@pytest.mark.parametrize(
    "name",
    [
        "iqr_outliers",
        "top_posts_by_week",
        "engagement_concentration",
        "user_interaction_levels",
    ],
)
def test_jobs_that_reuse_counts_scan_interactions_once(final_plan, name):
    assert len(re.findall(r"FileScan parquet \[interaction_id", final_plan(name))) == 1


@pytest.mark.parametrize(
    "name",
    [
        "training_examples",
        "score_new_posts",
        "full_analysis_run",
        "repair_prior_engagement",
    ],
)
def test_end_to_end_jobs_scan_raw_interactions_once(spark, awkward_dir, hot_keys, name):
    n_scanned = count_scanned_rows(
        spark, lambda: JOBS[name](spark, awkward_dir), "interactions.parquet"
    )
    assert n_scanned == Dataset(spark, awkward_dir).interactions.count()


@pytest.mark.parametrize("kind", ["like", "comment"])
def test_single_kind_filter_is_pushed_down(final_plan, kind):
    assert f"EqualTo(kind,{kind})" in final_plan(f"{kind}s_per_post")


def test_top_posts_are_limited_before_shuffle(final_plan):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan("top_posts_by_week"))


@pytest.mark.parametrize(
    "name",
    [
        "popularity_label",
        "rank_correlation",
        "recent_author_history",
        "outlier_influence",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(final_plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", final_plan(name)
    )
