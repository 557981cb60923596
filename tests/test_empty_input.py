"""On empty input, jobs return zeros, nulls or no rows, and jobs that need a model raise an error."""

import pytest

from postpulse.errors import NothingToLearnError
from postpulse.plans.catalog import JOBS
from postpulse.plans.prediction import assessment, experiments, monitoring, training
from tests.support.background import in_background
from tests.support.datasets import write_dataset

MODEL_MODULES = {
    module.__name__ for module in (training, assessment, experiments, monitoring)
}
OTHER_MODEL_JOBS = (
    "full_analysis_run",
    "analysis_on_revised_posts",
    "daily_feed_run",
    "stream_score_new_posts",
)

FIXED_ROW_COUNTS = {
    "input_quality_audit": 10,
    "engagement_statistics_report": 2,
    "counter_statistics_report": 2,
    "likes_comments_relationship_report": 4,
    "counter_relationship_report": 4,
    "engagement_concentration": 4,
    "outlier_influence": 3,
    "iterative_outlier_trimming": 2,
    "engagement_correlation": 1,
    "correlation_test": 1,
    "paired_difference_test": 1,
    "two_sample_test": 1,
    "label_threshold_sensitivity": 5,
    "within_author_length_effect": 3,
    "feature_correlation_matrix": 15,
    "new_post_feature_drift": 8,
    "cross_validate_popularity_model": 5,
    "compare_feature_sets": 6,
    "weighted_top_decile_model": 2,
    "monthly_backtest": 0,
}


def needs_model(job_name):
    uses_model = (
        JOBS[job_name].__module__ in MODEL_MODULES and job_name not in FIXED_ROW_COUNTS
    )
    return uses_model or job_name in OTHER_MODEL_JOBS


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    data_dir = write_dataset(tmp_path_factory.mktemp("empty"))
    with in_background(
        request, lambda name: JOBS[name](spark, data_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(on_empty, name):
    if needs_model(name):
        with pytest.raises(NothingToLearnError):
            on_empty[name].result()
        return
    rows = on_empty[name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    for row in rows:
        count_fields = {
            c: v for c, v in row.asDict().items() if c == "n" or c.startswith("n_")
        }
        count_fields.pop("n_cutoff_outliers", None)
        assert set(count_fields.values()) <= {0}
