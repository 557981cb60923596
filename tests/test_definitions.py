"""Tests that every job with a SQL definition returns the same rows as that definition."""

import pytest

from postpulse.operators.skew import HOT_KEY_ROWS_SETTING
from postpulse.plans.catalog import JOBS
from postpulse.plans.definitions import has_sql_definition
from tests.support.background import in_background
from tests.support.compare import assert_matches_definition

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_sql_definition(name)]


def make_definition_check(spark, data_dir):
    return lambda name: assert_matches_definition(
        JOBS[name](spark, data_dir), name, data_dir
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    with in_background(request, make_definition_check(spark, sample_dir)) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "32")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    with in_background(request, make_definition_check(session, awkward_dir)) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_on_sample_data(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_on_edge_cases_with_hot_keys_in_non_utc_time_zone(on_awkward, name):
    on_awkward[name].result()
