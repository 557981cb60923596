"""Tests that joins, aggregations and lookups on bucketed tables avoid a shuffle in any session."""

import pytest

from postpulse.errors import ConfigurationError, SchemaError
from postpulse.maintenance.bucketed_engagement import BucketedEngagement
from postpulse.plans.loading.upkeep import bucketed_post_engagement
from postpulse.sources.tables import Dataset
from postpulse.storage.buckets import BucketedTables
from postpulse.storage.location import Location
from tests.support.compare import assert_matches_definition, assert_rows_equal
from tests.support.scans import get_physical_operators, count_scanned_rows

EXCHANGE_OPERATORS = {"Exchange", "BroadcastExchange"}


def test_bucketed_join_has_no_exchange(spark, awkward_dir, folder):
    joined_df = bucketed_post_engagement(spark, awkward_dir, folder.path, buckets=5)
    operators = get_physical_operators(spark, joined_df.collect)
    assert "SortMergeJoin" in operators and not operators & EXCHANGE_OPERATORS
    assert (folder / "posts").files().count() == 5


def test_updates_from_new_session_preserve_bucketing(spark, awkward_dir, folder):
    dataset = Dataset(spark, awkward_dir)
    initial_dfs = dataset.posts.filter("post_id < 99"), dataset.interactions.limit(9)
    BucketedEngagement.store(folder, *initial_dfs, buckets=5)

    new_session = spark.newSession()
    store = BucketedEngagement(Location(new_session, folder.path))
    dataset = Dataset(new_session, awkward_dir)
    store.add_posts(dataset.posts)
    store.recount(dataset.interactions)
    counts_df = store.read().drop("content", "created_at")
    assert not get_physical_operators(spark, counts_df.collect) & EXCHANGE_OPERATORS
    assert_matches_definition(counts_df, "post_engagement", awkward_dir)


def test_group_by_avoids_shuffle_and_lookup_prunes_buckets(spark, tmp_path):
    location = Location(spark, str(tmp_path / "it's a folder"))
    tables = BucketedTables.create(location, "key", 16)
    tables.write(
        "rows", spark.range(8000).selectExpr("id % 2000 AS key", "id AS value")
    )
    assert (
        not get_physical_operators(
            spark, tables.read("rows").groupBy("key").count().collect
        )
        & EXCHANGE_OPERATORS
    )

    lookup_df = tables.read("rows").filter("key = 7")
    expected = [(7, 7 + 2000 * n) for n in range(4)]
    assert (
        count_scanned_rows(spark, lambda: assert_rows_equal(lookup_df, expected))
        < 8000 / 10
    )
    assert (location / "rows").read_table().count() == 8000


def test_bucket_spec_is_required_and_immutable(folder):
    with pytest.raises(SchemaError):
        BucketedTables(folder)
    BucketedTables.create(folder, "key", 4)
    assert BucketedTables.create(folder, "key", 9).buckets == 4
    with pytest.raises(ConfigurationError):
        BucketedTables.create(folder, "other", 4)
