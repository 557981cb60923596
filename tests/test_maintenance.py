"""Incremental table updates give the same results regardless of batching, replays or interruptions."""

import pytest

from postpulse.maintenance.engagement_table import EngagementTable
from postpulse.maintenance.feed_store import FeedStore
from postpulse.maintenance.post_table import PostTable
from postpulse.plans.loading.ingest import ingest_feed_lines
from postpulse.plans.loading.upkeep import (
    merge_post_revisions,
    refresh_engagement_table,
    repair_prior_engagement,
)
from postpulse.sources import schemas
from tests.support.compare import assert_matches_definition, assert_rows_equal
from tests.support.datasets import make_timestamp, write_parquet_file
from tests.support.faults import Stopped, stop_before_publishing


@pytest.fixture
def stored_post(folder, table):
    post_table = PostTable(folder)
    post_table.start_from(
        table(schemas.POSTS_SCHEMA, [(1, 7, "first", make_timestamp("09:00"))])
    )
    return post_table


@pytest.fixture
def revision(table):
    def build(revision_id, content, time_str):
        row = (
            revision_id,
            1,
            7,
            content,
            make_timestamp("09:00"),
            content is None,
            make_timestamp(time_str),
        )
        return table(schemas.POST_REVISIONS_SCHEMA, [row])

    return build


def test_only_newer_revision_restores_deleted_post(stored_post, revision):
    stored_post.merge(revision(2, None, "11:00"))
    stored_post.merge(revision(1, "older", "10:00"))
    assert stored_post.read().isEmpty()
    stored_post.merge(revision(3, "restored", "11:00"))
    stored_post.merge(revision(2, None, "11:00"))
    assert_rows_equal(
        stored_post.read(),
        [(1, 7, "restored", make_timestamp("09:00"), make_timestamp("11:00"), 8)],
    )


def test_interrupted_merge_preserves_previous_state(stored_post, revision):
    with pytest.raises(Stopped), stop_before_publishing("revised/_applied/0"):
        stored_post.merge(revision(1, "edited", "10:00"))
    assert_rows_equal(
        stored_post.read(), [(1, 7, "first", make_timestamp("09:00"), None, 5)]
    )


def test_refresh_resumes_with_different_batch_count_and_is_idempotent(
    spark, awkward_dir, folder
):
    # Batch 0 registers the posts, so the interruption follows the first of four interaction batches.
    with pytest.raises(Stopped), stop_before_publishing("/2"):
        refresh_engagement_table(spark, awkward_dir, folder.path, batches=4)
    for _ in range(2):
        stored = refresh_engagement_table(spark, awkward_dir, folder.path, batches=3)
        assert_matches_definition(stored, "refresh_engagement_table", awkward_dir)
        assert EngagementTable(folder / "engagement").ledger.numbers() == range(5)


def test_refresh_processes_new_files_regardless_of_collection_time(
    spark, tmp_path, folder
):
    write_parquet_file(
        tmp_path / "posts.parquet", "posts", [(1, 7, "", make_timestamp("09:00"))]
    )
    files = [
        {1: "10:01", 2: "10:05"},
        {3: "10:05", 4: "10:06"},
        {2: "10:05", 5: "09:45"},
    ]
    for file_index, (collection_times, expected_likes) in enumerate(
        zip(files, (2, 4, 5))
    ):
        likes = [
            (n, 1, 2, "like", make_timestamp("09:30"), make_timestamp(time_str))
            for n, time_str in collection_times.items()
        ]
        write_parquet_file(
            tmp_path / "interactions.parquet" / f"{file_index}.parquet",
            "interactions",
            likes,
        )
        stored = refresh_engagement_table(spark, str(tmp_path), folder.path, batches=1)
        assert_rows_equal(stored.select("likes"), [(expected_likes,)])


def test_merge_is_idempotent_and_does_not_aggregate_unrevised_posts(
    spark, awkward_dir, folder
):
    merge_post_revisions(spark, awkward_dir, folder.path)
    original_fingerprint = folder.fingerprint()
    posts = merge_post_revisions(spark, awkward_dir, folder.path)
    assert folder.fingerprint() == original_fingerprint
    plan = posts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("/collected/") < plan.index("Aggregate")


def test_repair_recomputes_only_authors_affected_by_new_files(spark, tmp_path, folder):
    posts = [
        (10 * user + n, user, "", make_timestamp(f"1{n}:00"))
        for user in (1, 2)
        for n in (0, 2)
    ]
    write_parquet_file(tmp_path / "posts.parquet", "posts", posts)
    for post_id in (10, 20):
        late_like = (
            post_id,
            post_id,
            9,
            "like",
            make_timestamp("11:00"),
            make_timestamp("13:00"),
        )
        write_parquet_file(
            tmp_path / "interactions.parquet" / f"{post_id}.parquet",
            "interactions",
            [late_like],
        )
        corrections = repair_prior_engagement(spark, str(tmp_path), folder.path)
    assert_rows_equal(corrections, [(12, 1, 0, 1, 1), (22, 2, 0, 1, 1)])
    rewritten = (folder / "author_history" / "changes" / "batch=000003").read_table()
    assert_rows_equal(rewritten.select("post_id"), [(22,)])


def test_late_arriving_post_includes_earlier_reactions(folder, table):
    engagement = EngagementTable(folder)
    likes = table(
        schemas.INTERACTIONS_SCHEMA,
        [(1, 5, 2, "like", make_timestamp("10:00"), make_timestamp("10:01"))],
    )
    engagement.refresh(table(schemas.POSTS_SCHEMA, []), likes, batches=1)
    assert engagement.read().isEmpty()
    engagement.refresh(
        table(schemas.POSTS_SCHEMA, [(5, 1, "", make_timestamp("09:00"))]), likes
    )
    assert_rows_equal(
        engagement.read(),
        [(5, 1, 0, 1, make_timestamp("10:00"), make_timestamp("10:01"))],
    )


def test_repair_is_idempotent(spark, awkward_dir, folder):
    for _ in range(2):
        corrections = repair_prior_engagement(spark, awkward_dir, folder.path)
    assert_matches_definition(corrections, "repair_prior_engagement", awkward_dir)
    assert not (folder / "author_history" / "changes" / "batch=000002").exists()


def test_feed_ingestion_is_idempotent(spark, awkward_dir, folder):
    store = FeedStore(folder / "feed")
    ingest_feed_lines(spark, awkward_dir, folder.path)
    assert_matches_definition(store.summary(), "stream_feed_ingest", awkward_dir)
    snapshot = {
        name: store.read(name).collect()
        for name in ("posts", "interactions", "quarantine")
    }
    assert "retrying" in {
        row.payload for row in snapshot["quarantine"] if row.status == "malformed"
    }

    ingest_feed_lines(spark, awkward_dir, folder.path)
    for name, rows in snapshot.items():
        assert_rows_equal(store.read(name), rows)
