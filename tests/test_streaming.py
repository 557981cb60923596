"""Tests for streaming jobs across restarts and with late, out-of-order or duplicate events."""

import math
import shutil
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from postpulse.errors import ConfigurationError
from postpulse.models.logistic import PopularityModel
from postpulse.plans.catalog import JOBS
from postpulse.plans.streams.backfill import stream_latest_counters, stream_model_update
from postpulse.session import overridden, get_shuffle_partitions
from postpulse.sources import schemas
from postpulse.storage import batches
from postpulse.streaming import sources
from postpulse.streaming.alerts import LikeAlerts
from postpulse.streaming.counts import HourlyCounts, PostCounts
from postpulse.streaming.first_day import FirstDayCounts, union_posts_and_reactions
from postpulse.streaming.learning import ModelUpdater, build_arrival_events
from postpulse.streaming.sources import read_stream
from postpulse.streaming.statistics import LiveStatistics
from tests.support.compare import assert_matches_definition, assert_rows_equal
from tests.support.datasets import make_timestamp, write_parquet_file
from tests.support.faults import Stopped, stop_before_publishing
from tests.support.scans import (
    measure_driver_result_bytes,
    get_physical_operators,
    count_scanned_rows,
)

# Failure injection point in each job's second micro-batch. Two-table jobs fail between commits.
FAILURE_POINTS = {
    "stream_feed_ingest": "feed",
    "stream_post_engagement": "post_counts",
    "stream_engagement_statistics": "published",
    "stream_hourly_interactions": "hours",
    "stream_like_outlier_alerts": "alerts",
    "stream_burst_alerts": "moments",
    "stream_first_day_engagement": "first_day_counts",
    "stream_latest_counters": "latest_counters",
    "stream_score_new_posts": "scores",
}


class StreamInputFolder:
    """A streaming source directory that tests write to, one file per micro-batch."""

    def __init__(self, spark, path, table):
        path.mkdir()
        self._path = path
        self._table = table
        self._numbers = count()
        self.stream = read_stream(spark, str(path), schemas.SCHEMAS_BY_TABLE[table])

    def deliver(self, rows):
        staging_path = self._path / "_incoming"
        write_parquet_file(staging_path, self._table, rows)
        staging_path.rename(self._path / f"{next(self._numbers)}.parquet")
        return self.stream


@pytest.fixture
def interactions(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "interactions", "interactions")


@pytest.fixture
def posts(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "posts", "posts")


def make_like(interaction_id, ts, post_id=1, delay=timedelta()):
    return interaction_id, post_id, 2, "like", ts, ts + delay


@pytest.mark.parametrize("name", FAILURE_POINTS)
def test_stream_recovers_from_failure_with_same_result(
    spark, awkward_dir, folder, name
):
    injected_failure = stop_before_publishing(f"{FAILURE_POINTS[name]}/_applied/1")
    with pytest.raises(StreamingQueryException, match="Stopped"), injected_failure:
        JOBS[name](spark, awkward_dir, folder.path)
    assert_matches_definition(
        JOBS[name](spark, awkward_dir, folder.path), name, awkward_dir
    )
    assert (folder / "checkpoint" / "commits" / "2").exists()


@pytest.mark.parametrize("n_files", [1, 2, 5])
def test_backfill_ingests_new_files_for_any_initial_file_count(
    spark, tmp_path, folder, n_files
):
    def add_file(file_id):
        reading = (file_id, 1, file_id, 0, make_timestamp("10:00"))
        path = tmp_path / "counter_readings.parquet" / f"{file_id}.parquet"
        write_parquet_file(path, "counter_readings", [reading])

    for file_ids in (range(n_files), [n_files]):
        for file_id in file_ids:
            add_file(file_id)
        latest_df = stream_latest_counters(spark, str(tmp_path), folder.path)
        assert_rows_equal(latest_df.select("likes"), [(max(file_ids),)])
    assert (
        folder / "replay" / "counter_readings" / "pieces"
    ).read_table().count() == n_files + 1


@pytest.mark.parametrize("kind", [LiveStatistics, FirstDayCounts])
def test_small_batch_scan_stays_bounded_as_history_grows(
    spark, folder, monkeypatch, kind
):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 2)
    post_id_expr = "xxhash64(id) AS post_id"
    ts_expr = "TIMESTAMP_NTZ '2024-01-01'"

    def make_likes_df(n_likes, first_id):
        return spark.range(n_likes).selectExpr(
            f"id + {first_id} AS interaction_id",
            post_id_expr,
            "true AS is_like",
            f"{ts_expr} AS ts",
        )

    def measure_small_batch_scan(n_posts):
        posts_df = spark.range(n_posts).selectExpr(
            post_id_expr, f"{ts_expr} AS created_at"
        )
        job = kind(
            folder / str(n_posts), *([posts_df] if kind is LiveStatistics else [])
        )
        job.store(
            make_likes_df(n_posts, 0).unionByName(posts_df, allowMissingColumns=True), 0
        )
        small_batches = {
            n: make_likes_df(3, -9 * n).unionByName(posts_df.limit(0), True)
            for n in (1, 2, 3)
        }
        for batch_id in (1, 2):
            job.store(small_batches[batch_id], batch_id)
        return count_scanned_rows(spark, lambda: job.store(small_batches[3], 3))

    assert (
        0 < measure_small_batch_scan(150_000) <= 1.5 * measure_small_batch_scan(15_000)
    )


def test_batch_can_be_replayed_after_earlier_batches_expire(folder, table, monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 1)
    job = LikeAlerts(
        folder, table(schemas.POSTS_SCHEMA, [(1, 7, "", make_timestamp("09:00"))])
    )
    likes_df = job.prepare(
        table(
            schemas.INTERACTIONS_SCHEMA,
            [make_like(n, make_timestamp(f"1{n}:00")) for n in range(4)],
        )
    )
    job.store(likes_df.filter("interaction_id < 3"), 0)
    with pytest.raises(Stopped), stop_before_publishing("alerts/_applied/1"):
        job.store(likes_df.filter("interaction_id = 3"), 1)
    shutil.rmtree((folder / "earliest_likes" / "changes" / "batch=000000").path)
    job.store(likes_df.filter("interaction_id = 3"), 1)
    assert_rows_equal(job.result(), [(1, 7, make_timestamp("13:00"), False)])


def test_backfill_rejects_resume_with_different_input(
    spark, awkward_dir, sample_dir, folder
):
    stream_latest_counters(spark, awkward_dir, folder.path)
    with pytest.raises(ConfigurationError, match="new output folder"):
        stream_latest_counters(spark, sample_dir, folder.path)


def test_running_job_publishes_after_each_batch(folder, table, interactions):
    job = LiveStatistics(
        folder,
        table(
            schemas.POSTS_SCHEMA, [(i, 7, "", make_timestamp("09:00")) for i in (1, 2)]
        ),
    )
    query = job.start(interactions.stream, interval="100 milliseconds")
    try:
        for interaction_id, expected_mean in enumerate([0.5, 1.0]):
            interactions.deliver([make_like(interaction_id, make_timestamp("10:00"))])
            query.processAllAvailable()
            assert_rows_equal(
                job.result().select("n_posts", "mean_likes"), [(2, expected_mean)] * 2
            )
    finally:
        query.stop()


def test_batch_written_before_failure_is_not_double_counted(folder, interactions):
    class FailAfterWriteJob(HourlyCounts):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise InterruptedError

    first_like = make_like(1, make_timestamp("10:00"))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        FailAfterWriteJob(folder).catch_up(interactions.deliver([first_like]))
    late_like = make_like(2, make_timestamp("10:59"), delay=timedelta(days=400))
    hourly_df = HourlyCounts(folder).catch_up(
        interactions.deliver([first_like, late_like])
    )
    assert_rows_equal(hourly_df, [(make_timestamp("10:00"), 2, 0, 1)])


def test_alert_fires_on_fourth_like_and_is_updated_by_late_data(
    folder, table, interactions
):
    job = LikeAlerts(
        folder, table(schemas.POSTS_SCHEMA, [(1, None, "", make_timestamp("09:00"))])
    )
    initial_likes = [make_like(i, make_timestamp("09:30")) for i in range(3)]
    assert job.catch_up(interactions.deliver(initial_likes)).isEmpty()
    assert job.catch_up(interactions.deliver(initial_likes)).isEmpty()
    alerts_df = job.catch_up(
        interactions.deliver([make_like(3, make_timestamp("10:00"))])
    )
    assert_rows_equal(alerts_df, [(1, None, make_timestamp("10:00"), False)])
    updated_alerts_df = job.catch_up(
        interactions.deliver([make_like(4, make_timestamp("09:10"))])
    )
    assert_rows_equal(updated_alerts_df, [(1, None, make_timestamp("09:30"), True)])


def test_reaction_is_buffered_until_its_post_arrives(folder, posts, interactions):
    job = FirstDayCounts(folder)
    stream = union_posts_and_reactions(posts.stream, interactions.stream)
    interactions.deliver(
        [
            make_like(1, make_timestamp("10:00")),
            make_like(2, make_timestamp("09:00", day=2)),
        ]
    )
    assert job.catch_up(stream).isEmpty()
    posts.deliver([(1, 7, "", make_timestamp("09:00"))])
    assert_rows_equal(
        job.catch_up(stream),
        [(1, make_timestamp("09:00"), 1, 0, make_timestamp("10:00"))],
    )


def test_first_day_counts_handle_null_keys_and_duplicate_ids(
    folder, posts, interactions
):
    job = FirstDayCounts(folder)
    stream = union_posts_and_reactions(posts.stream, interactions.stream)
    post_ts = make_timestamp("09:00")
    like_ts = make_timestamp("10:00")
    interactions.deliver(
        [make_like(n, like_ts, post_id) for n, post_id in enumerate([None, 1, 2, 3])]
        * 2
    )
    job.catch_up(stream)
    posts.deliver([(None, 7, "", post_ts), (1, None, None, post_ts), (2, 7, "", None)])
    posts.deliver([(4, 7, "", post_ts)] * 2)
    expected = [
        (None, post_ts, 0, 0, None),
        (1, post_ts, 1, 0, like_ts),
        (4, post_ts, 0, 0, None),
    ]
    assert_rows_equal(job.catch_up(stream), expected)


def test_post_only_steps_do_not_scan_batch_reactions(
    spark, folder, posts, interactions
):
    job = FirstDayCounts(folder)
    stream = union_posts_and_reactions(posts.stream, interactions.stream)
    posts.deliver([(1, 7, "", make_timestamp("09:00"))])
    interactions.deliver([make_like(-1, make_timestamp("10:00"), post_id=2)])
    job.catch_up(stream)
    posts.deliver([(n, 7, "", make_timestamp("09:00")) for n in (2, 3, 4)])
    interactions.deliver(
        [make_like(n, make_timestamp("10:00"), post_id=1 + n % 4) for n in range(4000)]
    )

    # Allow seven scans of the reactions: one to ingest, five to look up posts, one to aggregate.
    assert count_scanned_rows(spark, lambda: job.catch_up(stream)) < 7.1 * 4000
    like_counts_df = job.result().select("post_id", "likes")
    assert_rows_equal(like_counts_df, [(1, 1000), (2, 1001), (3, 1000), (4, 1000)])


def test_model_is_evaluated_before_retraining_and_adapts_to_drift(
    folder, posts, interactions
):
    job = ModelUpdater(folder, training_days=5)

    def simulate_day(popular_length, day):
        """Process ten short and ten long posts; eight of popular_length and two others get a like."""
        ids = {
            length: range(100 * day + length, 100 * day + length + 10)
            for length in (10, 50)
        }
        posts.deliver(
            [
                (i, None, "x" * n, make_timestamp("09:00", day))
                for n in ids
                for i in ids[n]
            ]
        )
        liked_ids = [i for n in ids for i in ids[n][: 8 if n == popular_length else 2]]
        next_day_like = make_like(-day, make_timestamp("09:00", day + 1), post_id=-1)
        interactions.deliver(
            [
                *[make_like(i, make_timestamp("10:00", day), i) for i in liked_ids] * 2,
                next_day_like,
            ]
        )
        return job.catch_up(build_arrival_events(posts.stream, interactions.stream))

    simulate_day(popular_length=50, day=1)
    assert job.model.coefficients["content_length"] > 0
    simulate_day(popular_length=10, day=11)
    assert job.model.coefficients["content_length"] < 0
    updates_df = simulate_day(popular_length=10, day=21)
    assert_rows_equal(
        updates_df.select("as_of", "n_judged", "accuracy", "precision", "recall"),
        [
            (make_timestamp("09:00", 2), 0, None, None, None),
            (make_timestamp("09:00", 12), 20, 0.2, 0.2, 0.2),
            (make_timestamp("09:00", 22), 20, 0.8, 0.8, 0.8),
        ],
    )


def test_labels_include_early_and_late_reactions(spark, tmp_path, folder):
    def update_model(name, reactions, posts=()):
        write_parquet_file(
            tmp_path / "interactions.parquet" / f"{name}.parquet",
            "interactions",
            reactions,
        )
        write_parquet_file(
            tmp_path / "posts.parquet" / f"{name}.parquet", "posts", posts
        )
        stream_model_update(spark, str(tmp_path), folder.path, updates=1)
        return ModelUpdater(folder).model

    update_model(
        "early",
        [
            make_like(1, make_timestamp("10:00")),
            make_like(2, make_timestamp("09:00", day=2), post_id=-1),
        ],
    )
    model = update_model(
        "posts",
        [],
        [(post_id, None, "", make_timestamp("09:00")) for post_id in range(1, 6)],
    )
    assert model.intercept == pytest.approx(math.log(1 / 4))
    model = update_model(
        "late",
        [make_like(3, make_timestamp("10:00"), post_id=2, delay=timedelta(days=7))],
    )
    assert model.intercept == pytest.approx(math.log(2 / 3))
    assert (model.label_metric, model.label_threshold) == ("first_day_engagement", 0)


def test_model_update_resumes_and_beats_majority_class_baseline(
    spark, sample_dir, folder
):
    with pytest.raises(StreamingQueryException), stop_before_publishing(
        "learning/_applied/1"
    ):
        stream_model_update(spark, sample_dir, folder.path, updates=3)
    first_update, *later_updates = sorted(
        stream_model_update(spark, sample_dir, folder.path, updates=3).collect()
    )
    assert (first_update.n_judged, len(later_updates)) == (0, 2)
    assert (
        PopularityModel.load(folder / "model.json").intercept
        == later_updates[-1].intercept
    )
    for row in later_updates:
        assert row.tp + row.tn > max(row.tp + row.fn, row.tn + row.fp)


def test_batch_queries_exclude_stateful_operator_metrics(
    spark, folder, posts, interactions
):
    operators = set()

    class ModelUpdaterSpy(ModelUpdater):
        def store(self, batch_df, batch_id):
            operators.update(get_physical_operators(spark, batch_df.count))

    stream = build_arrival_events(
        posts.stream, interactions.deliver([make_like(1, make_timestamp("10:00"))])
    )
    ModelUpdaterSpy(folder).catch_up(stream)
    assert "Scan parquet" in {name.strip() for name in operators}
    assert not operators & {
        "InMemoryTableScan",
        "Scan ExistingRDD",
        "StreamingDeduplicate",
    }


@pytest.fixture(scope="module")
def many_liked_posts(spark, tmp_path_factory):
    """Return 100,000 posts as a static DataFrame and a stream, plus a stream of one like each."""
    path = tmp_path_factory.mktemp("liked")
    ids_df = spark.range(100_000)
    key_exprs = ("xxhash64(id) post_id", "xxhash64(-id) user_id")
    ts_expr = "TIMESTAMP_NTZ '2024-01-01'"
    ids_df.selectExpr(*key_exprs, f"{ts_expr} created_at").write.parquet(
        str(path / "posts")
    )
    likes_df = ids_df.selectExpr(
        "id interaction_id", *key_exprs, "'like' kind", f"{ts_expr} ts"
    )
    likes_df.write.parquet(str(path / "interactions"))
    streams = [
        read_stream(spark, str(path / name), schemas.SCHEMAS_BY_TABLE[name])
        for name in ("posts", "interactions")
    ]
    return spark.read.parquet(str(path / "posts")), *streams


def test_first_day_counts_do_not_collect_large_batch_to_driver(
    spark, folder, many_liked_posts
):
    job = FirstDayCounts(folder)
    stream = union_posts_and_reactions(*many_liked_posts[1:])
    assert measure_driver_result_bytes(spark, lambda: job.catch_up(stream)) < 600_000
    assert_rows_equal(job.result().groupBy("likes").count(), [(1, 100_000)])


def test_post_counts_do_not_collect_large_batch_to_driver(
    spark, folder, many_liked_posts
):
    posts_df, _, likes_stream = many_liked_posts
    job = PostCounts(folder, posts_df)
    assert (
        measure_driver_result_bytes(spark, lambda: job.catch_up(likes_stream)) < 600_000
    )
    assert_rows_equal(job.result().groupBy("likes").count(), [(1, 100_000)])


def test_live_statistics_do_not_collect_large_batch_to_driver(
    spark, folder, many_liked_posts
):
    posts_df, _, likes_stream = many_liked_posts
    job = LiveStatistics(folder, posts_df)
    assert (
        measure_driver_result_bytes(spark, lambda: job.catch_up(likes_stream)) < 600_000
    )
    assert_rows_equal(
        job.result().select("n_posts", "mean_likes"), [(100_000, 1.0)] * 2
    )


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory):
    """Write 100 posts with three likes each, padding the likes to 64 MB with a filler column."""
    path = tmp_path_factory.mktemp("bulky")
    ts_expr = "TIMESTAMP_NTZ '2024-01-02'"
    write_parquet_file(
        path / "posts.parquet",
        "posts",
        [(i, 7, "", make_timestamp("09:00")) for i in range(100)],
    )
    likes_df = spark.range(300).selectExpr(
        "id interaction_id",
        "id % 100 post_id",
        "id user_id",
        "'like' kind",
        f"{ts_expr} ts",
        f"{ts_expr} collected_at",
        "rpad(id, 213000, 'x') filler",
    )
    likes_df.write.parquet(str(path / "interactions.parquet"), compression="none")
    return str(path)


def backfill_with_many_partitions(spark, job_name, data_dir):
    """Run a backfill and return its result and the task result bytes sent to the driver."""
    results = []
    with overridden(spark, {"spark.sql.shuffle.partitions": "64"}):
        result_bytes = measure_driver_result_bytes(
            spark, lambda: results.append(JOBS[job_name](spark, data_dir))
        )
    return results[0], result_bytes


def test_large_engagement_backfill_has_low_metrics_overhead(spark, bulky_dir):
    counts_df, result_bytes = backfill_with_many_partitions(
        spark, "stream_post_engagement", bulky_dir
    )
    assert_rows_equal(counts_df.groupBy("likes").count(), [(3, 100)])
    assert result_bytes < 1_000_000


@pytest.mark.parametrize("megabytes", [1, 10, 1_000, 100_000])
def test_state_partitions_scale_with_square_root_of_input_size(
    spark, monkeypatch, megabytes
):
    monkeypatch.setattr(sources, "input_bytes", lambda table: megabytes * 1024**2 - 1)
    with overridden(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert (
            megabytes
            <= sources.estimate_replay_state_partitions(spark.range(1)) ** 2
            <= 4 * megabytes
        )
    assert sources.estimate_replay_state_partitions(
        spark.range(1)
    ) <= get_shuffle_partitions(spark)


def test_state_partitions_stay_fixed_when_batch_partitions_change(folder, interactions):
    partition_counts = []

    class HourlyCountsSpy(HourlyCounts):
        def store(self, batch_df, batch_id):
            partition_counts.append(get_shuffle_partitions(batch_df.sparkSession))
            super().store(batch_df, batch_id)

    likes = [make_like(i, make_timestamp("10:00")) for i in range(20)]
    HourlyCountsSpy(folder).catch_up(
        interactions.deliver(likes[:10]), partitions=5, state_partitions=3
    )
    hourly_df = HourlyCountsSpy(folder).catch_up(
        interactions.deliver(likes), partitions=7, state_partitions=2
    )
    assert_rows_equal(hourly_df, [(make_timestamp("10:00"), 20, 0, 0)])
    assert partition_counts == [5, 7]
    assert (folder / "checkpoint" / "state" / "0").count_entries("[0-9]*") == 3


def test_large_statistics_backfill_has_low_metrics_overhead(spark, bulky_dir):
    stats_df, result_bytes = backfill_with_many_partitions(
        spark, "stream_engagement_statistics", bulky_dir
    )
    assert_rows_equal(stats_df.select("n_posts", "mean_likes"), [(100, 3.0)] * 2)
    assert result_bytes < 1_000_000
