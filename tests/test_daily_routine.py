"""Tests for the daily feed run and the monitoring jobs for a saved model."""

import json
import shutil
from datetime import datetime
from unittest import mock

import numpy as np
import pytest

from postpulse.errors import ModelMismatchError
from postpulse.maintenance import daily_store
from postpulse.maintenance.daily_store import DailyStore
from postpulse.models import logistic
from postpulse.models.logistic import PopularityModel
from postpulse.plans.catalog import JOBS
from postpulse.plans.definitions import load_sql_definition
from postpulse.plans.loading.daily import daily_feed_run
from postpulse.plans.prediction import monitoring
from postpulse.sources import schemas
from tests.support.compare import (
    assert_matches_definition,
    assert_rows_equal,
    connect_duckdb,
)
from tests.support.datasets import write_parquet_file
from tests.support.faults import Stopped, stop_before_publishing
from tests.support.scans import count_scanned_rows, count_shuffled_rows

MODEL = PopularityModel(-1.0, {"content_length": 0.0, "prior_engagement": 0.5})

SKIPPED_POSTS_SQL = f"""
    SELECT p.post_id, split, label, probability, content_length, prior_engagement,
           count(*) FILTER (kind = 'like') AS early_likes,
           count(*) FILTER (kind = 'comment') AS early_comments
    FROM ({load_sql_definition("scored_examples")}) p LEFT JOIN ({load_sql_definition("reactions")}) r
      ON r.post_id = p.post_id AND greatest(ts, collected_at) < created_at + INTERVAL 1 HOUR
    WHERE probability <= 0.5 GROUP BY ALL
"""


def make_feed_line(line_id, day, **fields):
    """Build a synthetic collector feed line, for post 5000 by default."""
    payload = {"post_id": 5000, "user_id": 1, "ts": "2024-07-01T12:00:00", **fields}
    return (
        line_id,
        f"feed-2024-07-0{day}.jsonl" if day else "feed.jsonl",
        json.dumps(payload),
    )


def test_feed_run_resumes_loads_new_files_and_supports_downstream_jobs(
    spark, awkward_dir, tmp_path, folder
):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "input")
    first_day = [
        make_feed_line(9, 1, type="like", interaction_id=-1),
        make_feed_line(8, 1, type="unheard of"),
    ]
    second_day = [
        make_feed_line(1, 2, type="comment", interaction_id=-1),
        make_feed_line(2, 2, type="comment", interaction_id=-2),
        make_feed_line(3, 2, type="post", content="first"),
        make_feed_line(4, 2, type="post", content="second"),
    ]
    write_parquet_file(data_dir / "feed_lines.parquet", "feed_lines", first_day)
    assert daily_feed_run(spark, str(data_dir), folder.path).first().n_rejected == 1
    write_parquet_file(
        data_dir / "feed_lines.parquet", "feed_lines", first_day + second_day
    )
    with pytest.raises(Stopped), stop_before_publishing("store/_applied/2"):
        daily_feed_run(spark, str(data_dir), folder.path)
    report_df = daily_feed_run(spark, str(data_dir), folder.path)
    assert_matches_definition(report_df, "daily_feed_run", str(data_dir))

    counts_df = JOBS["post_engagement"](spark, (folder / "store").path)
    assert_rows_equal(counts_df.filter("post_id = 5000"), [(5000, 1, 1, 1, 2)])
    store = DailyStore(folder / "store")
    assert_rows_equal(
        store.read("predictions").select("post_id", "content_length"), [(5000, 5)]
    )
    late_df = store.read("interactions.parquet").filter("interaction_id = -2")
    assert_rows_equal(late_df.select("collected_at"), [(datetime(2024, 7, 2),)])


def test_late_arriving_files_match_full_recompute(
    spark, awkward_dir, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(daily_store, "SNAPSHOT_EVERY", 2)
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "input", ignore=shutil.ignore_patterns("f*")
    )
    second_day = [
        make_feed_line(1, 2, type="post", content="superseded"),
        make_feed_line(2, 2, type="comment", interaction_id=-1),
        make_feed_line(3, 2, type="like", interaction_id=-2, post_id=5001),
    ]
    undated = [
        make_feed_line(4, None, type="post", post_id=5001, ts="2024-03-10T02:30:00")
    ]
    # Day 1 arrives late. It shares two IDs with day 2 and adds the post for older orphaned reactions.
    first_day = [
        make_feed_line(5, 1, type="post", content="wins"),
        make_feed_line(6, 1, type="like", interaction_id=-1),
        make_feed_line(7, 1, type="post", post_id=9999),
    ]
    for file_index, lines in enumerate([second_day + undated, first_day]):
        write_parquet_file(
            data_dir / "feed_lines.parquet" / f"{file_index}.parquet",
            "feed_lines",
            lines,
        )
        report_df = daily_feed_run(spark, str(data_dir), folder.path)
        assert_matches_definition(report_df, "daily_feed_run", str(data_dir))

    store = DailyStore(folder / "store")
    store_dir = (folder / "store").path
    assert_rows_equal(
        store.counts(), JOBS["post_engagement"](spark, store_dir).drop("engagement")
    )
    assert_rows_equal(store.counts().filter("post_id = 5000"), [(5000, 1, 1, 0)])
    feature_columns = ["post_id", "content_length", "prior_engagement"]
    examples_df = JOBS["training_examples"](spark, store_dir).filter("post_id >= 5000")
    assert_rows_equal(
        store.read("predictions").select(feature_columns),
        examples_df.select(feature_columns),
    )

    MODEL.save(folder / "other.json")
    with pytest.raises(ModelMismatchError):
        daily_feed_run(spark, str(data_dir), folder.path, (folder / "other.json").path)


def test_daily_scan_does_not_grow_with_history(spark, table, folder):
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND"
    feed_lines = [
        make_feed_line(1, 1, type="post", post_id=-1),
        make_feed_line(2, 1, type="like", interaction_id=-1),
    ]

    def measure_daily_scan(n_posts):
        store = DailyStore(folder / str(n_posts))
        ids_df = spark.range(n_posts)
        store.start_from(
            ids_df.selectExpr(
                "id post_id", "id div 3 user_id", "'' content", f"{ts_expr} created_at"
            ),
            ids_df.selectExpr(
                "id interaction_id", "id post_id", "'like' kind", f"{ts_expr} ts"
            ),
        )
        store.receive(table(schemas.FEED_LINES_SCHEMA, feed_lines))
        n_scanned = count_scanned_rows(spark, lambda: store.apply_days(MODEL))
        assert_rows_equal(
            store.read("predictions").select("prior_engagement", "prediction"), [(3, 1)]
        )
        return n_scanned

    assert 0 < measure_daily_scan(150_000) <= 1.5 * measure_daily_scan(15_000)


def test_initial_load_deduplicates_and_sorts_in_same_shuffle(spark, folder):
    store = DailyStore(folder)
    ts_expr = "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND"
    posts_df = spark.range(10).selectExpr(
        "id post_id", "id user_id", f"{ts_expr} created_at"
    )
    likes_df = spark.range(10_000).selectExpr(
        "id interaction_id", "id % 10 post_id", "'like' kind", f"{ts_expr} ts"
    )
    with_duplicates_df = likes_df.union(likes_df.filter("interaction_id < 100"))
    assert (
        count_shuffled_rows(
            spark, lambda: store.start_from(posts_df, with_duplicates_df)
        )
        < 3.5 * 10_000
    )
    assert store.read("interactions.parquet").count() == 10_000
    assert_rows_equal(store.counts(), [(n, n, 1000, 0) for n in range(10)])


def test_evaluates_saved_model_from_artifacts_without_refitting(
    spark, awkward_dir, tmp_path, folder
):
    first_run_df = monitoring.evaluate_saved_model(spark, awkward_dir, folder.path)
    artifact_paths = {
        "model_file": (folder / "model.json").path,
        "examples_dir": (folder / "examples").path,
    }
    with mock.patch.object(logistic, "fit", side_effect=AssertionError("fitted again")):
        assert_rows_equal(
            monitoring.evaluate_saved_model(spark, str(tmp_path), **artifact_paths),
            first_run_df,
        )


def test_second_stage_model_maximizes_likelihood_on_predicted_negatives(
    spark, sample_dir, folder
):
    result_df = monitoring.rescue_overlooked_posts(spark, sample_dir, folder.path)
    model = PopularityModel.load(folder / monitoring.SECOND_MODEL_FILE)
    with connect_duckdb(sample_dir) as connection:
        posts_pdf = connection.sql(SKIPPED_POSTS_SQL).df().assign(intercept=1)
    design_matrix = posts_pdf[list(model.terms)]
    posts_pdf["second"] = np.exp(
        -np.logaddexp(0, -(design_matrix @ list(model.terms.values())))
    )
    posts_pdf["flagged"], train_mask = (
        posts_pdf.second > 0.5,
        posts_pdf.split == "train",
    )
    assert np.allclose(
        design_matrix[train_mask].T @ (posts_pdf.label - posts_pdf.second)[train_mask],
        0,
        atol=1e-5,
    )

    columns = [
        "post_id",
        *monitoring.EARLY_COUNT_COLUMNS,
        "label",
        "probability",
        "second",
        "flagged",
    ]
    assert_rows_equal(
        result_df, posts_pdf[~train_mask][columns].itertuples(index=False)
    )
    recall_by_policy = dict(
        (folder / "metrics").read_table().select("policy", "recall").collect()
    )
    assert recall_by_policy["with_flagged"] > recall_by_policy["first_look"]
