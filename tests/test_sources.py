"""Tests for schema validation, table loading, and decoding of collector feed lines."""

import json
import os
from datetime import datetime

import pytest

from postpulse.errors import InvalidKeyError, SchemaError
from postpulse.functions.periods import in_months
from postpulse.maintenance.feed_store import FeedStore
from postpulse.plans.catalog import JOBS
from postpulse.plans.loading.ingest import load_interactions, load_posts
from postpulse.sources import schemas
from postpulse.sources.feed import RECORD_COLUMNS, decode_lines
from postpulse.sources.tables import Dataset, enforce_schema
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_timestamp, write_dataset, write_parquet_file


def test_enforce_schema_reports_all_violations(table):
    invalid_df = table("post_id string, user_id bigint, created_at timestamp", [])
    with pytest.raises(SchemaError) as exc_info:
        enforce_schema(invalid_df, schemas.POSTS_SCHEMA, "posts")
    assert str(exc_info.value) == (
        "posts: column post_id is string, expected bigint; column content is missing; "
        "column created_at is timestamp, expected timestamp_ntz"
    )


def test_enforce_schema_widens_integers_and_drops_extra_columns(table):
    result_df = enforce_schema(
        table("extra string, id int", [("x", 7)]), "id bigint", "ids"
    )
    assert result_df.dtypes == [("id", "bigint")]
    assert_rows_equal(result_df, [(7,)])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SchemaError, match="table posts is missing"):
        Dataset(spark, str(tmp_path)).read("posts")


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_load_posts_rejects_duplicate_or_null_keys(spark, tmp_path, folder, ids):
    data_dir = write_dataset(
        tmp_path, posts=[(i, 1, "a", make_timestamp("09:00")) for i in ids]
    )
    with pytest.raises(InvalidKeyError):
        load_posts(spark, data_dir, folder.path)
    assert not folder.exists()


def test_reloading_month_overwrites_only_its_partition(spark, tmp_path, folder):
    def make_posts(text):
        return [
            (1, 1, text, datetime(2024, 1, 31, 23, 59)),
            (2, 1, text, datetime(2024, 2, 1)),
        ]

    load_posts(
        spark, write_dataset(tmp_path / "old", posts=make_posts("old")), folder.path
    )
    january_partition = folder / "posts" / "created_month=2024-01"
    files_before = os.listdir(january_partition.path)
    new_data_dir = write_dataset(tmp_path / "new", posts=make_posts("newer"))
    stored_df = load_posts(spark, new_data_dir, folder.path, months=["2024-02"])
    assert_rows_equal(
        stored_df.select("post_id", "content"), [(1, "old"), (2, "newer")]
    )
    assert os.listdir(january_partition.path) == files_before


def test_load_posts_rejects_duplicate_key_across_partitions(spark, tmp_path, folder):
    def write_month_dataset(month):
        return write_dataset(
            tmp_path / str(month), posts=[(1, 1, "", datetime(2024, month, 1))]
        )

    load_posts(spark, write_month_dataset(1), folder.path)
    with pytest.raises(InvalidKeyError):
        load_posts(spark, write_month_dataset(2), folder.path)
    assert (folder / "posts").read_table().count() == 1


def test_month_filter_is_pushed_down_to_scan(spark, awkward_dir, capsys):
    Dataset(spark, awkward_dir).posts.filter(
        in_months("created_at", ["2023-12"])
    ).explain()
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(created_at,2023-12-01T00:00)" in plan
    assert "LessThan(created_at,2024-01-01T00:00)" in plan


def test_reloading_interactions_overwrites_accepted_and_quarantined_rows(
    spark, tmp_path, folder
):
    like, other_kind = [
        (i, 1, 2, kind, make_timestamp("10:00"), make_timestamp("10:01"))
        for i, kind in ((1, "like"), (2, "x"))
    ]
    data_dir = write_dataset(
        tmp_path,
        posts=[(1, 1, "", make_timestamp("09:00"))],
        interactions=[like, other_kind],
    )
    load_interactions(spark, data_dir, folder.path)
    quarantine = folder / "interactions" / "area=quarantine"
    assert_rows_equal(
        quarantine.read_table().select("interaction_id", "status"), [(2, "other_kind")]
    )

    write_parquet_file(tmp_path / "interactions.parquet", "interactions", [like, like])
    stored_df = load_interactions(spark, data_dir, folder.path)
    assert_rows_equal(
        stored_df.select("interaction_id", "n_copies", "status"), [(1, 2, "accepted")]
    )


def make_like_payload(**overrides):
    fields = {
        "type": "like",
        "interaction_id": 5,
        "post_id": 1,
        "ts": "2024-07-01T06:45:04",
    }
    return json.dumps({**fields, **overrides})


def make_like_payload_with_field(field):
    return f"{make_like_payload()[:-1]},{field}}}"


# Synthetic payloads keyed by expected status. Most are intentionally corrupted.
PAYLOADS = {
    "ok": [
        make_like_payload(),
        f" \t{make_like_payload()}\n",
        make_like_payload(user_id=None, content=None),
        make_like_payload(post_id=2**63 - 1, user_id=-(2**63)),
        make_like_payload(ts="2024-02-29T23:59:59.5"),
        make_like_payload(
            client={"type": "mobile", "post_id": "x"}, seal=3, Type="other"
        ),
        make_like_payload(type="post", interaction_id=None),
        make_like_payload().replace('"type"', '"t\\u0079pe"'),
        make_like_payload_with_field('"other":{"a":1,"a":2}'),
        make_like_payload_with_field(f'"other":{"9" * 1200}'),
    ],
    "malformed": [
        make_like_payload_with_field(r'"content":"a\u12"'),
        make_like_payload_with_field('"content":[abc]'),
        make_like_payload_with_field('"type":[abc]'),
        None,
        "",
        " ",
        "null",
        "7",
        '"like"',
        "retrying",
        f"[{make_like_payload()}]",
        make_like_payload()[:-1],
        make_like_payload() + " and more",
        make_like_payload() + make_like_payload(),
        f"{make_like_payload()},{make_like_payload()}",
        make_like_payload() + "]",
        make_like_payload().replace('"', "'"),
        make_like_payload()[:-1] + ",}",
        make_like_payload(score=float("nan")),
    ],
    "unknown_type": [
        "{}",
        make_like_payload(type="LIKE"),
        make_like_payload(type=None),
        make_like_payload(type=1),
        make_like_payload(type="x", ts=0),
    ],
    "bad_field": [
        make_like_payload_with_field('"user_id":{"a":1,"a":2}'),
        make_like_payload_with_field('"content":{"a":1,"a":2}'),
        '{"content":{"b":{"a":1,"a":2},"c":3},' + make_like_payload()[1:],
        make_like_payload_with_field(f'"user_id":{"9" * 1200}'),
        make_like_payload(interaction_id=None),
        make_like_payload(post_id="1"),
        make_like_payload(post_id=1.0),
        make_like_payload(post_id=True),
        make_like_payload(post_id=2**63),
        make_like_payload(post_id=10**50),
        make_like_payload().replace('"post_id": 1', '"post_id": 1e2'),
        make_like_payload(user_id="anonymous"),
        make_like_payload(user_id=[]),
        make_like_payload(content=7),
        make_like_payload(type="post", interaction_id="x"),
        make_like_payload(ts=None),
        make_like_payload(ts=1719816304),
        make_like_payload(ts="2024-07-01"),
        make_like_payload(ts="2024-07-01 06:45:04"),
        make_like_payload(ts="2024-07-01T06:45:04Z"),
        make_like_payload(ts="2024-07-01T06:45:04\n"),
        make_like_payload(ts="2024-07-01T06:45:04.1234567"),
        make_like_payload(ts="2023-02-29T06:45:04"),
        make_like_payload(ts="2024-07-01T24:00:00"),
        make_like_payload(ts="2024-07-01T23:59:60"),
    ],
}


@pytest.mark.parametrize("status", PAYLOADS)
def test_decode_lines_assigns_status(table, status):
    lines_df = table("payload string", [(payload,) for payload in PAYLOADS[status]])
    decoded_rows = decode_lines(lines_df).collect()
    assert {row.payload: row.status for row in decoded_rows} == dict.fromkeys(
        PAYLOADS[status], status
    )
    if status != "ok":
        assert {row[column] for row in decoded_rows for column in RECORD_COLUMNS} == {
            None
        }


@pytest.mark.parametrize("name", ["ingest_feed_lines", "stream_feed_ingest"])
def test_rejected_lines_are_quarantined(spark, tmp_path, folder, name):
    cases = [
        (payload, status)
        for status, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    lines = [(i, "feed.jsonl", payload) for i, (payload, _) in enumerate(cases)]
    JOBS[name](spark, write_dataset(tmp_path, feed_lines=lines), folder.path)
    quarantine_df = (
        FeedStore(folder / "feed").read("quarantine").select("payload", "status")
    )
    assert_rows_equal(quarantine_df, [row for row in cases if row[1] != "ok"])


def test_decode_lines_preserves_text_and_microseconds(table):
    text = 'two\nlines, "quotes", \\, \x00 and 🧑‍🚀 '
    text += "7" * 1200
    payload = make_like_payload(
        type="post", user_id=9, content=text, ts="2024-07-01T06:45:04.000001"
    )
    decoded_df = decode_lines(table("payload string", [(payload,)])).select(
        *RECORD_COLUMNS
    )
    assert_rows_equal(
        decoded_df, [("post", 5, 1, 9, datetime(2024, 7, 1, 6, 45, 4, 1), text)]
    )
