"""Tests for CSV and JSON Lines round trips, exactly-once file loading and bad record quarantine."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from postpulse import cli
from postpulse.maintenance.collector_store import CollectorStore
from postpulse.plans.catalog import JOBS
from postpulse.plans.loading.exchange import (
    export_collector_files,
    load_collector_folder,
)
from postpulse.session import overridden
from postpulse.storage.location import Location
from postpulse.storage.workspace import CONCURRENT_WRITER_CONF
from tests.support.compare import assert_rows_equal
from tests.support.datasets import make_timestamp, write_dataset
from tests.support.faults import Stopped, stop_before_publishing
from tests.support.scans import count_scanned_rows, count_shuffled_rows

HEADER = "post_id,user_id,content,created_at"

CONTENTS = [
    *(
        None,
        "",
        " ",
        "  padded\t",
        '"',
        '""',
        '"quoted", she said',
        'end"',
        "it's, a,b",
    ),
    *("\\", 'back\\"slash\\', "\\N", "null", "#hash", HEADER, f"\n{HEADER}\n"),
    *(
        "\n",
        "a\nb",
        "a\r\nb",
        "\r",
        "a\rb\n\n",
        "\u2028\x85\ufeff",
        "nul\x00\x01",
        "é\U0001f600",
    ),
    "long " * 100_000,
]

# The first timestamp falls in New York's DST gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(1, 1, 1),
    datetime.max,
]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_values_round_trip_through_csv_and_jsonl(spark, tmp_path, folder, compression):
    posts = [
        (n - 2**63, n or None, text, EDGE_CASE_TIMESTAMPS[n % 3])
        for n, text in enumerate(CONTENTS)
    ]
    kinds = ["like", "comment", " like", "like ", "", None]
    interactions = [
        (n, -(2**63), None, kind, *EDGE_CASE_TIMESTAMPS[:2])
        for n, kind in enumerate(kinds)
    ]
    data_dir = write_dataset(
        tmp_path / "input", posts=posts, interactions=interactions * 2
    )
    landing_dir = str(tmp_path / "inbox")
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        export_collector_files(spark, data_dir, landing_dir, compression=compression)
        result_df = load_collector_folder(spark, landing_dir, folder.path)

    posts_with_counts = [
        (*post, int(n == 0), int(n == 0), 0) for n, post in enumerate(posts)
    ]
    assert_rows_equal(
        result_df,
        [
            (file_format, *row)
            for file_format in ("csv", "jsonl")
            for row in posts_with_counts
        ],
    )
    assert_rows_equal(JOBS["scan_posts"](spark, folder.path), posts)
    assert_rows_equal(CollectorStore(folder).records("interactions"), interactions)


def test_bad_records_are_quarantined_with_file_name_raw_text_and_reason(
    spark, tmp_path, folder
):
    # These records are intentionally invalid.
    bad_records = {
        'x,1,"two\nlines",2024-01-01T08:00:00': "bad_field",
        "3,1,a,2024-02-30T08:00:00": "bad_field",
        ",1,a,2024-01-01T08:00:00.000000": "bad_field",
        '4,"1,a,b"': "malformed",
        "5,1,a,2024-01-01T08:00:00,more": "malformed",
    }
    post_json = json.dumps({"type": "post", "post_id": 7, "ts": "2024-01-01T08:00:00"})
    file_contents = {
        "posts-1.csv": "\n".join([HEADER, *bad_records, "1,,ok,2024-01-01T08:00:00"]),
        "posts-2.csv": f'\ufeff{HEADER}\r\n2,9,"",2024-01-01 08:00:00\r\n',
        "posts-3.csv": "user_id,post_id,content,created_at\n6,1,a,2024-01-01T08:00:00.000000\n",
        "feed.jsonl": f"{post_json[:-1]}\n\n{post_json}\r\n[]\n[]\n",
        "notes.md": "no collector file",
    }
    (landing_dir := tmp_path / "inbox").mkdir()
    for file_name, text in file_contents.items():
        (landing_dir / file_name).write_bytes(text.encode())

    result_df = load_collector_folder(spark, str(landing_dir), folder.path)
    assert_rows_equal(
        result_df.drop("created_at", "likes", "comments"),
        [("csv", 1, None, "ok", 7), ("csv", 2, 9, "", 7), ("jsonl", 7, None, None, 4)],
    )
    quarantined_rows = CollectorStore(folder).read("quarantine").collect()
    assert_rows_equal(
        [
            (Path(row.file_name).name, row.raw_text, row.status)
            for row in quarantined_rows
        ],
        [("posts-1.csv", *record) for record in bad_records.items()]
        + [
            ("posts-3.csv", line, "bad_header")
            for line in file_contents["posts-3.csv"].split()
        ]
        + [
            ("feed.jsonl", line, "malformed")
            for line in (post_json[:-1], "", "[]", "[]")
        ],
    )


def test_rerun_loads_only_new_files_even_after_crash(spark, tmp_path, folder):
    (landing_dir := tmp_path / "inbox").mkdir()
    store = CollectorStore(folder)
    source = Location(spark, str(landing_dir))

    def write_feed_file(file_name, content):
        common_fields = {"post_id": 1, "ts": "2024-01-01T08:00:00"}
        records = [
            {"type": "post", "content": content},
            {"type": "like", "interaction_id": 5},
            {},
        ]
        (landing_dir / file_name).write_text(
            "\n".join(json.dumps(common_fields | record) for record in records)
        )

    write_feed_file("monday.jsonl", "original")
    assert [store.load(source), store.load(source)] == [1, 0]
    write_feed_file("tuesday.jsonl", "edited")
    with pytest.raises(Stopped), stop_before_publishing("_applied/1"):
        store.load(source)
    assert store.load(source) == 1

    versions = [
        ("jsonl", 1, None, text, make_timestamp("08:00"), 1, 0, 2)
        for text in ("original", "edited")
    ]
    assert_rows_equal(store.summary(), versions)
    assert_rows_equal(
        JOBS["scan_posts"](spark, folder.path),
        [(1, None, "original", make_timestamp("08:00"))],
    )
    assert store.records("interactions").count() == 1


def test_cli_exports_and_loads_empty_tables(spark, tmp_path, folder, capsys):
    data_dir = write_dataset(tmp_path / "input")
    landing_dir = str(tmp_path / "inbox")
    load_args = [
        "load_collector_folder",
        "--input",
        landing_dir,
        "--output",
        folder.path,
    ]
    assert cli.main(load_args) == 1 and "does not exist" in capsys.readouterr().err
    assert (
        cli.main(
            ["export_collector_files", "--input", data_dir, "--output", landing_dir]
        )
        == 0
    )
    assert cli.main(load_args) == 0
    assert JOBS["post_engagement"](spark, folder.path).collect() == []
    assert CollectorStore(folder).read("quarantine").collect() == []


def test_load_shuffles_records_once(spark, tmp_path, folder, plain_shuffles):
    records = [f"{n},1,a,2024-01-01T08:00:00" for n in [*range(5000), 7]]
    (landing_dir := tmp_path / "inbox").mkdir()
    (landing_dir / "posts.csv").write_text(
        "\n".join([HEADER, *records, "7,1,b,2024-01-01T08:00:00"])
    )
    store = CollectorStore(folder)
    assert (
        count_shuffled_rows(
            spark, lambda: store.load(Location(spark, str(landing_dir)))
        )
        < 1.1 * 5000
    )
    assert_rows_equal(
        store.read("posts.parquet").groupBy("content").count(), [("a", 5000)]
    )
    assert_rows_equal(
        store.read("rival_posts").select("post_id", "content"), [(7, "b")]
    )


def test_each_load_step_scans_only_relevant_records(spark, tmp_path, folder):
    # These records are synthetic, and the last one in each file is intentionally malformed.
    ts = "2024-01-01T08:00:00"
    posts = [f"{n},1,a,{ts}" for n in range(2000)]
    like = {"type": "like", "post_id": 1, "ts": ts}
    likes = [json.dumps(like | {"interaction_id": n}) for n in range(2000)]
    (landing_dir := tmp_path / "inbox").mkdir()
    (landing_dir / "posts.csv").write_text(
        "\n".join([HEADER, *posts, f"7,1,b,{ts}", "8,1"])
    )
    (landing_dir / "feed.jsonl").write_text("\n".join([*likes, "{"]))
    store = CollectorStore(folder)

    # Each parsed record is scanned twice: once for comparison and once for the write.
    assert (
        count_scanned_rows(spark, lambda: store.load(Location(spark, str(landing_dir))))
        < 2.1 * 4000
    )
    expected_counts = {
        "posts.parquet": 2000,
        "rival_posts": 1,
        "interactions.parquet": 2000,
        "quarantine": 2,
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts
    assert not any(
        spark.conf.get(conf_key, None) for conf_key in CONCURRENT_WRITER_CONF
    )


@pytest.mark.parametrize("other_file", ["", HEADER, "2,1,a,2024-01-01T08:00:00"])
def test_load_handles_null_ids_duplicates_and_repeated_header(
    spark, tmp_path, folder, other_file
):
    records = [f"{fields},2024-01-01T08:00:00" for fields in ("1,,", '1,,""', ",1,a")]
    (landing_dir := tmp_path / "inbox").mkdir()
    (landing_dir / "posts-1.csv").write_text("\n".join([HEADER, *records] * 2))
    (landing_dir / "posts-2.csv").write_text(other_file)

    result_df = load_collector_folder(spark, str(landing_dir), folder.path)
    n_rejected = 2 if other_file in ("", HEADER) else 3
    expected = [(1, None, n_rejected), (1, "", n_rejected)]
    assert_rows_equal(result_df.select("post_id", "content", "n_rejected"), expected)
