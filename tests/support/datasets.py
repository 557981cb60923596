"""Input dataset builders for tests. All posts, users and reactions are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postpulse.sources.schemas import SCHEMAS_BY_TABLE

# Like and comment counts for 14 posts with known statistics.
LIKES = [0, 1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 4, 5]
COMMENTS = [3, 3, 2, 2, 3, 4, 3, 3, 3, 2, 1, 2, 1, 1]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_TICK = timedelta(microseconds=1)

# Falls in New York's DST gap, so it exposes any conversion through the session time zone.
_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def make_timestamp(time_of_day: str, day: int = 1) -> datetime:
    """Return a timestamp for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02d}T{time_of_day}")


def write_parquet_file(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows as one Parquet file with the schema of an input table."""
    columns = [column.split() for column in SCHEMAS_BY_TABLE[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_dataset(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS_BY_TABLE:
        write_parquet_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path) -> str:
    """Write a small dataset with many nulls, duplicates, ties and boundary values.

    The data is skewed: one author, one post, one actor and one timestamp each account for about a
    third of their table, and one interaction is duplicated hundreds of times.
    """
    rng = random.Random(7)
    posts = [_generate_post(rng, post_id) for post_id in range(-20, 380)]
    interactions = _generate_interactions(rng, posts)
    readings = [
        (
            reading_id,
            rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            *_random_counters(rng),
            _random_timestamp(rng),
        )
        for reading_id in range(300)
    ]
    revisions = [_generate_revision(rng, revision_id) for revision_id in range(200)]
    return write_dataset(
        data_dir,
        posts=posts,
        new_posts=[_generate_post(rng, post_id) for post_id in range(1000, 1060)],
        interactions=interactions,
        counter_readings=readings + readings[:40],
        post_revisions=revisions + revisions[:30],
        feed_lines=_generate_feed_lines(rng, posts, interactions),
    )


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 1 / 3:
        return _DST_GAP_TIME
    return datetime(2023, 12, 1) + rng.randrange(4 * 121) * 6 * _HOUR


def _random_user_id(rng: random.Random) -> int | None:
    return rng.choices([1, None, rng.randrange(2, 30)], [3, 1, 5])[0]


def _random_counters(rng: random.Random) -> list[int | None]:
    return [rng.choice([None, -1, 0, 1, 1, 2, 2, 3, 4, 30]) for _ in range(2)]


def _generate_post(rng: random.Random, post_id: int) -> tuple:
    text = "ç😀 é\n" * rng.randrange(1, 20)
    content = rng.choice([None, "", " ", *[text] * 9])
    return post_id, _random_user_id(rng), content, _random_timestamp(rng)


def _generate_revision(rng: random.Random, revision_id: int) -> tuple:
    post_id = rng.choice([0, rng.randrange(340, 400), rng.randrange(340, 400)])
    if rng.random() < 0.3:
        return revision_id, post_id, None, None, None, True, _random_timestamp(rng)
    return revision_id, *_generate_post(rng, post_id), False, _random_timestamp(rng)


def _generate_interactions(rng: random.Random, posts: list[tuple]) -> list[tuple]:
    kinds = ["like"] * 9 + ["comment"] * 7 + ["share", "Like", " comment", "", None]
    post_ages = [
        -_HOUR,
        0 * _HOUR,
        _HOUR - _TICK,
        _HOUR,
        6 * _HOUR,
        _DAY - _TICK,
        _DAY,
        30 * _DAY,
    ]
    delays = [-_HOUR, 0 * _HOUR, _TICK, _TICK, _TICK, _DAY, _DAY + _TICK, 20 * _DAY]
    weights = [20 + len(content or "") for _, _, content, _ in posts]
    rows = []
    for interaction_id in range(2400):
        post_id, _, _, created_at = (
            posts[3] if interaction_id % 3 == 0 else rng.choices(posts, weights)[0]
        )
        ts = created_at + rng.choice(post_ages)
        target_post_id = post_id if rng.random() < 0.97 else 9999
        rows.append(
            (
                interaction_id,
                target_post_id,
                _random_user_id(rng),
                rng.choice(kinds),
                ts,
                ts + rng.choice(delays),
            )
        )
    rows += (
        rng.choices(rows, k=200) + [next(row for row in rows if row[3] == "like")] * 600
    )
    rng.shuffle(rows)
    return rows


def _generate_feed_lines(
    rng: random.Random, posts: list[tuple], interactions: list[tuple]
) -> list[tuple]:
    records = [
        {
            "type": "post",
            "post_id": post_id,
            "user_id": user_id,
            "content": content,
            "ts": ts.isoformat(),
        }
        for post_id, user_id, content, ts in posts[:60]
    ] + [
        {
            "ts": ts.isoformat(),
            "interaction_id": interaction_id,
            "post_id": post_id,
            "type": kind,
        }
        for interaction_id, post_id, _, kind, ts, _ in interactions[:200]
    ]
    payloads = [
        json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records
    ]
    # These payloads are intentionally malformed.
    payloads += [
        None,
        "",
        "retrying",
        payloads[0][:-5],
        f"[{payloads[1]}]",
        '{"type": "like"}',
    ]
    payloads += rng.choices(payloads, k=60)
    rng.shuffle(payloads)
    return [
        (line_id, f"feed-{line_id % 4}.jsonl", payload)
        for line_id, payload in enumerate(payloads)
    ]
