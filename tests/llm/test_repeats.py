"""Tests that maximal repeat detection and removal match a brute-force substring search."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm.arrays import Ragged
from postpulse.llm.records import RECORD_BLOCK_SCHEMA, RecordShuffle
from postpulse.llm.repeats import remove_repeats
from postpulse.llm.suffix_array import maximal_repeats
from postpulse.llm.tasks import map_batches
from tests.llm.corpus import DOC_SCHEMA, apply_random_edits, make_edge_case_rows, prose
from tests.support.compare import assert_rows_equal
from tests.support.scans import count_shuffled_rows_per_task


def brute_force_remove_repeats(rows, length):
    """Yield (doc_id, kept bytes, removed byte count, removed span count) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        first_doc_ids |= {
            text[pos : pos + length]: doc_id for pos in range(len(text) - length + 1)
        }
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[text[pos : pos + length]] < doc_id:
                removal_mask[pos : pos + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, kept_bytes, sum(removal_mask), len(
            re.findall(b"\1+", removal_mask)
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_tree_contains_all_maximal_repeats_and_occurrences(texts, min_length):
    substring_positions = defaultdict(set)
    for n, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                substring_positions[text[start:end]].add((n, start))
    expected = {
        repeat: positions
        for repeat, positions in substring_positions.items()
        if len({texts[n][:pos][-1:] or n for n, pos in positions}) > 1
        and len({texts[n][pos + len(repeat) :][:1] or n for n, pos in positions}) > 1
    }

    tree = maximal_repeats(Ragged.of_bytes(texts), min_length)
    occurrences = list(zip(tree.segment.tolist(), tree.offset.tolist()))
    groups = [
        (n, occurrences[a:b]) for n, a, b in zip(tree.length, tree.first, tree.last)
    ]
    assert len(groups) == len(expected) + 1
    assert {
        texts[group[0][0]][group[0][1] :][:length]: set(group)
        for length, group in groups[1:]
    } == expected
    assert tree.longest_seen_earlier(np.arange(len(texts))).tolist() == [
        max(
            [0]
            + [
                len(r)
                for r, group in expected.items()
                if occurrence in group and min(group)[0] < occurrence[0]
            ]
        )
        for occurrence in occurrences
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    line = prose(rng, 14)
    hot_text = prose(rng, 120)
    long_text = dict(make_edge_case_rows(8000))[9005]
    texts = [f"{prose(rng, 20)} {line} {prose(rng, n % 9)}" for n in range(60)]
    texts += [apply_random_edits(rng, hot_text, n % 4) for n in range(60)]
    texts += [prose(rng, 50) for _ in range(40)] + [
        apply_random_edits(rng, long_text, 40),
        line * 3,
    ]
    texts += [
        "a" * 40_000,
        "a" * 49,
        "a" * 50,
        "ab" * 300,
        "ba" * 200,
        "é" * 30,
        "ʩ" + "é" * 25,
    ]
    return [
        *zip(rng.sample(range(20_000), len(texts)), texts),
        *make_edge_case_rows(8000),
        (None, hot_text),
    ]


def assert_matches_brute_force(rows, result, length=50):
    actual = result.select("doc_id", "kept", "n_removed", "n_spans").collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_remove_repeats(rows, length)
    )


def test_removal_is_exact(table, corpus):
    assert_matches_brute_force(corpus, remove_repeats(table(DOC_SCHEMA, corpus)))


def test_removal_is_exact_with_hot_anchors_and_sliced_buckets(table, corpus, hot_keys):
    assert_matches_brute_force(
        corpus, remove_repeats(table(DOC_SCHEMA, corpus), 13, slice_bytes=1500), 13
    )


def test_text_stays_valid_utf8_and_other_columns_pass_through(table):
    # "ʩ" and "é" end in the same UTF-8 byte, so the repeat starts mid-character.
    rows = [
        (1, "éabcdefg"),
        (2, "xʩabcdefg!"),
        (3, None),
        (4, "abcdefg"),
        (4, "0123456"),
    ] * 2
    docs = table(DOC_SCHEMA, [*rows, (4, "-0123456")]).selectExpr(
        "*", "1 AS variant", "2 AS kept"
    )
    result = remove_repeats(docs, min_length=6)
    assert result.columns == [
        "doc_id",
        "text",
        "variant",
        "kept",
        "n_removed",
        "n_spans",
    ]
    expected = [(1, "éabcdefg"), (2, "x!"), (3, None), (4, ""), (4, "0123456")] * 2
    assert_rows_equal(result.select("doc_id", "text"), [*expected, (4, "-0123456")])


def brute_force_repeat_groups(rows, min_length):
    """Extend matches byte by byte and yield each maximal repeat's sorted (length, doc_id, start) tuples."""
    texts = [(n, text.encode()) for n, text in set(rows) if n is not None and text]
    windows = defaultdict(list)
    for doc_id, text in texts:
        for pos in range(len(text) - min_length + 1):
            windows[text[pos : pos + min_length]].append((doc_id, text, pos))
    stack = [(min_length, occurrences) for occurrences in windows.values()]
    while stack:
        length, occurrences = stack.pop()
        left_contexts = {
            text[pos - 1 : pos] if pos else n
            for n, (_, text, pos) in enumerate(occurrences)
        }
        if len(left_contexts) < 2 or len({doc_id for doc_id, _, _ in occurrences}) < 2:
            continue
        right_extensions = defaultdict(list)
        for n, (doc_id, text, pos) in enumerate(occurrences):
            right_extensions[text[pos + length : pos + length + 1] or n].append(
                (doc_id, text, pos)
            )
        if len(right_extensions) > 1:
            yield sorted((length, doc_id, pos) for doc_id, _, pos in occurrences)
        stack += [(length + 1, group) for group in right_extensions.values()]


def assert_groups_match_brute_force(rows, result, min_length=50):
    groups = defaultdict(list)
    for row in result.collect():
        groups[row.group_id].append(row[1:])
    assert sorted(map(sorted, groups.values())) == sorted(
        brute_force_repeat_groups(rows, min_length)
    )


@pytest.fixture(scope="module")
def nested_repeats():
    rng = random.Random(1)
    line = prose(rng, 14)
    hot_text = prose(rng, 60)
    long_text = dict(make_edge_case_rows(8000))[9005]
    texts = [f"{prose(rng, 20)} {line} {prose(rng, n % 9)}" for n in range(80)]
    texts += [apply_random_edits(rng, hot_text, n % 3) for n in range(20)] + [
        long_text,
        apply_random_edits(rng, long_text, 3),
    ]
    texts += [
        line * 3,
        "a" * 90,
        "a" * 49,
        "a" * 60,
        "ab" * 50,
        "ba" * 40,
        "é" * 30,
        "é" * 26,
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(8000),
        (None, hot_text),
        (3, hot_text),
        (3, hot_text),
    ]


def test_multi_hop_shuffle_routes_records_to_their_group(spark):
    shuffle = RecordShuffle(
        np.dtype([("group", "u4"), ("value", "i8")]), groups=50, bits_per_hop=2
    )

    def send_records(batches):
        ids = (np.asarray(batch["id"]) for batch in batches)
        return shuffle.send(np.array(list(zip(n % 50, n)), shuffle.dtype) for n in ids)

    def sum_by_group(groups):
        return ((records["group"][:1], [records["value"].sum()]) for records in groups)

    totals = shuffle.receive(
        map_batches(spark.range(1000), send_records, RECORD_BLOCK_SCHEMA),
        sum_by_group,
        "a int, b int",
    )
    assert_rows_equal(
        totals, [(group, sum(range(group, 1000, 50))) for group in range(50)]
    )


def test_long_single_byte_runs_do_not_cause_task_skew(
    spark, table, hot_keys, plain_shuffles
):
    rows = [(n, "=" * 4000) for n in range(32)]

    def run_removal():
        assert_matches_brute_force(
            rows, remove_repeats(table(DOC_SCHEMA, rows), slice_bytes=8000)
        )

    rows_per_task = count_shuffled_rows_per_task(spark, run_removal)
    assert max(rows_per_task) < 0.35 * sum(rows_per_task)
