"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import alignment, jobs, order_minhash
from postpulse.llm.alignment import banded_edit_distance, edit_distances
from postpulse.llm.arrays import Ragged, splitmix64
from postpulse.llm.components import connected_components
from postpulse.llm.edit_bounds import (
    BagDistanceBound,
    SignatureBound,
    exceeds_positional_ngram_bound,
    parity_signatures,
)
from postpulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from postpulse.llm.order_minhash import OrderMinHash
from postpulse.llm.tables import read_corpus_table
from postpulse.llm.words import Words
from tests.llm.corpus import (
    DOC_SCHEMA,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    generate_chinese_text,
)
from tests.support.compare import assert_rows_equal
from tests.support.scans import count_shuffled_rows

SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=14)


def edit_distance(left, right):
    """Compute the Levenshtein distance by filling the full DP matrix row by row."""
    right = np.array(right)
    row = insertions = np.arange(len(right) + 1)
    for i, element in enumerate(left, 1):
        row = np.append(i, np.minimum(row[:-1] + (right != element), row[1:] + 1))
        row = np.minimum.accumulate(row - insertions) + insertions
    return row[-1]


def hash_words(texts):
    return Words.of(Ragged.of_bytes(texts)).hashes()


def brute_force_near_duplicates(rows):
    """Cluster by edit similarity alone. Words unique to one text give a lower bound on the distance."""
    words = {doc_id: re.findall(r"[^\W_]+", text.lower()) for doc_id, text in rows}
    word_sets = {doc_id: set(tokens) for doc_id, tokens in words.items()}
    cluster_ids = {doc_id: doc_id for doc_id in words}
    for a, b in itertools.combinations(words, 2):
        max_edits = max(len(words[a]), len(words[b])) // 5
        if (
            cluster_ids[a] != cluster_ids[b]
            and abs(len(words[a]) - len(words[b])) <= max_edits
        ):
            if (
                len(word_sets[a] - word_sets[b]) <= max_edits
                and edit_distance(words[a], words[b]) <= max_edits
            ):
                low, high = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = {
                    n: low if label == high else label
                    for n, label in cluster_ids.items()
                }
    return cluster_ids.items()


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    SEQUENCE_STRATEGY,
    SEQUENCE_STRATEGY,
    st.integers(0, 14),
    st.sampled_from([1, 2, 3, alignment.STRIP_ROWS]),
)
def test_banded_edit_distance_is_exact_within_band(left, right, band, strip_rows):
    distance = edit_distance(left, right)
    with mock.patch.object(alignment, "STRIP_ROWS", strip_rows):
        actual = banded_edit_distance(np.array(left), np.array(right), band)
    assert actual == (distance if distance <= band else None)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.sampled_from([1, 12]))
def test_lower_bounds_never_exceed_edit_distance(left, right, repeats):
    texts = [
        splitmix64(np.array(text * repeats)) for text in sorted((left, right), key=len)
    ]
    distance = edit_distance(*texts)
    candidate_indices = np.array([1])
    signatures = parity_signatures(
        Ragged.of_lengths(np.concatenate(texts), np.array(list(map(len, texts))))
    )
    assert SignatureBound(signatures).least_edits(0, candidate_indices) <= distance
    assert BagDistanceBound(texts).least_edits(0, candidate_indices) <= distance
    assert not exceeds_positional_ngram_bound(*texts, distance)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(SEQUENCE_STRATEGY, min_size=2, max_size=9),
    SEQUENCE_STRATEGY,
    SEQUENCE_STRATEGY,
)
def test_batched_edit_distances_match_pairwise_distances(middles, prefix, suffix):
    query, *candidates = [
        np.array(prefix + middle + suffix, np.uint64) for middle in middles
    ]
    batch = Ragged.of_lengths(
        np.concatenate(candidates), np.array(list(map(len, candidates)))
    )
    assert edit_distances(query, batch).tolist() == [
        edit_distance(query, c) for c in candidates
    ]


@pytest.mark.parametrize("before", [0, 15])
def test_near_misses_with_common_words_avoid_pairwise_alignment(before):
    rng = random.Random(6)
    boilerplate = prose(rng, 100)
    page_words = [
        rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=33) for _ in range(70)
    ]
    # Seven aligned words put the first and last pages just within the edit threshold.
    page_words[-1][:7] = page_words[0][:7]
    pages = [
        " ".join([*words[:before], boilerplate, *words[before:]])
        for words in page_words
    ]
    expected = {
        doc_id: min_id
        for doc_id, min_id in brute_force_near_duplicates(enumerate(pages))
        if doc_id != min_id
    }
    spy = mock.Mock(wraps=banded_edit_distance)
    with mock.patch.object(order_minhash, "banded_edit_distance", spy):
        links = OrderMinHash().links(
            hash_words(pages), np.arange(70), np.ones(70, bool)
        )
    assert expected and dict(links) == expected
    assert spy.call_count < 3 * len(pages)


@pytest.mark.parametrize("percent", [3, 5, 10, 15])
def test_texts_with_scattered_edits_share_a_sketch_and_align(percent):
    rng = random.Random(percent)
    minhash = OrderMinHash()
    originals = [prose(rng, rng.choice([40, 100, 400])) for _ in range(300)]
    copies = [
        apply_random_edits(rng, text, percent * len(text.split()) // 100)
        for text in originals
    ]
    original_sketches, copy_sketches = (
        np.array(minhash.sketch(hash_words(t)).to_pylist()) for t in (originals, copies)
    )
    assert (original_sketches == copy_sketches).any(axis=1).mean() >= 0.98
    assert all(map(minhash.aligns, hash_words(originals), hash_words(copies)))


def test_long_copy_aligns_and_reordered_copy_is_rejected_before_alignment():
    text = splitmix64(np.random.default_rng(0).zipf(1.2, 300_000))
    copy = np.delete(text, np.s_[::500])
    assert banded_edit_distance(text, copy, 60_000) == 600 and OrderMinHash().aligns(
        text, copy
    )
    with mock.patch.object(
        order_minhash, "banded_edit_distance", side_effect=AssertionError
    ):
        assert not OrderMinHash().aligns(text, np.roll(text, 150_000))


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(0)
    parts = [prose(rng, 150) for _ in range(6)]
    text = " ".join(parts)
    texts = [
        text,
        apply_random_edits(rng, text, 4),
        " ".join(reversed(parts)),
        " ".join(parts * 3),
    ]
    words = hash_words(texts)
    minhash = OrderMinHash(sketch_size=5, sketches=200)
    original, *others = np.array(minhash.sketch(words).to_pylist())
    lightly_edited, reordered, tripled = (others == original).mean(axis=1)
    assert lightly_edited > 0.65 and reordered < 0.03 and tripled < 0.03
    assert list(map(sorted, minhash.links(words, np.arange(4), np.ones(4, bool)))) == [
        [0, 1]
    ]


def test_splitting_large_groups_into_blocks_preserves_matches(table, hot_keys):
    rng = random.Random(1)
    hot_text = prose(rng, 100)
    passage = prose(rng, 60)
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, hot_text, rng.randint(0, 4)) for _ in range(100)
    ] + chain
    texts += [f"{passage} {prose(rng, rng.randint(5, 25))}" for _ in range(60)]
    for original in [prose(rng, 90) for _ in range(60)]:
        texts += [
            original,
            apply_random_edits(rng, original, rng.randint(0, 5)).upper(),
        ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_rows_equal(
        near_duplicate_classes(table(DOC_SCHEMA, rows), block_bytes=30_000),
        brute_force_near_duplicates(rows),
    )


def test_shared_boilerplate_keeps_shuffle_linear_and_preserves_matches(spark, table):
    rng = random.Random(4)
    boilerplate = prose(rng, 100)

    def measure_shuffled_rows(n_pages):
        page_words = [
            [f"w{rng.randrange(10**6)}" for _ in range(28)] for _ in range(n_pages)
        ]
        # Three shared words put the last ten pages just within the edit threshold of the first ten.
        for n in range(10):
            page_words[-1 - n][:3] = page_words[n][:3]
        docs = table(
            DOC_SCHEMA,
            [
                (n, " ".join([boilerplate, *words]))
                for n, words in enumerate(page_words)
            ],
        )
        expected = [
            (n, n if n < n_pages - 10 else n_pages - 1 - n) for n in range(n_pages)
        ]
        return count_shuffled_rows(
            spark,
            lambda: assert_rows_equal(
                near_duplicate_classes(docs, block_bytes=10_000), expected
            ),
        )

    assert measure_shuffled_rows(1000) < 2.1 * measure_shuffled_rows(500)


def test_job_matches_brute_force_clusters(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "documents").collect()
    assert_rows_equal(
        jobs.near_duplicate_classes(spark, sample_dir),
        brute_force_near_duplicates(rows),
    )


def test_scripts_without_spaces_are_tokenized_per_character():
    assert hash_words(["漢字かなabc 12、ไทย", "字", "é字é"]).lengths.tolist() == [
        9,
        1,
        3,
    ]
    text = generate_chinese_text(random.Random(5), 929)
    words = hash_words([text, text[:400] + "改" + text[401:]])
    minhash = OrderMinHash()
    assert np.equal(*minhash.sketch(words).to_pylist()).any() and minhash.aligns(*words)


def test_edge_case_rows_and_column_name_collisions(table):
    long_copy = apply_random_edits(
        random.Random(2), dict(make_edge_case_rows())[9005], 200
    )
    rows = [*make_edge_case_rows(), (9500, long_copy), (None, "X!")]
    docs = table(DOC_SCHEMA, rows).selectExpr(
        "*", "1 AS digest", "2 AS key", "3 AS row"
    )
    expected = {(*row, 1, 2, 3) for row in make_edge_case_rows() if row[0] != 9002}
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        expected
    )


def test_empty_table(table):
    assert near_duplicate_classes(table(DOC_SCHEMA, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(table):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (7, 7),
        (300, None),
    ]
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 130), 200]
    ]
    assert_rows_equal(
        connected_components(table("a bigint, b bigint", edges)), expected
    )
