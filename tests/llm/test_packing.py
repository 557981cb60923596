"""Tests that sequence packing is valid, lossless and as efficient as best-fit decreasing."""

import bisect
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from postpulse.llm import jobs, packing
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_get_sequence_lengths(rows, capacity):
    """Assert that pieces are contiguous and within capacity, then return their lengths per sequence."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


def test_assigns_best_fit_and_prefers_longer_piece_on_conflict(table):
    lengths = [80, 70, 60, 28, 25, 20, 100]
    rows = packing.pack_best_fit(table("length int", zip(lengths)), 100).collect()
    assert sorted(validate_and_get_sequence_lengths(rows, 100)) == [
        [60, 25],
        [70, 28],
        [80, 20],
        [100],
    ]


@pytest.mark.parametrize(
    "sizes", [[*range(1, 129), *[40] * 64], [1, 2, 3]], ids=["mixed", "tiny"]
)
def test_sequence_count_is_close_to_best_fit_decreasing(table, sizes):
    lengths = random.Random(1).choices(sizes, k=1500)
    rows = packing.pack_best_fit(table("length int", zip(lengths)), 128).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert len(
        validate_and_get_sequence_lengths(rows, 128)
    ) <= 1.01 * best_fit_decreasing(lengths, 128)


def test_invalid_lengths_and_column_name_collisions(table):
    rows = [(length, "a", "b", "c", "d") for length in (None, 0, 11, 10)]
    schema = "length int, id string, size string, row string, Offset string"
    packed = packing.pack_best_fit(table(schema, rows), 10)
    assert packed.columns == ["length", "id", "size", "row", "sequence_id", "offset"]
    assert {r.length: r.offset for r in packed.collect()} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }


def test_edge_case_rows_are_split_packed_and_assembled(
    table, encoding, library_tokenizer
):
    rows = [*make_edge_case_rows(long_words=3000), (1, " a" * 63), (2, " a" * 64)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*library_tokenizer.encode(text or "").ids, 2]
        ends = range(len(token_ids), 0, -64)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, piece, start, np.array(token_ids[start:end], "<u4").tobytes()
            ] += 1

    packed = packing.pack_best_fit(
        packing.tokenized_pieces(table(DOC_SCHEMA, rows), encoding, 64, 2), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert expected == Counter(
        (
            r.doc_id,
            r.piece,
            r.start,
            sequences[r.sequence_id][4 * r.offset :][: 4 * r.length],
        )
        for r in packed.collect()
    )


def test_empty_table(table):
    assert jobs.packing_manifest(table(DOC_SCHEMA, [])).collect() == []
