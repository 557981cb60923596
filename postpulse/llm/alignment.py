"""Banded alignment of two sequences.

The edit distance matrix is computed in strips of rows. Each column of a strip is encoded as bit
vectors (Myers, 1999), and after each strip, columns that cannot reach the final cell within the
band are pruned (Ukkonen, 1985). Runtime scales with length times distance, divided by a
bit-parallelism factor in the thousands.
"""

from collections.abc import Iterator

import numpy as np

from postpulse.llm.arrays import Ragged, concat_ranges

STRIP_ROWS = 4096


def banded_edit_distance(left: np.ndarray, right: np.ndarray, band: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `band`. Tries narrow bands first."""
    length_diff = abs(len(right) - len(left))
    if length_diff > band:
        return None
    for _ in ("front", "back"):
        min_len = min(len(left), len(right))
        prefix_len = np.append(left[:min_len] != right[:min_len], True).argmax()
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    trial_band = min(band, length_diff + STRIP_ROWS)
    while (
        distance := _banded_edit_distance(left, right, trial_band)
    ) is None and trial_band < band:
        trial_band = min(band, 4 * trial_band)
    return distance


def edit_distances(query: np.ndarray, candidates: Ragged) -> np.ndarray:
    """Return the Levenshtein distance from a short query to each candidate, in a single pass.

    The columns of all distance matrices are packed into one integer (Hyyrö, Fredriksson and
    Navarro, 2005). A zero guard bit after each column stops carries from propagating to the next.
    """
    query, candidates = _trim_common_affixes(query, candidates)
    packed = np.insert(candidates.values, candidates.offsets[1:], 0)
    is_row = np.insert(
        np.ones(len(candidates.values), bool), candidates.offsets[1:], False
    )
    vert_pos = row_mask = _bits_to_int(is_row)
    first_row_mask = row_mask & ~(row_mask << 1)
    vert_neg = 0
    for element in query:
        matches = _bits_to_int(packed == element) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos | matches) & row_mask
        horiz_pos = (
            vert_neg | row_mask ^ (diag_zero | vert_pos)
        ) << 1 & row_mask | first_row_mask
        horiz_neg = (vert_pos & diag_zero) << 1 & row_mask
        vert_pos = horiz_neg | row_mask ^ (diag_zero | horiz_pos)
        vert_neg = horiz_pos & diag_zero
    deltas = _int_to_bits(vert_pos, len(is_row)) - _int_to_bits(vert_neg, len(is_row))
    packed_starts = candidates.starts + np.arange(len(candidates))
    return len(query) + np.add.reduceat(deltas, packed_starts, dtype=np.int64)


def _trim_common_affixes(
    query: np.ndarray, candidates: Ragged
) -> tuple[np.ndarray, Ragged]:
    """Strip the prefix and suffix common to all sequences. Edit distances are unaffected."""

    def match_length(query_values: np.ndarray, indices: np.ndarray) -> int:
        return np.append(
            (candidates.values[indices] != query_values).any(axis=0), True
        ).argmax()

    prefix_idx = np.arange(candidates.lengths.min(initial=len(query)))
    prefix_len = match_length(
        query[prefix_idx], candidates.starts[:, None] + prefix_idx
    )
    suffix_idx = ~prefix_idx[: len(prefix_idx) - prefix_len]
    suffix_len = match_length(
        query[suffix_idx], candidates.offsets[1:, None] + suffix_idx
    )
    lengths = candidates.lengths - prefix_len - suffix_len
    trimmed = Ragged.of_lengths(
        candidates.values[concat_ranges(candidates.starts + prefix_len, lengths)],
        lengths,
    )
    return query[prefix_len : len(query) - suffix_len], trimmed


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _int_to_bits(number: int, count: int) -> np.ndarray:
    packed = np.frombuffer(number.to_bytes(count // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=count, bitorder="little").view(np.int8)


def _banded_edit_distance(left: np.ndarray, right: np.ndarray, band: int) -> int | None:
    length_diff = len(right) - len(left)
    # `distances[i]` is the distance from the processed prefix of `left` to `right[:columns[i]]`.
    columns = distances = np.zeros(1, np.int64)
    for strip_start in range(0, len(left), STRIP_ROWS):
        strip = left[strip_start : strip_start + STRIP_ROWS]
        strip_end = strip_start + len(strip)
        columns = np.arange(
            columns[0], min(len(right), strip_end + (band + length_diff) // 2) + 1
        )
        steps = np.ones(len(columns) - 1, np.int64)
        steps[: len(distances) - 1] = np.diff(distances)
        last_row_deltas = _propagate_strip_deltas(
            strip.tolist(), right[columns[:-1]].tolist(), steps.tolist()
        )
        distances = np.cumsum([distances[0] + len(strip), *last_row_deltas])
        in_band = np.flatnonzero(
            distances + np.abs(length_diff + strip_end - columns) <= band
        )
        if not len(in_band):
            return None
        columns, distances = (
            values[in_band[0] : in_band[-1] + 1] for values in (columns, distances)
        )
    return int(distances[-1] + len(right) - columns[-1])


def _propagate_strip_deltas(
    strip: list[int], column_values: list[int], steps: list[int]
) -> Iterator[int]:
    """Yield the horizontal deltas of a strip's last row, given those above the strip (`steps`)."""
    height, match_masks = len(strip), {}
    for position, element in enumerate(strip):
        match_masks[element] = match_masks.get(element, 0) | 1 << position
    vert_pos = row_mask = (1 << height) - 1
    vert_neg = 0
    for element, step in zip(column_values, steps):
        matches = match_masks.get(element, 0) | vert_neg | (step < 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos | matches) & row_mask
        horiz_pos = (vert_neg | row_mask ^ (diag_zero | vert_pos)) << 1 | (step > 0)
        horiz_neg = (vert_pos & diag_zero) << 1 | (step < 0)
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & row_mask
        vert_neg = horiz_pos & diag_zero
        yield (horiz_pos >> height) - (horiz_neg >> height)
