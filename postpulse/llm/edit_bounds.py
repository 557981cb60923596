"""Cheap lower bounds on word-level edit distance. They never reject a pair within the threshold.

Texts are represented as arrays of word hashes. Each bound counts features that a single edit can
change only a few of: one word, two bigrams or three trigrams.
"""

from functools import cache

import numpy as np
import pandas as pd

from postpulse.llm.arrays import (
    Ragged,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_MIN_SIGNATURE_BITS = 512
_SIGNATURE_BITS_PER_WORD = 4


def hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` words."""
    count = max(len(words) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes += words[offset : offset + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def occurrence_labelled(items: np.ndarray) -> np.ndarray:
    """Hash each item with its occurrence index, so that repeated items get distinct hashes."""
    labelled = items.copy()
    runs = run_offsets(np.sort(items))
    if len(runs) <= len(items):
        labelled[np.argsort(items, kind="stable")] += concat_ranges(
            0, np.diff(runs)
        ).astype(np.uint64)
    return splitmix64(labelled)


def parity_signatures(texts: Ragged) -> Ragged:
    """Build a bit signature per text, where each bit is the parity of the words that hash to it.

    Signature sizes are powers of two, about an eighth of the text size. An edit flips at most two bits.
    """
    min_bits = np.maximum(_SIGNATURE_BITS_PER_WORD * texts.lengths, _MIN_SIGNATURE_BITS)
    sizes = 1 << np.ceil(np.log2(min_bits)).astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    rows = texts.row_numbers()
    bits = np.zeros(offsets[-1], np.uint8)
    np.add.at(
        bits,
        offsets[rows] + (texts.values.view(np.int64) & sizes[rows] - 1),
        np.uint8(1),
    )
    return Ragged(np.packbits(bits & 1).view(np.uint64), offsets // 64)


class SignatureBound:
    """Edit distance lower bounds from `parity_signatures`, which must be sorted by ascending size."""

    def __init__(self, signatures: Ragged):
        self._sizes = signatures.lengths

        @cache
        def xor_fold(size: int) -> tuple[int, np.ndarray]:
            first_row = np.searchsorted(self._sizes, size)
            starts = signatures.starts[first_row:] - signatures.offsets[first_row]
            segments = signatures.values[signatures.offsets[first_row] :].reshape(
                -1, size
            )
            return first_row, np.bitwise_xor.reduceat(segments, starts // size)

        self._folded = xor_fold

    def least_edits(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the lower bound from `probe` to each of `candidates`, given in ascending order."""
        first_row, matrix = self._folded(self._sizes[min(probe, candidates[0])])
        bit_diffs = np.bitwise_count(
            matrix[candidates - first_row] ^ matrix[probe - first_row]
        )
        return (bit_diffs.sum(axis=1, dtype=np.int64) + 1) // 2


class BagDistanceBound:
    """Edit distance lower bounds from bag distance: the longer text's words missing from the other."""

    def __init__(self, texts: list[np.ndarray]):
        codes, uniques = pd.factorize(
            np.concatenate(list(map(occurrence_labelled, texts)))
        )
        self._lengths = np.array(list(map(len, texts)))
        doc_freq = np.bincount(codes)
        # Words present in every text, such as boilerplate, are counted only once.
        self._in_all = np.count_nonzero(doc_freq == len(texts))
        is_shared = ((doc_freq > 1) & (doc_freq < len(texts)))[codes]
        self._shared = Ragged(
            codes[is_shared],
            lengths_to_offsets(is_shared)[lengths_to_offsets(self._lengths)],
        )
        self._holder = np.full(len(uniques), -1)

    def least_edits(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the lower bound from `probe` to each of `candidates`."""
        self._holder[self._shared[probe]], words = probe, self._shared.take(candidates)
        overlap = np.diff(
            lengths_to_offsets(self._holder[words.values] == probe)[words.offsets]
        )
        return (
            np.maximum(self._lengths[candidates], self._lengths[probe])
            - overlap
            - self._in_all
        )


def exceeds_positional_ngram_bound(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether too many trigrams have no match within `max_edits` positions in the other text."""
    longer, shorter = sorted(
        (hash_ngrams(left, 3), hash_ngrams(right, 3)), key=len, reverse=True
    )
    codes, _ = pd.factorize(np.concatenate([longer, shorter]))
    positions = concat_ranges(0, np.array([len(longer), len(shorter)]))
    probes, keys = np.split(
        codes * (len(longer) + max_edits + 1) + positions, [len(longer)]
    )
    keys.sort()
    unmatched = np.searchsorted(keys, probes - max_edits) == np.searchsorted(
        keys, probes + max_edits, "right"
    )
    return unmatched.sum() > 3 * max_edits
