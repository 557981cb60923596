"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) and within-block text comparison.

A text is represented as a sequence of word shingles, each labelled with its occurrence number. A
sketch keeps the few labelled shingles with the lowest hashes, in text order, so it is robust to
small edits but sensitive to reordering.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from postpulse.llm.alignment import STRIP_ROWS, banded_edit_distance, edit_distances
from postpulse.llm.arrays import Ragged, splitmix64, lengths_to_offsets
from postpulse.llm.edit_bounds import (
    BagDistanceBound,
    SignatureBound,
    hash_ngrams,
    exceeds_positional_ngram_bound,
    occurrence_labelled,
    parity_signatures,
)

Links = Iterator[tuple[int, int]]

_HASH_BATCH_SIZE = 1 << 20

# Batch alignment is faster than pairwise alignment when there are enough texts and they are short.
_MIN_BATCH_ALIGN_TEXTS = 4
_MAX_BATCH_ALIGN_WORDS = 1024


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if their edit similarity is at least `threshold`: the word-level
    edit distance may be at most `1 - threshold` times the length of the longer text. Case and
    punctuation are ignored. Only texts that share a sketch are guaranteed to be compared. With the
    defaults and randomly placed edits, recall is nearly 100% for pairs with 15% of their words
    edited, and about 90% for pairs with 20%.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 2
    sketches: int = 64

    def __post_init__(self):
        counts = self.shingle_words, self.sketch_size, self.sketches
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the counts be at least 1"
            )

    def most_edits(self, n_words: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed when the longer text has `n_words` words."""
        return np.floor((1 - self.threshold) * n_words + 1e-6).astype(np.int64)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hashes, padding both ends so that even short texts have several."""
        padding = np.zeros(self.shingle_words - 1, np.uint64)
        return hash_ngrams(
            np.concatenate([padding, words, padding]), self.shingle_words
        )

    def sketch(self, texts: Ragged) -> pa.Array:
        """Compute each text's sketches from its word hashes. Texts without words get none."""
        hash_multipliers = splitmix64(np.arange(self.sketches)).astype(
            np.uint32
        ) | np.uint32(1)
        position_weights = splitmix64(~np.arange(self.sketch_size)) | np.uint64(1)
        sketches = [np.zeros(0, np.uint64)]
        for words in filter(len, texts):
            labelled = occurrence_labelled(self.shingles(words))
            size = min(self.sketch_size, len(labelled))
            batch_size = _HASH_BATCH_SIZE // len(words) + 1
            for start in range(0, self.sketches, batch_size):
                multipliers = hash_multipliers[start : start + batch_size]
                min_indices = _argmin_k(
                    multipliers[:, None] * labelled.astype(np.uint32), size
                )
                sketches.append(
                    position_weights[:size] @ labelled[np.sort(min_indices, axis=0)]
                    + multipliers
                )
        offsets = lengths_to_offsets((texts.lengths > 0) * self.sketches)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(sketches).view(np.int64)
        )

    def aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the edit similarity of two texts meets the threshold."""
        band = int(self.most_edits(max(len(left), len(right))))
        # For long texts, detecting reordered passages is much cheaper than a failed alignment.
        if len(left) > STRIP_ROWS and exceeds_positional_ngram_bound(left, right, band):
            return False
        return banded_edit_distance(left, right, band) is not None

    def links(self, texts: Ragged, labels: np.ndarray, probes: np.ndarray) -> Links:
        """Align `probes` with all texts, and pair each merged label with its class's minimum label."""
        order = np.argsort(texts.lengths, kind="stable")
        texts = texts.take(order)
        bounds = SignatureBound(parity_signatures(texts)), BagDistanceBound(list(texts))

        def find_matches(
            probe: int, others: np.ndarray, labels: np.ndarray
        ) -> Iterator[int]:
            # Align pairwise while candidates match. One mismatch suggests many more, so filter the
            # remaining candidates in a single batch.
            skip_batch_filter = len(texts[probe]) > _MAX_BATCH_ALIGN_WORDS
            while len(others):
                other, others = others[0], others[1:]
                if self.aligns(texts[probe], texts[other]):
                    others = others[labels[others] != labels[other]]
                    yield other
                elif not skip_batch_filter and len(others) >= _MIN_BATCH_ALIGN_TEXTS:
                    remaining = texts.take(others)
                    limits = self.most_edits(
                        np.maximum(remaining.lengths, len(texts[probe]))
                    )
                    others = others[edit_distances(texts[probe], remaining) <= limits]
                    skip_batch_filter = True

        return self._merges(
            texts.lengths, labels[order], probes[order], bounds, find_matches
        )

    def possible_links(
        self, signatures: Ragged, n_words: np.ndarray, labels: np.ndarray
    ) -> Links:
        """Like `links`, but using only signatures. Merges at least the classes that `links` would."""
        order = np.argsort(n_words, kind="stable")
        all_probes = np.ones(len(labels), bool)
        bounds = [SignatureBound(signatures.take(order))]
        return self._merges(
            n_words[order], labels[order], all_probes, bounds, _select_all_candidates
        )

    def _merges(
        self,
        lengths: np.ndarray,
        labels: np.ndarray,
        probes: np.ndarray,
        bounds: Sequence[SignatureBound | BagDistanceBound],
        find_matches: Callable[[int, np.ndarray, np.ndarray], Iterable[int]],
    ) -> Links:
        """Merge classes by testing cross-class pairs that pass all bounds. `lengths` must be sorted."""
        original_labels = labels.copy()
        max_edits = self.most_edits(lengths)
        pending = np.ones(len(labels), bool)
        starts = np.searchsorted(lengths, lengths - max_edits)
        stops = np.searchsorted(lengths - max_edits, lengths, "right")
        for probe in np.flatnonzero(probes):
            pending[probe], window = False, slice(starts[probe], stops[probe])
            others = window.start + np.flatnonzero(
                pending[window] & (labels[window] != labels[probe])
            )
            for bound in bounds:
                if len(others):
                    limits = max_edits[np.maximum(others, probe)]
                    others = others[bound.least_edits(probe, others) <= limits]
            for other in find_matches(probe, others, labels):
                if labels[other] != labels[probe]:
                    min_label, max_label = sorted((labels[probe], labels[other]))
                    labels[labels == max_label] = min_label
        merged = labels != original_labels
        return iter(
            dict(zip(original_labels[merged].tolist(), labels[merged].tolist())).items()
        )


def _select_all_candidates(
    probe: int, others: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return others


def _argmin_k(keys: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the `count` smallest keys per row. Modifies `keys` in place."""
    rows = np.arange(len(keys))
    indices = np.empty((count, len(keys)), np.int64)
    for columns in indices:
        columns[:] = keys.argmin(axis=1)
        keys[rows, columns] = 2**32 - 1
    return indices
