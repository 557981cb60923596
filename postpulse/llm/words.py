"""Vectorized word tokenization and hashing for batches of texts."""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm.arrays import Ragged, splitmix64, concat_ranges
from postpulse.llm.scripts import UNSPACED_SCRIPT_PATTERN

_BETWEEN_WORDS, _IN_WORD, _WHOLE_WORD = range(3)


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each UTF-8 byte. Invalid bytes are treated as U+FFFD."""
    ascii_table = bytes(classify(chr(code)) for code in range(128)).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data.data).translate(ascii_table), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    # Separate runs with a space so invalid bytes from different runs cannot decode as a character.
    runs = np.insert(
        data[non_ascii_indices],
        np.flatnonzero(np.diff(non_ascii_indices) > 1) + 1,
        0x20,
    )
    characters = str(runs.data, "utf-8", "surrogateescape").replace(" ", "")
    code_points = np.frombuffer(characters.encode("utf-32-le", "surrogatepass"), "<u4")
    code_counts = np.bincount(code_points)
    class_by_code, width_by_code = np.zeros((2, len(code_counts)), np.uint8)
    for code in np.flatnonzero(code_counts).tolist():
        class_by_code[code] = classify("�" if 0xDC80 <= code <= 0xDCFF else chr(code))
        width_by_code[code] = len(chr(code).encode("utf-8", "surrogateescape"))
    classes[non_ascii_indices] = np.repeat(
        class_by_code[code_points], width_by_code[code_points]
    )
    return classes


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a character."""
    return (data & 0xC0) != 0x80


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the runs of True in `mask`, split at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


@cache
def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _BETWEEN_WORDS
    return _WHOLE_WORD if re.match(UNSPACED_SCRIPT_PATTERN, character) else _IN_WORD


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where a word is a lowercased run of letters, marks and digits.

    In scripts without spaces, every character is a word. `tokens` has one row of `vocabulary`
    indices per text. `starts` and `stops` are each token's byte offsets in the concatenated texts.
    The vocabulary may contain duplicates.
    """

    tokens: Ragged
    vocabulary: Ragged
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        """Tokenize UTF-8 texts."""
        classes = classify_bytes(texts.values, _classify_character)
        in_word = classes != _BETWEEN_WORDS
        unspaced_indices = np.flatnonzero(classes == _WHOLE_WORD)
        boundaries = np.append(unspaced_indices, unspaced_indices + 1)
        boundaries = boundaries[
            is_character_start(texts.values.take(boundaries, mode="clip"))
        ]
        starts, stops = find_runs(in_word, np.append(texts.offsets, boundaries))
        raw_tokens = Ragged.of_lengths(
            texts.values[in_word], stops - starts
        ).to_binary()
        encoded = raw_tokens.dictionary_encode()
        vocabulary = Ragged.of_bytes(
            pc.utf8_lower(encoded.dictionary.view(pa.large_string()))
        )
        tokens = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
        )
        return cls(tokens, vocabulary, starts, stops)

    def hashes(self) -> Ragged:
        """Return the 64-bit hashes of the words in each text."""
        word_hashes = self.prefix_hashes(self.vocabulary.lengths)
        return Ragged(word_hashes[self.tokens.values], self.tokens.offsets)

    def prefix_hashes(self, lengths: np.ndarray) -> np.ndarray:
        """Hash the first `lengths` bytes of each word. The last axis indexes the vocabulary."""
        words = self.vocabulary
        prefix_sums = np.zeros(len(words.values) + 1, np.uint64)
        np.cumsum(
            splitmix64(concat_ranges(0, words.lengths) << 8 | words.values),
            out=prefix_sums[1:],
        )
        return splitmix64(
            prefix_sums[words.starts + lengths] - prefix_sums[words.starts]
        )
