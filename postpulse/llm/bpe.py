"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

A short word is stored as two contiguous arrays: the start offsets of its tokens and the merge rank
of each adjacent pair. Each merge step finds the lowest rank, removes that boundary and recomputes
the two neighbouring ranks. Words with the same token count are merged together as the rows of one
matrix, and words are deduplicated within a chunk so that each is merged only once. Words are first
split between any two bytes that are never adjacent in a token, which breaks the long clauses of
scripts without spaces into short words.

In DataFrames, token ids are stored in a binary column as little-endian unsigned 32-bit integers,
which training data loaders can memory-map directly.
"""

import heapq
import json
import os
import re
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from postpulse.errors import ConfigurationError
from postpulse.llm.arrays import Ragged, lengths_to_offsets, pack_byte_ngrams
from postpulse.llm.tasks import with_text_columns
from postpulse.llm.words import classify_bytes, is_character_start

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Larger chunks contain more repeated words, so deduplication saves more work.
ENCODING_CHUNK_BYTES = 4 << 20

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap instead.
_SHORT_WORD_BYTES = 256

_NO_RANK = np.iinfo(np.int32).max
_NO_PART = -1
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# English contraction suffixes that the byte-level pre-tokenizer splits off with their apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary and its merge rules. `pairs` and `merged` are ordered by merge rank."""

    token_bytes: Ragged
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairEncoding":
        """Load a `tokenizers` JSON file, by default byte_bpe_50k.json in `$TOKENIZER_DIR`."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ConfigurationError("name a vocabulary file, or set TOKENIZER_DIR")
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ConfigurationError(f"{path} is not a plain byte-level BPE vocabulary")

        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        special_ids = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            n: token.translate(char_to_byte).encode("latin-1")
            for token, n in vocab.items()
        }
        id_to_bytes |= {n: token for token, n in special_ids.items()}
        return cls(
            token_bytes=Ragged.of_bytes(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1))
            ),
            byte_ids=np.array([vocab[character] for character in alphabet], np.int32),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            merged=np.array([vocab[left + right] for left, right in merges], np.int32),
            special_ids=special_ids,
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text as token ids. Special tokens in a text map to their own ids."""
        bounds = _find_word_boundaries(
            texts, list(self.special_ids), self._never_adjacent
        )
        words = Ragged(texts.values, bounds).to_binary().dictionary_encode()
        unique_words = Ragged.of_bytes(words.dictionary)

        tokens = self.byte_ids[unique_words.values]
        self._merge_short_words(tokens, unique_words)
        word_tokens = Ragged(tokens, unique_words.offsets)
        for word_idx in np.flatnonzero(unique_words.lengths > _SHORT_WORD_BYTES):
            word_tokens[word_idx][:] = self._merge_long_word(
                word_tokens[word_idx].tolist()
            )
        for token, special_id in self.special_ids.items():
            if (word_idx := pc.index(words.dictionary, token).as_py()) >= 0:
                word_tokens[word_idx][:] = [special_id] + [_NO_PART] * (len(token) - 1)

        is_token = tokens != _NO_PART
        encoded = Ragged(
            tokens[is_token].astype(ID_TYPE),
            lengths_to_offsets(is_token)[unique_words.offsets],
        )
        ids = encoded.take(words.indices.to_numpy())
        return Ragged(ids.values, ids.offsets[np.searchsorted(bounds, texts.offsets)])

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        in_vocab = ids.values < len(self.token_bytes)
        tokens = self.token_bytes.take(ids.values[in_vocab])
        return Ragged(
            tokens.values, tokens.offsets[lengths_to_offsets(in_vocab)[ids.offsets]]
        ).to_strings()

    @cached_property
    def _never_adjacent(self) -> np.ndarray:
        """Mask of the byte bigrams that occur in no token, indexed by the packed bigram."""
        has_next_byte = np.ones(len(self.token_bytes.values), bool)
        has_next_byte[self.token_bytes.offsets - 1] = False
        bigrams = pack_byte_ngrams(self.token_bytes.values, np.uint16)[has_next_byte]
        return np.bincount(bigrams, minlength=2**16) == 0

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return np.where(ranks < 0, _NO_RANK, ranks).astype(np.int32).reshape(left.shape)

    def _merge_short_words(self, tokens: np.ndarray, words: Ragged) -> None:
        """Merge `tokens` in place, leaving each id at its first byte and `_NO_PART` elsewhere."""
        lengths = words.lengths
        max_width = min(lengths.max(initial=1), _SHORT_WORD_BYTES)
        starts = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_starts = (
                words.starts[lengths == width, None] + np.arange(width)
            ).astype(np.int32)
            starts = np.vstack([starts, new_starts])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks(tokens[new_starts[:, :-1]], tokens[new_starts[:, 1:]]),
                ]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            active = np.flatnonzero(min_ranks != _NO_RANK)
            starts = starts[active]
            ranks = ranks[active]
            pos = pos[active]
            rows = np.arange(len(active))
            tokens[starts[rows, pos]] = self.merged[min_ranks[active]]
            tokens[starts[rows, pos + 1]] = _NO_PART

            unshifted = np.arange(width - 1) <= pos[:, None]
            starts = np.where(unshifted, starts[:, :-1], starts[:, 1:])
            ranks = np.where(unshifted[:, 1:], ranks[:, :-1], ranks[:, 1:])
            for neighbour_pos in (pos - 1, pos):
                valid_rows = np.flatnonzero(
                    (neighbour_pos >= 0) & (neighbour_pos < width - 2)
                )
                pair_pos = neighbour_pos[valid_rows]
                left = starts[valid_rows, pair_pos]
                right = starts[valid_rows, pair_pos + 1]
                ranks[valid_rows, pair_pos] = self._ranks(tokens[left], tokens[right])

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        """Apply the merges to one word in O(n log n), using a heap and a doubly linked list."""
        size = len(tokens)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        heap = []

        def get_pair(left: int) -> int:
            exists = left >= 0 and next_pos[left] < size
            return tokens[left] << 32 | tokens[next_pos[left]] if exists else _NO_PART

        def push_candidate(left: int) -> None:
            if (pair := get_pair(left)) in self._rank_of:
                heapq.heappush(heap, (self._rank_of[pair], left, pair))

        for left in range(size):
            push_candidate(left)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if pair == get_pair(left):
                right = next_pos[left]
                tokens[left], tokens[right] = int(self.merged[rank]), _NO_PART
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return tokens


def with_token_ids(
    docs: DataFrame, encoding: BytePairEncoding, verify: bool = False
) -> DataFrame:
    """Add `ids`, the token ids of the full `text`, and with `verify` the round-tripped `decoded`.

    Each row is encoded independently, including duplicates. Null or empty text yields no ids.
    Output columns replace existing columns of the same name, and all others pass through. Empty
    input gives empty output.
    """
    bc_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def encode(texts: Ragged) -> list:
        ids = bc_encoding.value.encode(texts)
        return (
            [ids.to_binary(), bc_encoding.value.decode(ids)]
            if verify
            else [ids.to_binary()]
        )

    schema = "ids binary, decoded string" if verify else "ids binary"
    return with_text_columns(docs, encode, schema, chunk_bytes=ENCODING_CHUNK_BYTES)


def with_decoded_text(df: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Add or replace `decoded`, the text decoded from each row's `ids`, without truncation.

    Null ids decode to an empty string. Other columns pass through; empty input gives empty output.
    """
    bc_encoding = df.sparkSession.sparkContext.broadcast(encoding)
    return with_text_columns(
        df,
        lambda ids: [bc_encoding.value.decode(ids.view(ID_TYPE))],
        "decoded string",
        source="ids",
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in model_options)
        and not any(
            added.get(option)
            for added in config["added_tokens"]
            for option in token_options
        )
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


@cache
def _character_class(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode tables differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for example, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _find_word_boundaries(
    texts: Ragged, special_tokens: list[bytes], can_split: np.ndarray
) -> np.ndarray:
    """Return each word's start offset, then the total byte count. Merges never cross these offsets."""
    data = texts.values
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_spans = pairwise(texts.offsets.tolist()) if special_tokens else ()
    special_spans = [
        m.span() for span in text_spans for m in pattern.finditer(data.data, *span)
    ]
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.offsets] = is_hard_boundary[
        np.array(special_spans, np.int64)
    ] = True

    classes = classify_bytes(data, _character_class)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; a plain space becomes the word's prefix.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while not (at_char_start := is_character_start(data[last_spaces])).all():
        last_spaces -= ~at_char_start
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    is_boundary[1:] |= can_split[pack_byte_ngrams(data, np.uint16)]
    for start, stop in special_spans:
        is_boundary[start + 1 : stop] = False
    return np.flatnonzero(is_boundary)
