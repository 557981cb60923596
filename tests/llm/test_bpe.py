"""Tests that BPE encoding and decoding match the tokenizers library."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.errors import ConfigurationError
from postpulse.llm import bpe
from postpulse.llm.arrays import Ragged
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows, generate_chinese_text

FRAGMENTS = [*" \n\t'  \x1c\x85!é1²\U0001f600", "  ", "s", "re", "ll", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=14
).map("".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encoding_matches_library_and_round_trips(encoding, library_tokenizer, texts):
    ids = encoding.encode(Ragged.of_bytes(texts))
    assert [row.tolist() for row in ids] == [
        library_tokenizer.encode(text).ids for text in texts
    ]
    assert encoding.decode(ids) == texts


def test_encodes_words_below_and_above_short_word_threshold(
    encoding, library_tokenizer
):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aeinst", k=n)) for n in (48, 255, 256, 257, 5000)]
    texts += [
        "a" * 20_001,
        "。".join(generate_chinese_text(rng, n) for n in (25, 25, 3000)),
        "のの" * 99,
    ]
    ids = encoding.encode(Ragged.of_bytes(texts))
    assert [row.tolist() for row in ids] == [
        library_tokenizer.encode(text).ids for text in texts
    ]


def test_does_not_merge_tokens_across_texts(encoding, library_tokenizer):
    texts = ["<|endo", "ftext|>", "it'", "s ", "a"]
    ids = encoding.encode(Ragged.of_bytes(texts))
    assert [row.tolist() for row in ids] == [
        library_tokenizer.encode(text).ids for text in texts
    ]


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(
    encoding, library_tokenizer
):
    ids = np.random.default_rng(0).choice([*range(90, 260), 50256, 60000], (200, 4))
    decoded = encoding.decode(Ragged.of_lengths(ids.ravel(), np.full(200, 4)))
    assert decoded == library_tokenizer.decode_batch(
        ids.tolist(), skip_special_tokens=False
    )


def test_edge_case_rows_round_trip(table, encoding, library_tokenizer):
    rows = [(*row, 7, "kept") for row in make_edge_case_rows()]
    encoded = bpe.with_token_ids(
        table(f"{DOC_SCHEMA}, IDS int, `a.b` string", rows), encoding
    )
    result = bpe.with_decoded_text(encoded, encoding)
    assert result.columns == ["doc_id", "text", "a.b", "ids", "decoded"]
    for row, (_, text, *_) in zip(result.collect(), rows, strict=True):
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == library_tokenizer.encode(text or "").ids
        )
        assert row.decoded == (text or "")


def test_empty_table(table, encoding):
    assert (
        bpe.with_token_ids(table(DOC_SCHEMA, []), encoding, verify=True).collect() == []
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ConfigurationError, match="byte-level"):
        bpe.BytePairEncoding.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
