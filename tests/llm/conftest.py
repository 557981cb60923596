"""Tokenizer fixtures shared by the encoding and packing tests."""

import os

import pytest
from tokenizers import Tokenizer

from postpulse.llm.bpe import DEFAULT_VOCABULARY, BytePairEncoding


@pytest.fixture(scope="session")
def encoding() -> BytePairEncoding:
    return BytePairEncoding.load()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
