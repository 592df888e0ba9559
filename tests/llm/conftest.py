"""Corpus operator fixtures. `TOKENIZER_DIR` points to the directory of public tokenizer files."""

import os

import pytest
import sentencepiece
import tokenizers

from barloom.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    load_named_vocabulary,
)


@pytest.fixture(scope="session")
def byte_vocabulary():
    return load_named_vocabulary(PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def piece_vocabulary():
    return load_named_vocabulary(COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def byte_ids():
    """Return a reference encoder that passes the full text to the `tokenizers` library."""
    tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{PACKING_TOKENIZER}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_ids():
    """Return a reference encoder that passes the full text to SentencePiece."""
    path = f"{os.environ['TOKENIZER_DIR']}/{COUNTING_TOKENIZER}"
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda text: tokenizer.encode(text or "")
