"""Tests that the whole-token fast path exactly matches the reference tokenizer libraries."""

import os
from itertools import batched
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from barloom.llm.token_counts import count_tokens
from barloom.llm.vocabulary import Encoder, load_vocabulary
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text

TEXT_FRAGMENTS = [*" \n\r\t\u00a0\u2009▁é7.,'", "  ", "the", "'s", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
    max_size=5,
)


@pytest.mark.parametrize("kind", ["byte", "piece"])
def test_token_ids_match_reference_tokenizer(request, kind):
    encoder = Encoder(request.getfixturevalue(f"{kind}_vocabulary"))
    reference_encode = request.getfixturevalue(f"{kind}_ids")

    @settings(deadline=None, max_examples=300)
    @given(TEXTS_STRATEGY)
    @example([*EDGE_CASE_TEXTS[1:], text(1, 3000), text(2, 500, "ru")])
    @example(["xy" * 100_000, " " * 1_100_000 + "a"])
    def assert_matches_reference(texts):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        assert [tokens.tolist() for tokens in np.split(ids, bounds)[1:-1]] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_pretokenization_matches_reference_for_every_character(
    byte_vocabulary, byte_ids
):
    # Whether the apostrophe starts a contraction depends on the class of the character before it.
    characters = (
        chr(code_point)
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = ["'s".join(batch) for batch in batched(characters, 1000)]
    ids, _ = Encoder(byte_vocabulary).encode(pa.array(texts))
    assert np.array_equal(ids, np.concatenate(list(map(byte_ids, texts))))


def test_whole_tokens_include_only_strings_that_encode_as_one_token(piece_vocabulary):
    whole_tokens = set(piece_vocabulary.whole_tokens)
    assert b" the" in whole_tokens and len(whole_tokens) > 30_000
    assert not whole_tokens & {b"<s>", b"<unk>", b"<0x41>"}


def test_whole_tokens_bypass_tokenizer_and_other_words_are_encoded_once(
    piece_vocabulary, monkeypatch
):
    tokenizer_spy = Mock(wraps=piece_vocabulary.open())
    monkeypatch.setattr(type(piece_vocabulary), "open", lambda _: tokenizer_spy)
    _, whole_token_counts = Encoder(piece_vocabulary).count(
        pa.array(["the zxqv of the zxqv", "zxqv"])
    )
    tokenizer_spy.assert_called_once_with([" zxqv"])
    assert whole_token_counts.tolist() == [3, 0]


def test_counts_tokens_without_truncation_or_shuffle(
    spark, piece_vocabulary, piece_ids
):
    rows = list(enumerate([*EDGE_CASE_TEXTS, text(0, 30_000)]))
    counts_df = count_tokens(documents(spark, rows), piece_vocabulary)
    expected = [
        (n, len((doc_text or "").encode()), len(piece_ids(doc_text)))
        for n, doc_text in rows
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert "hashpartitioning" not in get_physical_plan(counts_df)


def test_rejects_tokenizer_with_unsupported_normalization():
    with pytest.raises(ValueError, match="normalises"):
        load_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
