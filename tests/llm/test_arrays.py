"""Tests for the flat-array representation of words and sliding windows."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import arrays
from tests.llm.corpus import split

TEXTS_STRATEGY = st.lists(st.text("abé\x00 \n\u00a0", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_respect_text_boundaries_and_hashes_match_only_if_equal(texts):
    words = arrays.Words(pa.array(["sliced off", *texts])[1:])
    actual = words.strings().to_pylist()
    assert [actual[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == list(
        map(split, texts)
    )
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=60), max_size=4), st.integers(1, 13))
def test_window_hashes_match_only_if_windows_are_equal(texts, length):
    words = arrays.Words(pa.array(texts, pa.string()))
    hashes = arrays.rolling_hashes(words.hashes(), length)
    hashes = hashes[arrays.window_starts(words.bounds, length)]
    windows = [
        window
        for doc_words in map(split, texts)
        for window in zip(*(doc_words[n:] for n in range(length)))
    ]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_slice_batches_preserves_rows_without_splitting_values():
    texts = ["a" * size for size in (3, 3, 3, 50, 0, 3)]
    batches = arrays.slice_batches([pa.record_batch({"text": texts})], max_bytes=8)
    slices = [batch["text"].to_pylist() for batch in batches]
    assert sum(slices, []) == texts and len(slices) > 2
