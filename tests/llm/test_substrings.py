"""Tests that substring deduplication by window doubling matches comparing all windows."""

import random

import pytest

from barloom.llm import substrings
from barloom.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split,
    text,
)


def brute_force_substring_dedup(rows, window):
    def enumerate_windows(doc_text):
        words = split(doc_text)
        return enumerate(zip(*(words[n:] for n in range(window))))

    min_doc_ids = {}
    for doc_id, doc_text in rows:
        for _, ngram in enumerate_windows(doc_text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, doc_text in rows:
        duplicate_starts = [
            n for n, ngram in enumerate_windows(doc_text) if min_doc_ids[ngram] < doc_id
        ]
        removed = {start + n for start in duplicate_starts for n in range(window)}
        yield doc_id, len(removed), [
            word for n, word in enumerate(split(doc_text)) if n not in removed
        ]


def make_overlapping_documents(seed):
    """Generate documents from overlapping spans of one text, random words and low-entropy runs."""
    rng = random.Random(seed)
    shared_words = prose("shared", 300)

    def make_segment():
        start = rng.randrange(280)
        length = rng.randint(1, 30)
        random_words = prose(rng.random(), length)
        candidates = (
            shared_words[start : start + length],
            random_words,
            rng.choices("ab", k=length),
        )
        return "".join(
            word + rng.choice([" ", " ", "\n", " \t"])
            for word in rng.choice(candidates)
        )

    return [
        "".join(make_segment() for _ in range(rng.randint(1, 6))) for _ in range(120)
    ]


@pytest.mark.parametrize(("window", "first_length"), [(13, 4), (8, 2), (3, 4)])
def test_removals_match_brute_force(spark, window, first_length):
    texts = [
        *make_overlapping_documents(window),
        *EDGE_CASE_TEXTS * 2,
        *[text(1, 40)] * 70,
        "a " * 500,
    ]
    rows = list(
        zip(random.Random(0).sample(range(-(10**12), 10**12), len(texts)), texts)
    )
    rows += [rows[0], rows[1], (rows[2][0], rows[3][1])]
    result = remove_repeated_passages(
        documents(spark, rows), window, first_length
    ).collect()
    actual = [(row.doc_id, row.n_removed, split(row.text)) for row in result]
    assert sorted(actual) == sorted(brute_force_substring_dedup(rows, window))


def test_removal_preserves_surrounding_text(spark):
    passage, short_passage = text(1, 13), text(2, 12)
    rows = [
        (None, f"{passage} {text(3, 20)}"),
        (1, f"{passage} and {passage} {short_passage}"),
        (2, f"é  before\n{passage}\nafter\t{short_passage} "),
        (3, text(3, 20)),
        (4, None),
    ]
    result = collect_by_id(remove_repeated_passages(documents(spark, rows)))
    expected = dict(rows) | {2: f"é  before\nafter\t{short_passage} "}
    assert {n: row.text for n, row in result.items()} == expected
    assert result[2].removed_spans == [(11, 11 + len(passage), 13)]


def test_search_stops_early_when_no_candidates_remain(spark, monkeypatch):
    run_level, lengths = substrings._run_level, []

    def run_level_spy(level, *args):
        lengths.append(level.length)
        return run_level(level, *args)

    monkeypatch.setattr(substrings, "_run_level", run_level_spy)
    result_df = remove_repeated_passages(
        documents(spark, [(n, text(n, 80)) for n in range(20)]), 50
    )
    assert lengths == [4] and {row.n_removed for row in result_df.collect()} == {0}
