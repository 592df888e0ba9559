"""Tests that the pruned Jaccard join matches a brute-force comparison of all pairs."""

import random
from itertools import count
from unittest.mock import Mock

import numpy as np
import pytest

from barloom.llm import linking
from barloom.llm.jaccard_join import jaccard_join, keep_representatives
from barloom.llm.minhash import NUM_BANDS, MinHashSimilarity
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    prose,
    split,
    text,
)


def replace_words(words, num_edits, seed):
    edit_positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"new{seed}" if n in edit_positions else word for n, word in enumerate(words)
    )


def brute_force_jaccard_clusters(rows, rule):
    def build_shingles(words):
        return set(zip(*(words[n:] for n in range(rule.shingle_words)))) or {
            tuple(words)
        } - {()}

    shingles = [build_shingles(split(doc_text)) for _, doc_text in rows]

    def is_linked(a, b):
        overlap = len(shingles[a] & shingles[b])
        return (
            overlap > 0
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
            >= rule.threshold
        )

    return brute_force_components([doc_id for doc_id, _ in rows], is_linked)


@pytest.mark.parametrize(
    ("rule", "part_rows"),
    [(MinHashSimilarity(), 2048), (MinHashSimilarity(0.6, 3), 25)],
)
def test_links_and_clusters_match_brute_force(spark, rule, part_rows):
    chain_words = prose("chain", 500)
    distinct_words = [f"w{n}" for n in range(14)]
    texts = [
        *(replace_words(prose("hot", 150), n % 5, n) for n in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)),
        *(f"{text('passage', 60)} {text(n, 40)}" for n in range(30)),
        *(" ".join(distinct_words[:length]) for length in (11, 12, 14)),
        *["a b c", "a  b\nc", "a b", "a " * 30, "a " * 5, *EDGE_CASE_TEXTS * 2],
    ]
    rows = list(
        zip(random.Random(0).sample(range(-(10**12), 10**12), len(texts)), texts)
    )
    rows += rows[:3]
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows), rule, part_rows)
    ) == brute_force_jaccard_clusters(rows, rule)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    map_tiles_spy = Mock(wraps=linking.map_tiles)
    monkeypatch.setattr("barloom.llm.jaccard_join.map_tiles", map_tiles_spy)
    rows = [(n, replace_words(prose(0, 150), 1, n)) for n in range(3000)]
    assert collect_sorted_rows(jaccard_join(documents(spark, rows))) == [
        (n, 2999, 0, not n) for n, _ in rows
    ]
    assert all(call.args[0].isEmpty() for call in map_tiles_spy.call_args_list)


def test_pair_is_pruned_exactly_when_posterior_falls_below_tolerance():
    rule = MinHashSimilarity()
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches, num_compared):
        density = grid**matches * (1 - grid) ** (num_compared - matches)
        return density[grid >= rule.threshold].sum() / density.sum()

    assert len(rule.required_matches) == 5
    for num_compared, matches in zip(
        count(NUM_BANDS, NUM_BANDS), rule.required_matches
    ):
        assert (
            compute_posterior(matches - 1, num_compared)
            < rule.tolerance
            <= compute_posterior(matches, num_compared)
        )


def test_keeps_one_row_per_cluster(spark):
    base_words = prose(0, 200)
    rows = [
        (7, replace_words(base_words, 1, 7)),
        (3, replace_words(base_words, 1, 3)),
        (3, replace_words(base_words, 1, 3)),
    ]
    rows += [(9, text(9, 50)), (10, None), (11, None), (None, text(9, 50))]
    docs_df = documents(spark, rows)
    deduped_df = keep_representatives(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (3,),
        (9,),
        (10,),
        (11,),
    ]


def test_rejects_unachievable_tolerance():
    with pytest.raises(ValueError, match="tolerance"):
        MinHashSimilarity(threshold=0.05)
