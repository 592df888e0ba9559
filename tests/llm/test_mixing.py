"""Tests for computing per-source targets and sampling whole documents to meet them."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.mixing import fit_budget, mix_sources, explode_copies
from tests.llm.corpus import collect_by_id, documents


def corpus(spark, sizes_by_source, num_partitions=3):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (n, "word\n" * size, "en", source) for n, (source, size) in enumerate(doc_specs)
    ]
    return documents(spark, rows, num_partitions)


def taken(rows):
    return dict(
        sum((Counter({row.source: row.size * row.copies}) for row in rows), Counter())
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 4), max_size=4), st.floats(0, 1)
)
def test_knapsack_selects_subset_closest_to_budget(counts_by_size, budget_share):
    sizes = np.array(list(counts_by_size), int)
    counts = np.array(list(counts_by_size.values()), int)
    budget = int(budget_share * (sizes @ counts))
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    subsets = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ subset - budget) for subset in subsets
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(20, 20_000, 7)
    counts = np.maximum(10**9 // sizes**3, 1)
    budget = int(0.3 * (sizes @ counts))
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected == budget and (selected <= counts).all()
    for mask in (sizes < 100, counts == 1):
        assert selected[mask].sum() / counts[mask].sum() == pytest.approx(0.3, abs=0.03)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # In code point order the weights are Z 3, a 1, é 2 and null 3, on a budget of 3,000. Z is capped
    # at 200, which pushes é and null over their caps of 800 and 1,360. The remainder goes to a.
    sizes = {"a": range(1, 41), "é": [100] * 4, None: [0, *[17] * 40], "Z": [50, 50]}
    rows = mix_sources(corpus(spark, sizes), (3, 1, 2), 1.5).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx({"Z": 200, "é": 800, "a": 640, None: 1360})
    assert taken(rows) == targets
    assert all(row.copies <= 2 * (row.size > 0) for row in rows)


def test_sampling_equal_length_documents_depends_only_on_seed(spark):
    sizes = {"hot": [5] * 900, "rare": range(30), "unnamed": [4]}

    def run_mix(num_partitions, seed):
        return mix_sources(
            corpus(spark, sizes, num_partitions), {"hot": 9, "rare": 1}, 0.4, seed=seed
        )

    rows = collect_by_id(run_mix(3, 0))
    assert taken(rows.values()) == {"hot": 1780, "rare": 198}
    copies = Counter({n: row.copies for n, row in rows.items()})
    assert (
        Counter(row.doc_id for row in explode_copies(run_mix(1, 0)).collect()) == copies
    )
    assert (
        Counter(row.doc_id for row in explode_copies(run_mix(3, 1)).collect()) != copies
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(corpus(spark, {}), [1, -1])
