"""Tests for quality metrics and the statistical guarantee on their calibrated cutoffs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barloom.llm import quality
from barloom.llm.quality import calibrate_quality, measure_quality, max_allowed_failures
from barloom.session import checkpoint, create_small_dataframe
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split,
    text,
)


def brute_force_quality_metrics(doc_text):
    words = split(doc_text)
    lines = [line for line in (doc_text or "").split("\n") if split(line)]
    windows = list(zip(*(words[n:] for n in range(8))))
    window_counts = Counter(windows)
    num_repeated = len(
        {
            n + k
            for n, window in enumerate(windows)
            if window_counts[window] > 1
            for k in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", doc_text or ""))
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, f"{text(0, 20_000)} {text(0, 9)}"]
    texts += [
        f"{text(1, 15)} {text(2, filler_length)} {text(1, 15)}"
        for filler_length in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "\n", "#é\n", " \n"], k=n)) for n in range(200)
    ]
    metrics_df = measure_quality(documents(spark, enumerate(texts)))
    actual = collect_sorted_rows(
        metrics_df, "doc_id", *quality.MEASURES[:5], "base_failed"
    )
    assert actual == [
        (n, *brute_force_quality_metrics(doc_text)) for n, doc_text in enumerate(texts)
    ]


def test_filtered_plan_splits_text_once_without_python_udfs(spark):
    plan = get_physical_plan(
        measure_quality(documents(spark, [(1, "a")])).where("NOT base_failed")
    )
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 200, 777])
def test_max_allowed_failures_matches_exact_binomial_tail(trials):
    pmf = [
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(trials + 1)
    ]
    assert (
        max_allowed_failures(trials, 0.05, 0.05) == (np.cumsum(pmf) <= 0.05).sum() - 1
    )


def test_false_rejection_bound_holds_when_junk_favors_strict_cutoffs():
    rng = np.random.default_rng(0)
    num_bins = 50
    violations = 0
    junk_counts = Counter({bin_index: 1000 for bin_index in range(num_bins)})
    for _ in range(300):
        # Tightening the cutoff by one bin rejects a further 2% of the good documents.
        cutoff = quality._select_cutoff(
            Counter(rng.integers(num_bins, size=400)), junk_counts, 0.11, 0.1
        )
        assert cutoff.junk_rejected >= 1000
        violations += cutoff.junk_rejected / cutoff.junk > 0.11
    assert violations <= 0.1 * 300


def test_calibrates_cutoff_per_stratum_from_labels(spark):
    def make_text_with_symbols(seed, interval):
        return " ".join(
            word + "#" * (n % interval == 0) for n, word in enumerate(prose(seed, 60))
        )

    # A symbol in every second word indicates low quality in prose, but is normal in code.
    specs = [
        ("prose", 60, 1, 300),
        ("prose", 2, 0, 20),
        ("code", 2, 1, 300),
        ("code", 1, 0, 20),
    ]
    specs += [("rare", 60, 1, 5), (None, 1, 0, 5)]
    cases = list(enumerate(spec[:3] for spec in specs for _ in range(spec[3])))
    docs_df = documents(
        spark,
        [
            (n, make_text_with_symbols(n, interval), lang)
            for n, (lang, interval, _) in cases
        ],
    )
    labels = [*((n, case[2]) for n, case in cases), (0, 0), (1, None), (None, 1)]
    metrics_df = checkpoint(measure_quality(docs_df))
    rules = calibrate_quality(
        metrics_df, create_small_dataframe(spark, labels, "doc_id long, quality int")
    )

    assert rules.cutoffs["prose"][1:] == rules.cutoffs["code"][1:] == (300, 0, 20, 20)
    assert rules.pooled is None
    results = collect_by_id(rules.judge(metrics_df))
    assert [results[n].kept for n, _ in cases] == [
        is_good or not lang for _, (lang, _, is_good) in cases
    ]
    assert {row.failed_rule for row in results.values()} == {None, "symbols"}
