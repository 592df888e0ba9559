"""Tests comparing tiled and LSH-based correlations with brute-force pandas results."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barloom.operators import correlation
from barloom.operators.correlation.hashed import choose_lsh_params
from tests.comparing import collect_sorted_rows
from tests.made_up import day


def make_returns_df(spark, matrix):
    """Convert a stock-by-day matrix to a long-format returns DataFrame, skipping NaN entries."""
    stock_ids, day_indices = np.nonzero(~np.isnan(matrix))
    columns = {
        "stock_id": stock_ids,
        "ticker": pa.array(f"T{stock_id:03d}" for stock_id in range(len(matrix))).take(
            stock_ids
        ),
        "trade_date": pa.array(map(day, range(matrix.shape[1]))).take(day_indices),
        "daily_return": matrix[stock_ids, day_indices],
    }
    return spark.createDataFrame(pa.table(columns))


def test_lsh_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(3)
    base_returns = rng.normal(size=(150, 250)) + 0.5 * rng.normal(size=250)
    matrix = np.vstack(
        [base_returns, base_returns + 0.48 * rng.normal(size=base_returns.shape)]
    )
    matrix[rng.random(matrix.shape) < 0.05] = np.nan
    # In a third of the pairs, one stock has an outlier on a day when the other has no return.
    matrix[:50, 7], matrix[150:200, 7] = rng.choice([-300, 300], 50), np.nan
    exact_corr = pd.DataFrame(matrix.T).corr(min_periods=200).to_numpy()
    correlated_pairs = np.argwhere(np.triu(exact_corr, 1) >= 0.9)
    expected = {
        (f"T{a:03d}", f"T{b:03d}"): exact_corr[a, b] for a, b in correlated_pairs
    }
    injected_pairs = expected.keys() & {
        (f"T{n:03d}", f"T{n + 150:03d}") for n in range(150)
    }

    rows = correlation.approx_correlated_pairs(
        make_returns_df(spark, matrix), block_stocks=16
    ).collect()
    actual = {(row.ticker_a, row.ticker_b): row.correlation for row in rows}
    assert len(actual) == len(rows)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=1e-9)
    assert len(actual) >= 0.95 * len(expected)
    assert len(injected_pairs & actual.keys()) >= 0.95 * len(injected_pairs) > 100


def test_lsh_finds_pairs_with_minimum_overlap_among_thousands_of_stocks(
    spark, configure
):
    configure("spark.sql.execution.arrow.localRelationThreshold", "0")
    rng = np.random.default_rng(4)
    base_returns = rng.normal(size=(1500, 260)) + 0.5 * rng.normal(size=260)
    paired_returns = base_returns + 0.5 * rng.normal(size=base_returns.shape)
    base_returns[:, :30], paired_returns[:, 230:] = np.nan, np.nan
    correlated_ids = np.flatnonzero(
        pd.DataFrame(base_returns.T).corrwith(pd.DataFrame(paired_returns.T)) >= 0.9
    )
    pairs_df = correlation.approx_correlated_pairs(
        make_returns_df(spark, np.vstack([base_returns, paired_returns]))
    )
    pairs = collect_sorted_rows(pairs_df, "ticker_a", "ticker_b", "common_days")
    assert set(pairs) <= {
        (*sorted([f"T{n:03d}", f"T{n + 1500}"]), 200) for n in correlated_ids
    }
    assert len(pairs) >= 0.9 * len(correlated_ids) > 900


def test_lsh_bits_grow_with_stock_count_and_bands_grow_sublinearly():
    (small_bits, small_bands), (large_bits, large_bands) = choose_lsh_params(
        10**3, 0.9
    ), choose_lsh_params(10**6, 0.9)
    assert large_bits > small_bits
    assert large_bands < 20 * small_bands


def make_packed_block(matrix, first_day=0):
    """Build an Arrow table with one packed row per stock in `matrix`, on consecutive days."""
    days = np.arange(matrix.shape[1], dtype=np.int32) + first_day
    tickers = [f"T{stock_id:04d}" for stock_id in range(len(matrix))]
    return pa.table(
        {"ticker": tickers, "days": [days] * len(matrix), "values": list(matrix)}
    )


def measure_peak_memory(func):
    """Call `func` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
