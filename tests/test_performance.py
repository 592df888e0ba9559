"""Tests for drawdowns, backtests and paired comparisons against hand-computed or pandas results."""

import pandas as pd
import pytest

from barloom.operators import performance, significance
from barloom.queries.models import backtest_direction_model
from barloom.sources.tables import read_bars
from tests.comparing import (
    assert_same_rows,
    fit_reference_model,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.made_up import day, star, table


def test_max_drawdown_spans_last_peak_to_first_trough(spark):
    closes = {
        "AGAIN": [8, 8, 4, 4, 8, 4, 9],
        "LATER": [4, 3, None, 16, 4, 15],
        "LONE": [5],
        "RISING": [1, 1, 2],
        "UNTRADED": [],
    }
    assert collect_sorted_rows(
        performance.max_drawdown(star(spark, closes).bars())
    ) == [
        ("AGAIN", 50, day(1), day(2), day(4)),
        ("LATER", 75, day(3), day(4), None),
        ("LONE", 0, None, None, None),
        ("RISING", 0, None, None, None),
    ]


def test_max_drawdown_uses_single_shuffle(spark, awkward_dir):
    drawdowns_df = performance.max_drawdown(read_bars(spark, awkward_dir))
    assert get_physical_plan(drawdowns_df).count("Exchange hashpartitioning") == 1


def test_backtest_matches_compounded_returns_of_reference_model(
    spark, awkward_dir, awkward_rows
):
    bars_pdf = read_bars(spark, awkward_dir).toPandas().sort_values("trade_date")
    bars_pdf["next_return"] = (
        bars_pdf.groupby("ticker").adjusted_close.shift(-1) / bars_pdf.adjusted_close
        - 1
    )
    features_pdf = awkward_rows.drop("next_return").toPandas()
    predictions_pdf = fit_reference_model(features_pdf, features_pdf.split == "train")[
        features_pdf.split == "test"
    ]
    positions_pdf = pd.merge(
        bars_pdf[["ticker", "trade_date", "next_return"]].dropna(), predictions_pdf
    )
    strategy_returns = positions_pdf.prediction * positions_pdf.next_return
    expected = positions_pdf.assign(
        position=positions_pdf.prediction,
        hold_growth=100
        * (1 + positions_pdf.next_return).groupby(positions_pdf.ticker).cumprod(),
        strategy_growth=100
        * (1 + strategy_returns).groupby(positions_pdf.ticker).cumprod(),
    )
    assert set(expected.position) == {0, 1}
    assert_same_rows(
        backtest_direction_model(spark, awkward_dir), expected, tolerance=1e-5
    )


def test_paired_comparison_uses_latest_valid_predictions_on_common_dates(spark):
    forecasts = [
        *[("a", day_index, 0) for day_index in range(5)],
        *[("a", day_index, 1) for day_index in range(5)],
        ("a", 0, None),
        *[("B", day_index, 0) for day_index in range(4)],
        ("c", 4, 1),
        ("apart", 9, 1),
    ]
    rows = [
        (n, model, 1, day(day_index), 1, pred, None)
        for n, (model, day_index, pred) in enumerate(forecasts)
    ]
    comparison_df = significance.paired_model_comparison(
        table(spark, "forecast_log", rows)
    )
    assert collect_sorted_rows(comparison_df) == [
        ("B", "a", 4, 0, 1, 0, 4, pytest.approx(-2), "a"),
        ("a", "c", 1, 1, 1, 0, 0, None, None),
    ]
    assert significance.paired_model_comparison(
        table(spark, "forecast_log", [])
    ).isEmpty()
