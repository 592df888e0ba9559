"""Test reports, indicators and market views against pandas or hand-computed results."""

import datetime
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from barloom.cli import available_queries
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import HEADER, day, make_star_rows, update, write_data_folder

QUERIES = available_queries()
EXPECTED = {}


def expects(calculation):
    """Register a function as the pandas reference for the query of the same name."""
    EXPECTED[calculation.__name__] = calculation
    return calculation


@pytest.fixture(scope="module")
def bars(awkward_dir):
    prices, stocks, companies = (
        pd.read_parquet(f"{awkward_dir}/{name}.parquet")
        for name in ("daily_prices", "stocks", "companies")
    )
    pdf = prices.merge(stocks).sort_values(["ticker", "trade_date"], ignore_index=True)
    return pdf.assign(
        label=pdf.ticker.map(companies.set_index("ticker").label).fillna(pdf.ticker),
        year=pd.to_datetime(pdf.trade_date).dt.year,
        move=100 * pdf.groupby("ticker").close_price.pct_change(),
        daily_return=100 * pdf.groupby("ticker").adjusted_close.pct_change(),
    )


def compute_per_bar_columns(bars, compute_columns):
    """Apply `compute_columns` per stock, prepend ticker and date, and drop rows with nulls."""
    return pd.concat(
        pd.concat(
            [stock.ticker, stock.trade_date, *compute_columns(stock)],
            axis=1,
            ignore_index=True,
        )
        for _, stock in bars.groupby("ticker")
    ).dropna()


@expects
def price_series(bars):
    renamed = bars.rename(
        columns={"close_price": "close", "adjusted_close": "adj_close"}
    )
    return renamed.melt(
        ["ticker", "label", "trade_date"], ["close", "adj_close", "volume"]
    )


@expects
def indexed_growth(bars):
    return compute_per_bar_columns(
        bars, lambda stock: [100 * (1 + stock.daily_return.fillna(0) / 100).cumprod()]
    )


@expects
def rolling_volume(bars):
    return compute_per_bar_columns(
        bars, lambda stock: [stock.volume, stock.volume.rolling(30, 1).mean()]
    )


@expects
def complete_year_close(bars):
    complete_years = bars.groupby("year").filter(
        lambda year: year.ticker.value_counts().max() >= 200
    )
    return complete_years.groupby(
        ["ticker", "label", "year"], as_index=False
    ).close_price.mean()


@expects
def macd(bars):
    def compute_macd(stock):
        fast, slow = (
            stock.close_price.ewm(span=n, adjust=False).mean() for n in (12, 26)
        )
        signal = (fast - slow).ewm(span=9, adjust=False).mean()
        return fast, slow, fast - slow, signal, fast - slow - signal

    return compute_per_bar_columns(bars, compute_macd)


@expects
def relative_strength_index(bars):
    def apply_wilder_smoothing(changes):
        seeded = changes.where(np.arange(len(changes)) > 14, changes.rolling(14).mean())
        return seeded.ewm(alpha=1 / 14, adjust=False).mean()

    def compute_rsi(stock):
        gain, loss = (
            apply_wilder_smoothing((sign * stock.close_price.diff()).clip(0))
            for sign in (1, -1)
        )
        return [(100 * gain / (gain + loss)).mask(gain + loss == 0, 50.0)]

    return compute_per_bar_columns(bars, compute_rsi)


@expects
def market_beta(bars):
    returns = bars.dropna(subset="daily_return")
    market_returns = returns.groupby("trade_date").daily_return.transform("mean")

    def fit_regression(stock_returns):
        if len(stock_returns) < 2:
            return [None] * 3
        correlation = (
            stock_returns.corr(market_returns) if stock_returns.nunique() > 1 else None
        )
        return (
            *np.polyfit(market_returns[stock_returns.index], stock_returns, 1),
            correlation,
        )

    by_stock = returns.groupby("ticker").daily_return
    return pd.DataFrame(
        (ticker, len(group), *fit_regression(group)) for ticker, group in by_stock
    )


@expects
def sector_growth_index(bars):
    daily_stats = (
        bars.dropna()
        .groupby(["sector", "trade_date"])
        .daily_return.agg(["size", "mean"])
    )
    growth = 100 * (1 + daily_stats["mean"] / 100).groupby("sector").cumprod()
    return daily_stats.assign(growth=growth).reset_index()


@expects
def missing_trading_days(bars):
    calendar, gaps = sorted(set(bars.trade_date)), []
    for ticker, dates in bars.groupby("ticker").trade_date:
        expected_dates = calendar[
            calendar.index(dates.min()) : calendar.index(dates.max())
        ]
        runs = [
            list(run)
            for traded, run in groupby(expected_dates, set(dates).__contains__)
            if not traded
        ]
        gaps += [(ticker, run[0], run[-1], len(run)) for run in runs]
    return pd.DataFrame(gaps)


@expects
def returns_grid(bars):
    wide = bars.pivot_table("daily_return", "trade_date", "ticker")
    cells = wide.reset_index().melt("trade_date")
    cells.insert(2, "column_no", wide.columns.get_indexer(cells.ticker) + 1)
    return cells


@expects
def classify_extreme_moves(bars):
    outliers = bars.loc[
        bars.move.abs() > 50, ["ticker", "trade_date", "move", "daily_return"]
    ]
    cause = np.where(outliers.daily_return.abs() > 50, "unexplained", "split")
    return outliers.assign(
        ratio=(100 + outliers.daily_return) / (100 + outliers.move), cause=cause
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_pandas(spark, awkward_dir, bars, name):
    result = QUERIES[name](spark, awkward_dir)
    assert_same_rows(result, EXPECTED[name](bars).set_axis(result.columns, axis=1))


JANUARY = datetime.date(2018, 1, 1)
# A trades at 10 for 19 days, then at 30, 31 and 15.5. B trades at 2 on the last weekday of March
# 2018, at 0.25 the next weekday, and at 4 in January 2019. C never trades. Every volume is 7.
HAND_COMPUTED_RESULTS = {
    "row_counts": [("A", "A Ltd.", 22), ("B", "B Ltd.", 3)],
    "yearly_close": [("A", "2018", 12.11), ("B", "2018", 1.13), ("B", "2019", 4)],
    "date_coverage": [("A", day(0), day(21), 22), ("B", day(63), day(262), 3)],
    "dataset_totals": [(25, 2, day(0), day(262))],
    "top_losses": [
        *[("A", day(n), 10, 10, 0) for n in range(1, 9)],
        ("A", day(21), 15.5, 31, -50),
        ("B", day(64), 0.25, 2, -87.5),
    ],
    "quarterly_close": [
        ("A", "2018", "Q1", 22, 12.11, 7),
        ("B", "2018", "Q1", 1, 2, 7),
        ("B", "2018", "Q2", 1, 0.25, 7),
        ("B", "2019", "Q1", 1, 4, 7),
    ],
    "sector_summary": [("Mills", 2, 25, 10.91, 7, 0.25, 31)],
    "label_summary": [("A", 3, day(19), day(21), 1, 0.333)],
    "bollinger_bands": [
        ("A", day(19), 30, 11, 19.7178, 2.2822, "above"),
        ("A", day(20), 31, 12.05, 24.3541, -0.2541, "above"),
        ("A", day(21), 15.5, 12.325, 24.6793, -0.0293, "inside"),
    ],
    "restated_bars": [("A", day(1), "volume", 7, 9, 2)],
    "require_columns": [
        ("a_raw.csv", True, "", "note"),
        ("b_raw.csv", False, "open,high,low,close,volume", ""),
    ],
    "model_accuracy_by_sector": [
        ("m", "Mills", JANUARY, 4, 0.75, 0.5, True),
        ("m", "Unknown", JANUARY, 1, 1, 1, False),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    closes = {
        "A": [10] * 19 + [30, 31, 15.5],
        "B": [None] * 63 + [2, 0.25] + [None] * 197 + [4],
    }
    forecasts = [(1, 1, 1), (1, 1, 0), (2, 0, 0), (2, 0, 0), (2, None, 1), (404, 1, 1)]
    tables = {
        **make_star_rows(closes | {"C": []}, volumes=[7] * 263),
        "price_updates": [
            update(1, 1, 0, 10.0, volume=7),
            update(2, 1, 1, 10.0, hour=1, volume=9),
            update(3, 1, 1, 50.0),
            update(4, 1, 99, 50.0),
        ],
        "raw_files": [
            ("a_raw.csv", f"\n{HEADER.upper()}, Note\n"),
            ("b_raw.csv", 'ticker,"Adj Close",date'),
            ("c.csv", ""),
        ],
        "forecast_log": [
            (n, "m", s, day(n), *forecast, None)
            for n, (s, *forecast) in enumerate(forecasts)
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", HAND_COMPUTED_RESULTS)
def test_query_matches_hand_computed_results(spark, worked_dir, name):
    expected = [pytest.approx(row, abs=1e-4) for row in HAND_COMPUTED_RESULTS[name]]
    assert collect_sorted_rows(QUERIES[name](spark, worked_dir)) == expected
