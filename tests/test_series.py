"""Test per-stock series, distributions and features against pandas and hand-computed results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.operators import features, market, reports, series
from barloom.schemas import FEATURES, TARGET
from barloom.sources.tables import read_bars, read_star, save_bucketed
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.made_up import compound_log_returns, day, star


def make_random_walk(length, seed=0):
    return compound_log_returns(np.random.default_rng(seed).normal(0, 0.02, length))


def test_features_match_pandas(spark):
    volumes = [0 if n in (25, 26) else 100 + n for n in range(60)]
    close = pd.Series(make_random_walk(60))
    volume = pd.Series(volumes)
    expected = pd.DataFrame(
        {
            "trade_date": map(day, range(60)),
            "daily_return": close / close.shift() - 1,
            **{f"lag_{n}": close.shift(n) for n in range(1, 6)},
            **{f"ma_{n}": close.rolling(n).mean() for n in (5, 10, 20)},
            "volatility_10": (close / close.shift()).rolling(10).std(),
            "volume_change": volume / volume.replace(0, np.nan).shift() - 1,
            TARGET: (close.diff(-1) < 0).astype(int),
        }
    ).dropna()
    features_df = features.build_features(
        star(spark, {"A": list(close)}, volumes).bars()
    )
    assert len(expected) == 60 - 19 - 2
    assert_same_rows(features_df.select(*expected.columns), expected)


def test_features_have_no_lookahead_bias(spark):
    closes = make_random_walk(50)
    tables = star(spark, {"A": closes, "B": closes[:35] + make_random_walk(15, seed=1)})
    prefix_df = features.build_features(tables.bars()).where(
        F.col("trade_date") < day(35)
    )
    assert prefix_df.count() == 2 * prefix_df.select(*FEATURES).distinct().count() == 32


def test_twenty_bars_produce_one_unlabelled_row(spark):
    bars = star(spark, {"A": make_random_walk(19), "B": make_random_walk(20)}).bars()
    assert collect_sorted_rows(features.build_features(bars), "ticker", TARGET) == [
        ("B", 0)
    ]
    assert features.build_features(bars, drop_unlabelled=True).count() == 0


def test_split_sizes_and_order(spark):
    bars = star(
        spark, {f"n{size}": make_random_walk(19 + size) for size in (1, 2, 5, 2071)}
    ).bars()
    split_pdf = features.chronological_split(features.build_features(bars)).toPandas()
    splits_by_ticker = (
        split_pdf.sort_values("trade_date").groupby("ticker").split.agg(list).to_dict()
    )
    sizes = {"n1": (0, 1), "n2": (1, 1), "n5": (4, 1), "n2071": (1656, 415)}
    assert splits_by_ticker == {
        ticker: ["train"] * n_train + ["test"] * n_test
        for ticker, (n_train, n_test) in sizes.items()
    }


@pytest.mark.parametrize("broadcast_limit, shuffles", [("10m", 1), ("-1", 2)])
def test_features_and_split_shuffle_each_table_once(
    spark, awkward_dir, configure, broadcast_limit, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    split_df = features.chronological_split(
        features.build_features(read_bars(spark, awkward_dir))
    )
    assert get_physical_plan(split_df).count("Exchange hashpartitioning") == shuffles


def test_bucketed_star_schema_avoids_shuffle(spark, awkward_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    unbucketed = read_star(spark, awkward_dir)
    features_df = features.build_features(
        save_bucketed(unbucketed, "bucketed", 4).bars()
    )
    assert "Exchange" not in get_physical_plan(features_df)
    assert_same_rows(features_df, features.build_features(unbucketed.bars()))


def test_top_movers_apply_partial_limit_before_shuffle_by_date(spark, awkward_dir):
    plan = get_physical_plan(market.daily_top_movers(read_bars(spark, awkward_dir)))
    assert "row_number(), 10, Partial" in plan


def test_report_prunes_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(reports.price_range(read_star(spark, awkward_dir)))
    assert "struct<stock_id:bigint,close_price:double>" in plan


def test_top_gains_rank_by_rounded_return_then_ticker(spark):
    tables = star(
        spark, {"B": [100, 110.004], "A": [100, None, 110.001], "C": [100, 90]}
    )
    assert [row.ticker for row in reports.top_gains(tables).collect()] == [
        "A",
        "B",
        "C",
    ]


def test_monthly_returns_are_not_compounded(spark):
    returns = series.adjusted_returns(star(spark, {"A": [100, 110, 99]}).bars())
    assert series.monthly_returns(returns).first().monthly_return == pytest.approx(0)


def test_pivot_returns_has_one_column_per_requested_ticker(spark):
    bars = star(spark, {"A.B": [1, 2, 4], "C": [2, None, 3], "D": [1, 1]}).bars()
    wide_df = market.pivot_returns(series.adjusted_returns(bars), ["A.B", "C"])
    assert wide_df.columns == ["trade_date", "A.B", "C"]
    assert sorted(wide_df.collect()) == [(day(1), 100.0, None), (day(2), 100.0, 50.0)]
