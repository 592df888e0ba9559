"""Tests for incremental upserts into the stored price and feature tables."""

import pytest
from barloom.operators import features, updates
from barloom.operators.star import Star
from barloom.plans import incremental
from barloom.sources.tables import read_star, read_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.made_up import day, star, table, update


@pytest.fixture
def prices(spark, out):
    return incremental.price_table(spark, out.keyed_table("prices"))


def test_incremental_feature_refresh_matches_full_rebuild(
    spark, awkward_dir, prices, out
):
    initial_star = read_star(spark, awkward_dir)
    updates_df = read_table(spark, awkward_dir, "price_updates")
    first_batch_df = updates_df.filter("update_id < 450")
    second_batch_df = updates_df.filter("update_id >= 450")
    feature_table = incremental.feature_table(spark, out.keyed_table("features"))
    feature_table.initialize(features.build_features(initial_star.bars()))
    prices.initialize(initial_star.daily_prices)

    incremental.refresh_features(feature_table, initial_star, first_batch_df)
    for batch_df in (first_batch_df, second_batch_df):
        incremental.upsert_daily_prices(prices, batch_df, initial_star.stocks, out)
    merged_star = Star(initial_star.stocks, prices.read())
    incremental.refresh_features(feature_table, merged_star, second_batch_df)
    assert_same_rows(feature_table.read(), features.build_features(merged_star.bars()))


def test_refresh_deletes_row_when_feature_becomes_undefined(spark, out):
    initial_star = star(spark, {"A": list(range(10, 33))})
    feature_table = incremental.feature_table(spark, out.keyed_table("features"))
    feature_table.initialize(features.build_features(initial_star.bars()))
    zero_volume_df = table(spark, "price_updates", [update(1, 1, 20, 30.0, volume=0)])
    incremental.refresh_features(feature_table, initial_star, zero_volume_df)
    assert collect_sorted_rows(feature_table.read(), "trade_date") == [
        (day(19),),
        (day(20),),
        (day(22),),
    ]


def test_history_outside_lookback_is_pruned_before_shuffle(spark):
    prices_df = star(spark, {"A": [10] * 50, "UNTOUCHED": [10] * 50}).daily_prices
    latest_updates_df = table(spark, "price_updates", [update(1, 1, 48, 11.0)])
    merged_df = updates.build_merged_series(prices_df, latest_updates_df, lead_in=2)
    assert "3, Partial" in get_physical_plan(merged_df)
    expected = [(day(46), 10), (day(47), 10), (day(48), 11), (day(49), 10)]
    assert collect_sorted_rows(merged_df, "trade_date", "close_price") == expected
