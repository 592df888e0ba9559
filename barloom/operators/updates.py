"""Reconcile the feed of new and corrected bars with the stored price table.

For each stock and day, the *latest update* is the valid version that was published last; the higher
`update_id` breaks a tie. Results are therefore independent of arrival order and duplicate messages.
Functions that take `latest_updates` read it more than once, so it should be checkpointed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import is_finite, percent_change
from barloom.functions.reshape import as_rows
from barloom.functions.windows import ordered_ticker_window, previous, ticker_window
from barloom.operators import cleaning, quality
from barloom.operators.joins import broadcast_if_small, with_bloom_filter_match
from barloom.schemas import FACT_KEY, FACT_PRICES, FACT_VALUES, PRICE_UPDATES

NOT_FINITE = "non_finite_prices"
UNKNOWN_STOCK = "unknown_stock"

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# The origin of a bar in a merged series, oldest first: stored table, prior update, latest update.
STORED, EARLIER_WINNER, WINNER = range(3)


def _value_reject_reason() -> Column:
    all_finite = is_finite(F.greatest(*map(F.abs, FACT_PRICES)))
    return (
        F.when(cleaning.is_incomplete(PRICE_UPDATES.names), cleaning.INCOMPLETE)
        .when(~all_finite, NOT_FINITE)
        .when(cleaning.has_nonpositive_price(FACT_PRICES), cleaning.NONPOSITIVE)
        .when(cleaning.has_bad_range(FACT_PRICES), cleaning.BAD_RANGE)
    )


def _filter_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(F.isnull(_value_reject_reason()))


def rejected_updates(updates: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the invalid updates, each with the first `reject_reason` that applies."""
    reason = F.coalesce(
        _value_reject_reason(), F.when(F.isnull("ticker"), UNKNOWN_STOCK)
    )
    return (
        updates.join(stocks.select("stock_id", "ticker"), "stock_id", "left")
        .select(*updates.columns, reason.alias("reject_reason"))
        .filter(F.isnotnull("reject_reason"))
    )


def get_latest_versions(updates: DataFrame, key: Sequence[str] = FACT_KEY) -> DataFrame:
    """Return the latest update with valid values per key, by trade date and then publication time.

    Using an aggregation removes duplicates before the shuffle and also supports streaming.
    """
    order_by = [
        name for name in ("trade_date", "published_at", "update_id") if name not in key
    ]
    latest = F.max(F.struct(*order_by, *FACT_VALUES)).alias("latest")
    return (
        _filter_valid_updates(updates)
        .groupBy(*key)
        .agg(latest)
        .select(*key, "latest.*")
    )


def filter_newer_versions(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Filter `get_latest_versions` output to rows that are new or newer than those in `current`."""
    version = F.struct("published_at", "update_id")
    joined = incoming.join(
        current.select(*FACT_KEY, version.alias("to_beat")), list(FACT_KEY), "left"
    )
    return joined.filter(F.isnull("to_beat") | (version > F.col("to_beat"))).drop(
        "to_beat"
    )


def get_latest_updates(updates: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the latest valid update for each known stock and day."""
    return get_latest_versions(updates).join(stocks.select("stock_id"), "stock_id")


def _join_existing_bars(
    latest_updates: DataFrame, stored: DataFrame, how: str
) -> DataFrame:
    existing = stored.select(*FACT_KEY, "price_id", F.struct(*FACT_VALUES).alias("old"))
    return latest_updates.join(existing, list(FACT_KEY), how)


def classify_changes(latest_updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return updates that modify the table, with their `change` type and any stored `price_id`."""
    # The outer join cannot broadcast the updates, so a Bloom filter avoids shuffling most bars.
    keys = latest_updates.select(
        *[F.col(name).cast(stored.schema[name].dataType) for name in FACT_KEY]
    )
    candidates = with_bloom_filter_match(stored, keys).filter("_may_match")
    is_new = F.isnull("price_id")
    return (
        _join_existing_bars(latest_updates, candidates, "left")
        .filter(is_new | (F.col("old") != F.struct(*FACT_VALUES)))
        .withColumn("change", F.when(is_new, INSERTED).otherwise(UPDATED))
        .select("price_id", *FACT_KEY, *FACT_VALUES, "change")
    )


def restated_bars(
    updates: DataFrame, stored: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return one row for each stored price or volume that differs from its bar's latest update."""
    values = [(name, F.col("old")[name], F.col(name)) for name in FACT_VALUES]
    comparisons = as_rows(
        ("field", "old_value", "new_value", "differs"),
        [
            (name, old.cast("double"), new.cast("double"), old != new)
            for name, old, new in values
        ],
    )
    return (
        _join_existing_bars(get_latest_versions(updates), stored, "inner")
        .select(*FACT_KEY, "update_id", comparisons)
        .filter("differs")
        .join(stocks, "stock_id")
        .select("ticker", "trade_date", "field", "old_value", "new_value", "update_id")
    )


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return each stock's latest `count` bars. Spark drops the others before the shuffle."""
    recency = F.row_number().over(ticker_window().orderBy(F.desc("trade_date")))
    return (
        bars.withColumn("recency", recency)
        .filter(F.col("recency") <= count)
        .drop("recency")
    )


def build_merged_series(
    stored: DataFrame,
    latest_updates: DataFrame,
    lead_in: int,
    prior_updates: DataFrame | None = None,
) -> DataFrame:
    """Merge stored bars and updates for each updated stock, keeping the newest `origin` per date.

    A series begins `lead_in` bars before the stock's first date in `latest_updates`. Older bars
    cannot be affected, and Spark drops them before the shuffle.
    """
    sources = {STORED: stored, EARLIER_WINNER: prior_updates, WINNER: latest_updates}
    tagged_sources = (
        bars.select(*FACT_KEY, *FACT_VALUES, F.lit(origin).alias("origin"))
        for origin, bars in sources.items()
        if bars is not None
    )
    start_dates = latest_updates.groupBy("stock_id").agg(
        F.min("trade_date").alias("first_update")
    )
    # All dates on or after the first update share rank 1.
    lookback_window = ticker_window().orderBy(
        F.least("trade_date", "first_update").desc()
    )
    next_date = F.lead("trade_date").over(
        ticker_window().orderBy("trade_date", "origin")
    )
    return (
        reduce(DataFrame.unionByName, tagged_sources)
        .join(broadcast_if_small(start_dates), "stock_id")
        .withColumn("rank", F.dense_rank().over(lookback_window))
        .filter(F.col("rank") <= lead_in + 1)
        .withColumn("is_replaced", next_date.eqNullSafe(F.col("trade_date")))
        .filter(~F.col("is_replaced"))
        .drop("first_update", "rank", "is_replaced")
    )


def is_near_update(before: int, after: int = 0) -> Column:
    """Return whether any bar from `before` rows back to `after` rows ahead is a latest update.

    Applies to the output of `build_merged_series`.
    """
    return (
        F.max("origin").over(ordered_ticker_window().rowsBetween(-before, after))
        == WINNER
    )


def with_failed_checks(series: DataFrame) -> DataFrame:
    """Add `prev_date` and `failed_checks`, the names of the advisory rules that the bar fails."""
    return_pct = percent_change(F.col("close_price"), previous("close_price"))
    flags = {
        quality.ZERO_VOLUME: quality.flag_zero_volume(F.col("volume")),
        quality.EXTREME_RETURN: quality.flag_extreme_returns(return_pct),
        quality.DATE_GAP: quality.flag_date_gaps(
            F.datediff("trade_date", previous("trade_date"))
        ),
    }
    failed = F.array_compact(
        F.array(*[F.when(flag, rule) for rule, flag in flags.items()])
    )
    return series.withColumns(
        {"prev_date": previous("trade_date"), "failed_checks": failed}
    )


def monthly_summary(updates: DataFrame) -> DataFrame:
    """Summarize the count, closes and volume of the latest updates per stock and calendar month.

    Each day of the month has its own aggregate expression for that day's latest update. This needs
    only one aggregation with bounded state, so it also supports streaming.
    """
    version = "struct(published_at, update_id, close_price, volume)"
    latest_by_day = [
        F.expr(f"max({version}) FILTER (WHERE day_of_month = {day})")
        for day in range(1, 32)
    ]
    monthly_updates = (
        _filter_valid_updates(updates)
        .withColumn("day_of_month", F.dayofmonth("trade_date"))
        .groupBy("stock_id", F.trunc("trade_date", "month").alias("month"))
        .agg(F.array_compact(F.array(*latest_by_day)).alias("winners"))
    )
    closes = F.col("winners.close_price")
    day_count = F.size("winners").cast("long")
    return monthly_updates.select(
        "stock_id",
        "month",
        day_count.alias("trading_days"),
        (F.aggregate(closes, F.lit(0.0), add) / day_count).alias("avg_close_price"),
        F.array_min(closes).alias("min_close_price"),
        F.array_max(closes).alias("max_close_price"),
        F.aggregate("winners.volume", F.lit(0).cast("long"), add).alias("total_volume"),
    )
