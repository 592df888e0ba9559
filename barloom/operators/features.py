"""The eleven model features, the next-day label and the train/test split.

No feature depends on a later bar or another stock, and all of them share a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import relative_change, round_half_even
from barloom.functions.windows import (
    bar_number,
    next_value,
    ordered_ticker_window,
    previous,
    trailing_window,
    ticker_window,
)
from barloom.operators.cleaning import is_incomplete
from barloom.schemas import FEATURED_BARS, FEATURES, STOCK_COLUMNS, TARGET

# The number of preceding bars required by the feature with the longest window, `ma_20`.
LOOKBACK = 19

TRAIN, TEST = "train", "test"


def close_return() -> Column:
    """Return the fractional change in the close since the previous bar."""
    return relative_change("close_price", previous("close_price"))


def volume_change() -> Column:
    """Return the fractional change in volume since the previous bar; null after zero volume."""
    return relative_change("volume", previous("volume"))


def close_lags(num_lags: int = 5) -> dict[str, Column]:
    """Return the close lagged by 1 to `num_lags` bars, keyed by feature name."""
    return {
        f"lag_{lag}": previous("close_price", lag) for lag in range(1, num_lags + 1)
    }


def moving_averages(periods: Sequence[int] = (5, 10, 20)) -> dict[str, Column]:
    """Return trailing averages of the close by feature name; null until the window is full."""
    bar_no, mean = bar_number(), F.avg("close_price")
    return {
        f"ma_{n}": F.when(bar_no >= n, mean.over(trailing_window(n))) for n in periods
    }


def volatility(period: int = 10) -> Column:
    """Return the sample standard deviation of the last `period` values of `daily_return`."""
    return F.when(
        bar_number() > period,
        F.stddev_samp("daily_return").over(trailing_window(period)),
    )


def next_day_label() -> Column:
    """Return 1 if the next close is strictly higher, else 0 (including on a stock's last bar)."""
    return F.when(next_value("close_price") > F.col("close_price"), 1).otherwise(0)


def with_features(bars: DataFrame) -> DataFrame:
    """Add the features (null where history is insufficient), the label and `next_return`."""
    derived_cols = {
        "daily_return": close_return(),
        "volume_change": volume_change(),
        **close_lags(),
        **moving_averages(),
        TARGET: next_day_label(),
        "next_return": relative_change(next_value("close_price"), "close_price"),
    }
    return bars.withColumns(derived_cols).withColumn("volatility_10", volatility())


def has_missing_features() -> Column:
    """Return whether any feature is null in a row of `with_features`."""
    return is_incomplete(FEATURES)


def build_features(bars: DataFrame, drop_unlabelled: bool = False) -> DataFrame:
    """Compute the features and keep the bars that have all of them.

    A stock's last bar has no known outcome. It gets label 0 and a null `next_return`, or is
    dropped if `drop_unlabelled` is set.
    """
    features = (
        with_features(bars).filter(~has_missing_features()).select(*FEATURED_BARS.names)
    )
    return features.filter(F.isnotnull("next_return")) if drop_unlabelled else features


def label_summary(features: DataFrame) -> DataFrame:
    """Summarise each stock's feature rows: row count, date range, and up-day count and rate."""
    summary = features.groupBy(*STOCK_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.sum(TARGET).alias("up_days"),
        round_half_even(F.avg(TARGET), 3).alias("up_day_rate"),
    )
    return summary.drop("stock_id")


def chronological_split(
    df: DataFrame, train_fraction: float = 0.8, counted: Column | None = None
) -> DataFrame:
    """Add `row_no` and `split`, assigning each stock's earliest `train_fraction` of rows to train.

    Each split gets at least one row, except that a stock's only row goes to test. If `counted` is
    given, the rows matching that condition are split as if there were no others.
    """
    num_rows = (F.count("*") if counted is None else F.count_if(counted)).over(
        ticker_window()
    )
    running_window = ordered_ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_no = (
        bar_number()
        if counted is None
        else F.count_if(counted).over(running_window).cast("int")
    )
    train_size = F.least(
        F.greatest(F.floor(num_rows * train_fraction), F.lit(1)), num_rows - 1
    )
    split = F.when(F.col("row_no") <= train_size, TRAIN).otherwise(TEST)
    return df.withColumn("row_no", row_no).withColumn("split", split)


def is_train() -> Column:
    """Return whether a row of `chronological_split` is a training row."""
    return F.col("split") == TRAIN
