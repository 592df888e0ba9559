"""Technical indicators on each stock's closing prices."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import percent_change
from barloom.functions.windows import bar_number, previous, trailing_window
from barloom.operators.quality import flag_extreme_returns
from barloom.operators.series import apply_per_stock


def _exponential_moving_average(
    values: np.ndarray, alpha: float, seed_length: int = 1
) -> np.ndarray:
    """Compute the EMA, seeded with the mean of the first `seed_length` values."""
    if len(values) < seed_length:
        return np.empty(0)
    seeded = np.concatenate([[values[:seed_length].mean()], values[seed_length:]])
    return pd.Series(seeded).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def relative_strength_index(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI: smoothed gains as a percentage of gains plus losses, or 50 if flat."""

    def smooth_gains_losses(series: Mapping[str, np.ndarray]) -> list[np.ndarray]:
        deltas = np.diff(series["close_price"])
        return [
            _exponential_moving_average(np.maximum(x, 0), 1 / period, period)
            for x in (deltas, -deltas)
        ]

    averages = apply_per_stock(
        bars, smooth_gains_losses, reads=["close_price"], adds=["gain", "loss"]
    )
    gain_ratio = F.try_divide("gain", F.col("gain") + F.col("loss"))
    rsi = F.coalesce(100 * gain_ratio, F.lit(50.0))
    return averages.select("ticker", "trade_date", rsi.alias("rsi"))


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs, the MACD line, the signal line and the histogram."""

    def compute_macd(series: Mapping[str, np.ndarray]) -> list[np.ndarray]:
        fast_ema, slow_ema = (
            _exponential_moving_average(series["close_price"], 2 / (span + 1))
            for span in (fast, slow)
        )
        return [
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            _exponential_moving_average(fast_ema - slow_ema, 2 / (signal + 1)),
        ]

    output_cols = [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"]
    averages = apply_per_stock(
        bars, compute_macd, reads=["close_price"], adds=output_cols
    )
    return averages.withColumn("macd_histogram", F.col("macd") - F.col("macd_signal"))


def bollinger_bands(
    bars: DataFrame, period: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands over full windows, and the close's position relative to them."""
    close = F.col("close_price")
    middle = F.col("middle_band")
    half_width = F.col("reach")
    rolling_stats = bars.select(
        "ticker",
        "trade_date",
        close,
        F.avg(close).over(trailing_window(period)).alias("middle_band"),
        (num_std * F.stddev_pop(close).over(trailing_window(period))).alias("reach"),
        bar_number().alias("bar_no"),
    )
    # The mean of identical closes can differ from them by rounding error; that is not a breakout.
    position = (
        F.when(half_width == 0, "inside")
        .when(close > middle + half_width, "above")
        .when(close < middle - half_width, "below")
        .otherwise("inside")
    )
    return rolling_stats.where(F.col("bar_no") >= period).select(
        "ticker",
        "trade_date",
        close,
        middle,
        (middle + half_width).alias("upper_band"),
        (middle - half_width).alias("lower_band"),
        position.alias("band_position"),
    )


def classify_extreme_moves(bars: DataFrame) -> DataFrame:
    """Return close moves above 50%; `cause` is a split unless the adjusted move is also extreme."""
    close = F.col("close_price")
    adjusted = F.col("adjusted_close")
    moves = bars.select(
        "ticker",
        "trade_date",
        percent_change(close, previous(close)).alias("close_move_pct"),
        percent_change(adjusted, previous(adjusted)).alias("adjusted_move_pct"),
        ((adjusted / previous(adjusted)) / (close / previous(close))).alias(
            "split_ratio"
        ),
    )
    is_adjusted_extreme = flag_extreme_returns(F.col("adjusted_move_pct"))
    cause = F.when(is_adjusted_extreme, "unexplained").otherwise("split")
    return moves.where(flag_extreme_returns(F.col("close_move_pct"))).withColumn(
        "cause", cause
    )
