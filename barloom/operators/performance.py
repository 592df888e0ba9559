"""Per-stock drawdowns and backtests, based on the adjusted close and excluding trading costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.windows import ordered_ticker_window, ticker_window
from barloom.schemas import STOCK_COLUMNS


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Return each stock's maximum drawdown in percent, taking the earliest in a tie.

    A drawdown starts on the last day at the peak and recovers on the first later day at or above
    that peak, if any. A stock that never declines has a drawdown of 0 and null dates.
    """
    price = F.col("adjusted_close")
    peak = F.max("adjusted_close").over(ordered_ticker_window())
    peak_ratios = bars.select(
        *STOCK_COLUMNS,
        "trade_date",
        (price / peak).alias("ratio"),
        F.when(price == peak, F.col("trade_date")).alias("high_date"),
    )
    descending_window = ticker_window().orderBy(F.desc("trade_date"))
    drawdown = F.struct(
        "ratio",
        F.max("high_date").over(ordered_ticker_window()).alias("peak_date"),
        F.col("trade_date").alias("trough_date"),
        F.min("high_date").over(descending_window).alias("recovery_date"),
    )
    drawdowns = peak_ratios.withColumn("fall", F.when(F.isnull("high_date"), drawdown))
    max_drawdowns = drawdowns.groupBy(*STOCK_COLUMNS).agg(F.min("fall").alias("fall"))
    return max_drawdowns.select(
        "ticker",
        (100 * (1 - F.coalesce("fall.ratio", F.lit(1.0)))).alias("max_drawdown_pct"),
        "fall.peak_date",
        "fall.trough_date",
        "fall.recovery_date",
    )


def backtest_signals(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute base-100 growth per stock for buy-and-hold and for holding if `score` > `threshold`.

    `next_return` is the fractional return from the current row to the next bar.
    """
    # Input already partitioned by either `stock_id` or `ticker` needs no shuffle for this window.
    cumulative_window = Window.partitionBy(*STOCK_COLUMNS).orderBy("trade_date")

    def compound_returns(period_return: Column) -> Column:
        return 100 * F.product(1 + period_return).over(cumulative_window)

    position = (F.col("score") > threshold).cast("int")
    return scored.select(
        "ticker",
        "trade_date",
        "score",
        position.alias("position"),
        "next_return",
        compound_returns(F.col("next_return")).alias("hold_growth"),
        compound_returns(position * F.col("next_return")).alias("strategy_growth"),
    )
