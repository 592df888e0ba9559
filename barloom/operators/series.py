"""Per-stock time series: previous bars, returns, growth and smoothing.

`bars` is the fact table joined to its dimension, and `returns` is the output of `adjusted_returns`.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.numeric import relative_change
from barloom.functions.windows import ordered_ticker_window, previous, trailing_window
from barloom.schemas import STOCK_COLUMNS


def previous_bar(bars: DataFrame) -> DataFrame:
    """Pair each bar with the stock's previous bar, dropping each stock's first bar."""
    lagged = bars.select(
        "ticker",
        "trade_date",
        "close_price",
        previous("trade_date").alias("prev_date"),
        previous("close_price").alias("prev_close"),
    )
    gap_days = F.datediff("trade_date", "prev_date")
    return lagged.filter(F.isnotnull("prev_date")).withColumn("gap_days", gap_days)


def indexed_growth(bars: DataFrame) -> DataFrame:
    """Rebase the adjusted close to 100 at each stock's first bar."""
    growth = (
        F.col("adjusted_close")
        / F.first("adjusted_close").over(ordered_ticker_window())
        * 100
    )
    return bars.select("ticker", "trade_date", growth.alias("indexed_growth"))


def rolling_volume(bars: DataFrame, window_size: int = 30) -> DataFrame:
    """Compute the trailing mean volume, using partial windows at the start of a series."""
    mean = (
        F.avg("volume")
        .over(trailing_window(window_size))
        .alias(f"rolling_{window_size}d_volume")
    )
    return bars.select("ticker", "trade_date", "volume", mean)


def adjusted_return() -> Column:
    """Return the percent change in the adjusted close since the previous bar."""
    return relative_change("adjusted_close", previous("adjusted_close")) * 100


def adjusted_returns(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute `adjusted_return` as `daily_return`, dropping each stock's first bar."""
    returns = bars.select(
        *STOCK_COLUMNS, *keep, "trade_date", adjusted_return().alias("daily_return")
    )
    return returns.filter(F.isnotnull("daily_return"))


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Sum each stock's percent returns per calendar month, without compounding."""
    return returns.groupBy(
        *STOCK_COLUMNS, F.trunc("trade_date", "month").alias("month")
    ).agg(
        F.count("*").alias("return_days"), F.sum("daily_return").alias("monthly_return")
    )


def apply_per_stock(
    bars: DataFrame,
    func: Callable[[Mapping[str, np.ndarray]], Sequence[np.ndarray]],
    reads: Sequence[str],
    adds: Sequence[str],
    keep: Sequence[str] = ("ticker", "trade_date"),
) -> DataFrame:
    """Apply `func` to each stock's bars in date order, for recurrences a window cannot express.

    `func` receives the `reads` columns by name and returns one array per column in `adds`. Arrays
    shorter than the series are aligned to its end, and the earlier bars are dropped.
    """

    def process_stock(series: pa.Table) -> pa.Table:
        series = series.sort_by("trade_date")
        outputs = func({name: series[name].to_numpy() for name in reads})
        passthrough = series.select(keep).slice(len(series) - len(outputs[0]))
        return pa.table([*passthrough.columns, *outputs], names=[*keep, *adds])

    inputs = bars.select(*dict.fromkeys(["stock_id", "trade_date", *keep, *reads]))
    fields = [
        *inputs.select(*keep).schema,
        *[StructField(name, DoubleType()) for name in adds],
    ]
    return inputs.groupBy("stock_id").applyInArrow(process_stock, StructType(fields))
