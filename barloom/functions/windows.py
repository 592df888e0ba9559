"""Per-stock window helpers. Frames and offsets are measured in bars, not calendar days.

A stock has at most one bar per day, so partition size is bounded by the date range regardless of
table size. All of these windows share one shuffle on `stock_id` and one sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window() -> WindowSpec:
    """Return a window partitioned by stock."""
    return Window.partitionBy("stock_id")


def ordered_ticker_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by trade date."""
    return ticker_window().orderBy("trade_date")


def trailing_window(length: int) -> WindowSpec:
    """Return a window over the current bar and up to `length - 1` preceding bars."""
    return ordered_ticker_window().rowsBetween(1 - length, Window.currentRow)


def bar_number() -> Column:
    """Return the bar's one-based row number within its stock."""
    return F.row_number().over(ordered_ticker_window())


def previous(value: Column | str, offset: int = 1) -> Column:
    """Return the value lagged by `offset` bars, or null if there is no such bar."""
    return F.lag(value, offset).over(ordered_ticker_window())


def next_value(value: Column | str) -> Column:
    """Return the next bar's value, or null on the last bar."""
    return F.lead(value).over(ordered_ticker_window())
