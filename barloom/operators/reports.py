"""Standard reports on the star schema. Values are rounded half away from zero, as in SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import percent_change
from barloom.operators.series import previous_bar
from barloom.operators.star import Star


def _round_price(price: Column | str) -> Column:
    return F.round(price, 2)


def _format_year(report: DataFrame) -> DataFrame:
    return report.withColumn("year", F.format_string("%04d", "year"))


def row_counts(star: Star) -> DataFrame:
    """Count the bars per stock, omitting stocks with no bars."""
    return star.per_stock(
        F.count("*").alias("row_count"), names=["ticker", "company_name"]
    )


def latest_close(star: Star) -> DataFrame:
    """Return each stock's close on its latest trade date."""
    return star.per_stock(
        F.max("trade_date").alias("trade_date"),
        _round_price(F.max_by("close_price", "trade_date")).alias("close_price"),
    )


def stock_summary(star: Star) -> DataFrame:
    """Return each stock's mean, minimum and maximum close and its mean volume."""
    return star.per_stock(
        _round_price(F.avg("close_price")).alias("avg_close_price"),
        _round_price(F.min("close_price")).alias("min_close_price"),
        _round_price(F.max("close_price")).alias("max_close_price"),
        F.round(F.avg("volume"), 2).alias("avg_volume"),
    )


def yearly_close(star: Star) -> DataFrame:
    """Return each stock's mean close per calendar year, including partial years."""
    mean_close = _round_price(F.avg("close_price")).alias("avg_close_price")
    return _format_year(
        star.per_stock(mean_close, by=[F.year("trade_date").alias("year")])
    )


def price_range(star: Star) -> DataFrame:
    """Return each stock's minimum and maximum close, and the range computed before rounding."""
    min_close = F.min("close_price")
    max_close = F.max("close_price")
    return star.per_stock(
        _round_price(min_close).alias("min_close"),
        _round_price(max_close).alias("max_close"),
        _round_price(max_close - min_close).alias("price_range"),
    )


def date_coverage(star: Star) -> DataFrame:
    """Return each stock's first and last date and its trading day count (one bar per day)."""
    return star.per_stock(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count("*").alias("trading_days"),
    )


def dataset_totals(daily_prices: DataFrame) -> DataFrame:
    """Return one row with the fact table's row count, stock count and date range."""
    return daily_prices.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("stock_id").alias("stock_count"),
        F.min("trade_date").alias("earliest_date"),
        F.max("trade_date").alias("latest_date"),
    )


def _get_top_moves(
    star: Star, sort_order: Callable[[str], Column], count: int
) -> DataFrame:
    return_pct = percent_change(F.col("close_price"), F.col("prev_close"))
    returns = previous_bar(star.bars()).withColumn(
        "daily_return_pct", F.round(return_pct, 2)
    )
    return (
        returns.orderBy(sort_order("daily_return_pct"), "ticker", "trade_date")
        .limit(count)
        .select(
            "ticker",
            "trade_date",
            _round_price("close_price").alias("close_price"),
            _round_price("prev_close").alias("prev_close"),
            "daily_return_pct",
        )
    )


def top_gains(star: Star, count: int = 10) -> DataFrame:
    """Return the highest close-to-close returns across all stocks, in descending order."""
    return _get_top_moves(star, F.desc, count)


def top_losses(star: Star, count: int = 10) -> DataFrame:
    """Return the lowest close-to-close returns across all stocks, in ascending order."""
    return _get_top_moves(star, F.asc, count)


def quarterly_close(star: Star) -> DataFrame:
    """Return each stock's trading day count, mean close and mean volume per calendar quarter."""
    quarters = star.per_stock(
        F.count("*").alias("trading_days"),
        _round_price(F.avg("close_price")).alias("avg_close_price"),
        F.round(F.avg("volume")).alias("avg_volume"),
        by=(
            F.year("trade_date").alias("year"),
            F.quarter("trade_date").alias("quarter"),
        ),
    )
    return _format_year(quarters).withColumn(
        "quarter", F.format_string("Q%d", "quarter")
    )


def sector_summary(star: Star) -> DataFrame:
    """Summarize stock and bar counts, prices and volume by sector. Means weight bars equally."""
    per_stock = star.per_stock(
        F.count("*").alias("bars"),
        F.sum("close_price").alias("close_sum"),
        F.sum(F.col("volume").cast("double")).alias("volume_sum"),
        F.min("close_price").alias("lowest"),
        F.max("close_price").alias("highest"),
        names=["sector"],
    )
    bar_count = F.sum("bars")
    return per_stock.groupBy("sector").agg(
        F.count("*").alias("stock_count"),
        bar_count.alias("total_trading_days"),
        _round_price(F.sum("close_sum") / bar_count).alias("avg_close_price"),
        F.round(F.sum("volume_sum") / bar_count).alias("avg_daily_volume"),
        _round_price(F.min("lowest")).alias("sector_min_price"),
        _round_price(F.max("highest")).alias("sector_max_price"),
    )


def run_sql(star: Star, query: str) -> DataFrame:
    """Register `stocks` and `daily_prices` as temporary views and run a Spark SQL query."""
    for name, table in star._asdict().items():
        table.createOrReplaceTempView(name)
    return star.stocks.sparkSession.sql(query)
