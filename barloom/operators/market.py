"""Cross-stock analytics: market calendar, aligned returns, sector indices, beta and top movers.

Every DataFrame broadcast here has one row per date, so its size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import percent_change
from barloom.functions.statistics import pearson, has_multiple_values
from barloom.functions.windows import next_value, previous
from barloom.operators.ordering import with_row_number
from barloom.operators.star import Star
from barloom.schemas import STOCK_COLUMNS
from barloom.session import create_small_dataframe


def build_market_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct `trade_date` values, numbered by `day_no` from 1 to `last_day_no`."""
    days = sorted(
        row.trade_date for row in df.select("trade_date").distinct().collect()
    )
    rows = ((day, day_no, len(days)) for day_no, day in enumerate(days, start=1))
    schema = "trade_date date, day_no int, last_day_no int"
    return F.broadcast(create_small_dataframe(df.sparkSession, rows, schema))


def missing_trading_days(star: Star) -> DataFrame:
    """Return the ranges of trading days missing between consecutive bars of each stock."""
    calendar = build_market_calendar(star.daily_prices)
    gaps = (
        star.bars()
        .join(calendar, "trade_date")
        .select(
            "ticker",
            (previous("day_no") + 1).alias("first_no"),
            (F.col("day_no") - 1).alias("last_no"),
        )
        .filter(F.col("first_no") <= F.col("last_no"))
    )
    days = calendar.select("day_no", "trade_date")
    gap_length = (F.col("last_no") - F.col("first_no") + 1).cast("long")
    return (
        gaps.join(days.toDF("first_no", "gap_start"), "first_no")
        .join(days.toDF("last_no", "gap_end"), "last_no")
        .select("ticker", "gap_start", "gap_end", gap_length.alias("missing_days"))
    )


def returns_grid(returns: DataFrame) -> DataFrame:
    """Build the dense date-by-ticker return matrix in long format, with null for missing returns.

    To avoid a cross join of dates and stocks, each row is exploded to cover the missing dates
    before it, and a stock's last row also covers those after it. Reads `returns` repeatedly.
    """
    calendar = build_market_calendar(returns)
    stocks = with_row_number(
        returns.select(*STOCK_COLUMNS).distinct(), ["ticker"], "column_no"
    )
    span_start = F.coalesce(previous("day_no"), F.lit(0)) + 1
    is_last = F.isnull(next_value("day_no"))
    span_end = F.when(is_last, F.col("last_day_no")).otherwise(F.col("day_no"))
    spans = (
        returns.join(calendar, "trade_date")
        .join(stocks.drop("ticker"), "stock_id")
        .select(
            "ticker",
            "column_no",
            "daily_return",
            F.col("day_no").alias("filled_no"),
            F.sequence(span_start, span_end).alias("cells"),
        )
    )
    cells = spans.withColumn("day_no", F.explode("cells")).join(calendar, "day_no")
    return cells.select(
        "trade_date",
        "ticker",
        F.col("column_no").cast("int"),
        F.when(F.col("day_no") == F.col("filled_no"), F.col("daily_return")).alias(
            "daily_return"
        ),
    )


def pivot_returns(returns: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot to one row per date and one column per ticker. For all stocks, use `returns_grid`."""
    filtered = returns.filter(F.col("ticker").isin(*tickers))
    return (
        filtered.groupBy("trade_date")
        .pivot("ticker", list(tickers))
        .avg("daily_return")
    )


def sector_growth_index(returns: DataFrame) -> DataFrame:
    """Compound each `sector`'s equal-weighted mean daily return into a base-100 index."""
    daily = returns.groupBy("sector", "trade_date").agg(
        F.count("*").alias("stock_count"), F.avg("daily_return").alias("mean_return")
    )
    cumulative_window = Window.partitionBy("sector").orderBy("trade_date")
    growth = F.product(1 + F.col("mean_return") / 100).over(cumulative_window)
    return daily.withColumn("growth_index", 100 * growth)


def market_beta(returns: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each stock's returns on the mean return of all stocks.

    Reads `returns` twice.
    """
    market = returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    return_columns = ("daily_return", "market_return")
    has_market_variance = has_multiple_values("market_return")
    return (
        returns.join(F.broadcast(market), "trade_date")
        .groupBy(*STOCK_COLUMNS)
        .agg(
            F.count("*").alias("return_days"),
            F.when(has_market_variance, F.regr_slope(*return_columns)).alias("beta"),
            F.when(has_market_variance, F.regr_intercept(*return_columns)).alias(
                "alpha"
            ),
            pearson(*return_columns).alias("correlation"),
        )
        .drop("stock_id")
    )


def daily_top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by percent change in close; ticker breaks ties.

    Spark applies the rank limit within each task before it shuffles by date, so no single
    partition has to hold all of a day's stocks.
    """
    return_pct = F.col("daily_return_pct")
    window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(return_pct).desc(), "ticker"
    )
    return (
        bars.withColumn(
            "daily_return_pct",
            percent_change(F.col("close_price"), previous("close_price")),
        )
        .filter(return_pct != 0)
        .withColumn("side", F.when(return_pct > 0, "gain").otherwise("loss"))
        .withColumn("mover_rank", F.row_number().over(window))
        .filter(F.col("mover_rank") <= top_n)
        .select("trade_date", "side", "mover_rank", "ticker", "sector", return_pct)
    )
