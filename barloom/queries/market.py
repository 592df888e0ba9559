"""Queries for technical indicators and stock performance relative to the sector and market."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import clustering
from barloom.operators import indicators, market, performance
from barloom.queries.common import (
    BARS_SQL,
    RETURNS_SQL,
    SERIES_WINDOW_SQL,
    read_returns,
)
from barloom.session import checkpoint
from barloom.sources.tables import read_bars, read_star

_NUMBERED_SQL = f"""
SELECT ticker, trade_date, close_price, row_number() OVER series AS bar_no,
       close_price - lag(close_price) OVER series AS move
FROM ({BARS_SQL}) {SERIES_WINDOW_SQL}
"""


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) of each stock's close."""
    return indicators.relative_strength_index(read_bars(spark, data_dir))


RELATIVE_STRENGTH_INDEX_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED ({_NUMBERED_SQL}), smoothed AS (
    SELECT ticker, max(trade_date) AS trade_date, max(bar_no) AS bar_no,
           avg(greatest(move, 0)) AS gain, avg(greatest(-move, 0)) AS loss
    FROM numbered WHERE bar_no BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT bar.ticker, bar.trade_date, bar.bar_no,
           (13 * gain + greatest(move, 0)) / 14, (13 * loss + greatest(-move, 0)) / 14
    FROM smoothed JOIN numbered AS bar
         ON bar.ticker = smoothed.ticker AND bar.bar_no = smoothed.bar_no + 1
)
SELECT ticker, trade_date, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi FROM smoothed
"""


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, their difference (MACD) and its 9-bar signal line."""
    return indicators.macd(read_bars(spark, data_dir))


MACD_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED ({_NUMBERED_SQL}), smoothed AS (
    SELECT ticker, trade_date, bar_no, close_price AS ema_12, close_price AS ema_26,
           0::DOUBLE AS macd_signal
    FROM numbered WHERE bar_no = 1
    UNION ALL
    SELECT bar.ticker, bar.trade_date, bar.bar_no,
           ema_12 + (close_price - ema_12) * 2 / 13 AS quick,
           ema_26 + (close_price - ema_26) * 2 / 27 AS steady,
           macd_signal + (quick - steady - macd_signal) * 2 / 10
    FROM smoothed JOIN numbered AS bar
         ON bar.ticker = smoothed.ticker AND bar.bar_no = smoothed.bar_no + 1
)
SELECT ticker, trade_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal,
       macd - macd_signal AS macd_histogram
FROM smoothed
"""


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations and flag closes outside them."""
    return indicators.bollinger_bands(read_bars(spark, data_dir))


BOLLINGER_BANDS_SQL = f"""
WITH windows AS (
    SELECT ticker, trade_date, close_price,
           avg(close_price) OVER (series ROWS 19 PRECEDING) AS middle_band,
           2 * stddev_pop(close_price) OVER (series ROWS 19 PRECEDING) AS reach
    FROM ({BARS_SQL}) {SERIES_WINDOW_SQL} QUALIFY row_number() OVER series >= 20
)
SELECT * EXCLUDE (reach), middle_band + reach AS upper_band, middle_band - reach AS lower_band,
       CASE WHEN reach > 0 AND close_price > upper_band THEN 'above'
            WHEN reach > 0 AND close_price < lower_band THEN 'below'
            ELSE 'inside' END AS band_position
FROM windows
"""


def classify_extreme_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify one-day moves above 50% as stock splits or unexplained, using the adjusted close."""
    return indicators.classify_extreme_moves(read_bars(spark, data_dir))


_LAGGED_BARS_SQL = f"""
SELECT *, lag(close_price) OVER series AS prev_close,
       lag(adjusted_close) OVER series AS prev_adjusted,
       (close_price - prev_close) / prev_close * 100 AS close_move_pct
FROM ({BARS_SQL}) {SERIES_WINDOW_SQL}
"""

CLASSIFY_EXTREME_MOVES_SQL = f"""
SELECT ticker, trade_date, close_move_pct,
       (adjusted_close - prev_adjusted) / prev_adjusted * 100 AS adjusted_move_pct,
       (adjusted_close / prev_adjusted) / (close_price / prev_close) AS split_ratio,
       if(abs(adjusted_move_pct) > 50, 'unexplained', 'split') AS cause
FROM ({_LAGGED_BARS_SQL}) WHERE abs(close_move_pct) > 50
"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return market.daily_top_movers(read_bars(spark, data_dir))


DAILY_TOP_MOVERS_SQL = f"""
SELECT trade_date, if(close_move_pct > 0, 'gain', 'loss') AS side,
       row_number() OVER (PARTITION BY trade_date, side
                          ORDER BY abs(close_move_pct) DESC, ticker)::INT AS mover_rank,
       ticker, sector, close_move_pct AS daily_return_pct
FROM ({_LAGGED_BARS_SQL}) WHERE close_move_pct <> 0 QUALIFY mover_rank <= 10
"""


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days on which a listed stock has no bar, for backfilling."""
    return market.missing_trading_days(read_star(spark, data_dir))


MISSING_TRADING_DAYS_SQL = f"""
WITH steps AS (
    SELECT ticker, trade_date, lag(trade_date) OVER series AS prev_date
    FROM ({BARS_SQL}) {SERIES_WINDOW_SQL}
)
SELECT ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT trade_date AS day FROM daily_prices)
     ON day > prev_date AND day < trade_date
GROUP BY ticker, trade_date
"""


def returns_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense grid with one row per date and stock, using nulls for missing returns."""
    return market.returns_grid(checkpoint(read_returns(spark, data_dir)))


RETURNS_GRID_SQL = f"""
WITH returns AS ({RETURNS_SQL}), cells AS (
    SELECT unnest((SELECT list(DISTINCT trade_date) FROM returns)) AS trade_date, ticker,
           row_number() OVER (ORDER BY ticker)::INT AS column_no
    FROM (SELECT DISTINCT ticker FROM returns)
)
SELECT cells.*, daily_return FROM cells LEFT JOIN returns USING (trade_date, ticker)
"""


def sector_growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each sector's daily returns into an equal-weighted growth index."""
    return market.sector_growth_index(read_returns(spark, data_dir, keep=["sector"]))


SECTOR_GROWTH_INDEX_SQL = f"""
SELECT sector, trade_date, count(*) AS stock_count, avg(daily_return) AS mean_return,
       100 * product(1 + mean_return / 100) OVER (PARTITION BY sector ORDER BY trade_date)
           AS growth_index
FROM ({RETURNS_SQL}) GROUP BY sector, trade_date
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta against the equal-weighted market return."""
    return market.market_beta(checkpoint(read_returns(spark, data_dir)))


MARKET_BETA_SQL = f"""
WITH paired AS (
    SELECT ticker, daily_return AS own, avg(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM ({RETURNS_SQL})
)
SELECT ticker, count(*) AS return_days,
       if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
       avg(own) - beta * avg(market) AS alpha,
       if(beta IS NOT NULL AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM paired GROUP BY ticker
"""


def cluster_return_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into five clusters by mean return and volatility."""
    return clustering.cluster_return_profiles(read_returns(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown, with its peak, trough and recovery dates."""
    return performance.max_drawdown(read_bars(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH bars AS (
    SELECT ticker, trade_date, adjusted_close AS price, max(adjusted_close) OVER series AS high
    FROM ({BARS_SQL}) {SERIES_WINDOW_SQL}
), troughs AS (
    SELECT ticker, high AS peak, price / high AS ratio, if(ratio < 1, trade_date, NULL) AS trough
    FROM bars QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ratio, trade_date) = 1
)
SELECT ticker, 100 * (1 - ratio) AS max_drawdown_pct,
       max(trade_date) FILTER (trade_date < trough AND price = peak) AS peak_date,
       trough AS trough_date,
       min(trade_date) FILTER (trade_date > trough AND price >= peak) AS recovery_date
FROM troughs JOIN bars USING (ticker) GROUP BY ticker, ratio, trough
"""
