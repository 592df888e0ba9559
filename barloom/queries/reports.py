"""Standard reporting queries on the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import reports, series
from barloom.plans import exports
from barloom.queries.common import (
    BARS_SQL,
    control_totals_sql,
    round_half_up_sql,
    resolve_output_layout,
)
from barloom.sources.tables import read_bars, read_star, read_table

_MEAN_CLOSE_SQL = round_half_up_sql("avg(close_price)", 2)
_LOWEST_CLOSE_SQL = round_half_up_sql("min(close_price)", 2)
_HIGHEST_CLOSE_SQL = round_half_up_sql("max(close_price)", 2)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars for each stock."""
    return reports.row_counts(read_star(spark, data_dir))


ROW_COUNTS_SQL = f"""
SELECT ticker, company_name, count(*) AS row_count FROM ({BARS_SQL}) GROUP BY ALL
"""


def latest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's most recent close."""
    return reports.latest_close(read_star(spark, data_dir))


LATEST_CLOSE_SQL = f"""
SELECT ticker, trade_date, {round_half_up_sql("close_price", 2)} AS close_price
FROM ({BARS_SQL}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
"""


def stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's mean, minimum and maximum close and its mean volume."""
    return reports.stock_summary(read_star(spark, data_dir))


STOCK_SUMMARY_SQL = f"""
SELECT ticker, {_MEAN_CLOSE_SQL} AS avg_close_price, {_LOWEST_CLOSE_SQL} AS min_close_price,
       {_HIGHEST_CLOSE_SQL} AS max_close_price, {round_half_up_sql("avg(volume)", 2)} AS avg_volume
FROM ({BARS_SQL}) GROUP BY ALL
"""


def yearly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's mean close per calendar year."""
    return reports.yearly_close(read_star(spark, data_dir))


YEARLY_CLOSE_SQL = f"""
SELECT ticker, strftime(trade_date, '%Y') AS year, {_MEAN_CLOSE_SQL} AS avg_close_price
FROM ({BARS_SQL}) GROUP BY ALL
"""


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range between each stock's minimum and maximum close."""
    return reports.price_range(read_star(spark, data_dir))


PRICE_RANGE_SQL = f"""
SELECT ticker, {_LOWEST_CLOSE_SQL} AS min_close, {_HIGHEST_CLOSE_SQL} AS max_close,
       {round_half_up_sql("max(close_price) - min(close_price)", 2)} AS price_range
FROM ({BARS_SQL}) GROUP BY ALL
"""


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's first and last trade dates and its trading day count."""
    return reports.date_coverage(read_star(spark, data_dir))


DATE_COVERAGE_SQL = f"""
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT trade_date) AS trading_days
FROM ({BARS_SQL}) GROUP BY ALL
"""


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, stock count and date range of the price table."""
    return reports.dataset_totals(read_table(spark, data_dir, "daily_prices"))


DATASET_TOTALS_SQL = f"""
SELECT coalesce(sum(trading_days), 0)::BIGINT AS total_rows, count(*) AS stock_count,
       min(first_date) AS earliest_date, max(last_date) AS latest_date
FROM ({DATE_COVERAGE_SQL})
"""


def previous_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each bar with the previous bar for the same stock."""
    return series.previous_bar(read_bars(spark, data_dir))


PREVIOUS_BAR_SQL = f"""
SELECT ticker, bar.trade_date, bar.close_price, earlier.trade_date AS prev_date,
       earlier.close_price AS prev_close, (bar.trade_date - earlier.trade_date)::INT AS gap_days
FROM ({BARS_SQL}) AS bar ASOF JOIN daily_prices AS earlier
     ON bar.stock_id = earlier.stock_id AND bar.trade_date > earlier.trade_date
"""

_MOVES_SQL = f"""
SELECT ticker, trade_date, {round_half_up_sql("close_price", 2)} AS close_price,
       {round_half_up_sql("prev_close", 2)} AS prev_close,
       {round_half_up_sql("(close_price - prev_close) / prev_close * 100", 2)} AS daily_return_pct
FROM ({PREVIOUS_BAR_SQL})
"""


def top_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest daily close-to-close gains across all stocks."""
    return reports.top_gains(read_star(spark, data_dir))


TOP_GAINS_SQL = (
    f"{_MOVES_SQL} ORDER BY daily_return_pct DESC, ticker, trade_date LIMIT 10"
)


def top_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest daily close-to-close losses across all stocks."""
    return reports.top_losses(read_star(spark, data_dir))


TOP_LOSSES_SQL = f"{_MOVES_SQL} ORDER BY daily_return_pct, ticker, trade_date LIMIT 10"


def quarterly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's trading day count, mean close and mean volume per calendar quarter."""
    return reports.quarterly_close(read_star(spark, data_dir))


QUARTERLY_CLOSE_SQL = f"""
SELECT ticker, strftime(trade_date, '%Y') AS year, 'Q' || quarter(trade_date) AS quarter,
       count(*) AS trading_days, {_MEAN_CLOSE_SQL} AS avg_close_price,
       round(avg(volume)) AS avg_volume
FROM ({BARS_SQL}) GROUP BY ALL
"""


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stock count, bar count, close prices and volume by sector."""
    return reports.sector_summary(read_star(spark, data_dir))


SECTOR_SUMMARY_SQL = f"""
SELECT sector, count(DISTINCT ticker) AS stock_count, count(*) AS total_trading_days,
       {_MEAN_CLOSE_SQL} AS avg_close_price, round(avg(volume)) AS avg_daily_volume,
       {_LOWEST_CLOSE_SQL} AS sector_min_price, {_HIGHEST_CLOSE_SQL} AS sector_max_price
FROM ({BARS_SQL}) GROUP BY ALL
"""


def export_sql_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ten standard reports as CSV, read them back, and return their control totals."""
    layout = resolve_output_layout(spark, out_dir, "reports")
    report_tables = exports.run_reports(read_star(spark, data_dir), layout)
    return exports.compute_control_totals(
        report_tables, exports.REPORT_VALUES, "report"
    )


EXPORT_SQL_REPORTS_SQL = control_totals_sql(
    "report",
    row_counts=(ROW_COUNTS_SQL, "row_count"),
    latest_close=(LATEST_CLOSE_SQL, "close_price"),
    stock_summary=(STOCK_SUMMARY_SQL, "avg_close_price"),
    yearly_close=(YEARLY_CLOSE_SQL, "avg_close_price"),
    price_range=(PRICE_RANGE_SQL, "price_range"),
    date_coverage=(DATE_COVERAGE_SQL, "trading_days"),
    top_gains=(TOP_GAINS_SQL, "daily_return_pct"),
    top_losses=(TOP_LOSSES_SQL, "daily_return_pct"),
    quarterly_close=(QUARTERLY_CLOSE_SQL, "avg_close_price"),
    sector_summary=(SECTOR_SUMMARY_SQL, "avg_close_price"),
)
