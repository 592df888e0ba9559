"""Exploratory analysis queries on the stored bars: chart tables and per-stock statistics."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import distributions, profiles, series
from barloom.plans import exports
from barloom.queries.common import (
    BARS_SQL,
    RETURNS_SQL,
    SERIES_WINDOW_SQL,
    control_totals_sql,
    round_half_even_sql,
    resolve_output_layout,
    read_returns,
)
from barloom.queries.correlation import RETURN_CORRELATION_SQL
from barloom.sources.tables import read_bars, read_star, read_table

_LABELLED_BARS_SQL = f"""
SELECT bars.*, coalesce(label, ticker) AS label
FROM ({BARS_SQL}) AS bars LEFT JOIN companies USING (ticker)
"""


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close, adjusted close and volume as labelled series in long format."""
    companies = read_table(spark, data_dir, "companies")
    return profiles.price_series(read_star(spark, data_dir), companies)


PRICE_SERIES_SQL = f"""
SELECT ticker, label, trade_date, unnest(['close', 'adj_close', 'volume']) AS measure,
       unnest([close_price, adjusted_close, volume::DOUBLE]) AS value
FROM ({_LABELLED_BARS_SQL})
"""


def bars_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars per stock for the coverage chart."""
    return profiles.bars_per_ticker(read_star(spark, data_dir))


BARS_PER_TICKER_SQL = (
    f"SELECT ticker, count(*) AS bar_count FROM ({BARS_SQL}) GROUP BY ALL"
)


def mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's unrounded mean close for the price level chart."""
    return profiles.mean_close(read_star(spark, data_dir))


MEAN_CLOSE_SQL = (
    f"SELECT ticker, avg(close_price) AS mean_close FROM ({BARS_SQL}) GROUP BY ALL"
)


def indexed_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each stock's adjusted close to 100 at its first bar to make growth comparable."""
    return series.indexed_growth(read_bars(spark, data_dir))


INDEXED_GROWTH_SQL = f"""
SELECT ticker, trade_date,
       adjusted_close / first_value(adjusted_close) OVER series * 100 AS indexed_growth
FROM ({BARS_SQL}) {SERIES_WINDOW_SQL}
"""


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's volume with its trailing 30-bar moving average."""
    return series.rolling_volume(read_bars(spark, data_dir))


ROLLING_VOLUME_SQL = f"""
SELECT ticker, trade_date, volume, avg(volume) OVER (series ROWS 29 PRECEDING) AS rolling_30d_volume
FROM ({BARS_SQL}) {SERIES_WINDOW_SQL}
"""


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily percent return from the adjusted close."""
    return read_returns(spark, data_dir).drop("stock_id")


ADJUSTED_RETURNS_SQL = f"SELECT ticker, trade_date, daily_return FROM ({RETURNS_SQL})"


def complete_year_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's yearly mean close, excluding years the dataset only partly covers."""
    companies = read_table(spark, data_dir, "companies")
    return profiles.complete_year_close(read_star(spark, data_dir), companies)


COMPLETE_YEAR_CLOSE_SQL = f"""
SELECT ticker, label, year(trade_date)::INT AS year, avg(close_price) AS avg_close
FROM ({_LABELLED_BARS_SQL}) GROUP BY 1, 2, 3
QUALIFY max(count(*)) OVER (PARTITION BY year) >= 200
"""


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each stock's daily percent returns by calendar month, without compounding."""
    return series.monthly_returns(read_returns(spark, data_dir)).drop("stock_id")


MONTHLY_RETURNS_SQL = f"""
SELECT ticker, date_trunc('month', trade_date)::DATE AS month, count(*) AS return_days,
       sum(daily_return ORDER BY trade_date) AS monthly_return
FROM ({RETURNS_SQL}) GROUP BY ALL
"""


def monthly_return_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier months for each stock's monthly returns."""
    return distributions.monthly_return_box(
        series.monthly_returns(read_returns(spark, data_dir))
    )


MONTHLY_RETURN_BOX_SQL = f"""
WITH boxed AS (
    SELECT *, quantile_cont(monthly_return, 0.25) OVER stock AS q1,
           quantile_cont(monthly_return, 0.75) OVER stock AS q3,
           monthly_return BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ({MONTHLY_RETURNS_SQL}) WINDOW stock AS (PARTITION BY ticker)
)
SELECT ticker, count(*) AS month_count, q1, median(monthly_return) AS median, q3,
       least(q1, min(monthly_return) FILTER (inside)) AS whisker_low,
       greatest(q3, max(monthly_return) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count,
       coalesce(string_agg(strftime(month, '%Y-%m'), ',' ORDER BY month) FILTER (NOT inside), '')
           AS outlier_months
FROM boxed GROUP BY ticker, q1, q3
"""


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean and sample standard deviation of each stock's daily returns."""
    return distributions.return_moments(read_returns(spark, data_dir))


RETURN_MOMENTS_SQL = f"""
SELECT ticker, count(*) AS return_days, avg(daily_return) AS mean_return,
       stddev_samp(daily_return) AS std_return
FROM ({RETURNS_SQL}) GROUP BY ALL
"""


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an 80-bin density histogram of each stock's daily returns."""
    return distributions.return_histogram(read_returns(spark, data_dir))


RETURN_HISTOGRAM_SQL = f"""
WITH ranges AS (
    SELECT ticker, list(daily_return) AS returns,
           if(min(daily_return) = max(daily_return), 0.5, 0) AS margin,
           min(daily_return) - margin AS low, max(daily_return) + margin - low AS span
    FROM ({RETURNS_SQL}) GROUP BY ticker
), bins AS (
    SELECT ticker, low, span / 80 AS width, unnest(range(1, 81))::INT AS bin_no,
           [if(margin > 0, 41, least(floor((r - low) / span * 80) + 1, 80))
            FOR r IN returns] AS hits
    FROM ranges
)
SELECT ticker, bin_no, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high,
       len([hit FOR hit IN hits IF hit = bin_no]) AS return_count,
       return_count / (len(hits) * width) AS density
FROM bins
"""


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 1,000-point kernel density estimate of each stock's daily returns."""
    return distributions.return_density(read_returns(spark, data_dir))


RETURN_DENSITY_SQL = f"""
WITH returns AS ({RETURNS_SQL}), shapes AS (
    SELECT ticker, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS std_return,
           std_return * pow(count(*), -0.2) AS bandwidth, min(daily_return) AS low,
           max(daily_return) - low AS span, unnest(range(1, 1001))::INT AS point_no
    FROM returns GROUP BY ticker HAVING span > 0
), grid AS (SELECT *, low - span / 2 + (point_no - 1) * (2 * span / 999) AS x FROM shapes)
SELECT ticker, point_no, x,
       avg(exp(-pow((x - daily_return) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())))
           AS density,
       mean_return, std_return
FROM grid JOIN returns USING (ticker) GROUP BY ALL
"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles (1st to 99th) of daily returns by sector and year."""
    return distributions.approx_return_quantiles(
        read_returns(spark, data_dir, keep=["sector"])
    )


def export_chart_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the exploratory chart tables and return a control total for each."""
    layout = resolve_output_layout(spark, out_dir, "charts")
    companies = read_table(spark, data_dir, "companies")
    chart_tables = exports.export_chart_tables(
        read_star(spark, data_dir), companies, layout
    )
    return exports.compute_control_totals(chart_tables, exports.CHART_VALUES, "chart")


EXPORT_CHART_TABLES_SQL = control_totals_sql(
    "chart",
    close=(BARS_SQL, "close_price"),
    adj_close=(BARS_SQL, "adjusted_close"),
    volume=(BARS_SQL, "volume"),
    bars_per_ticker=(BARS_PER_TICKER_SQL, "bar_count"),
    mean_close=(MEAN_CLOSE_SQL, "mean_close"),
    indexed_growth=(INDEXED_GROWTH_SQL, "indexed_growth"),
    rolling_volume=(ROLLING_VOLUME_SQL, "rolling_30d_volume"),
    complete_year_close=(COMPLETE_YEAR_CLOSE_SQL, "avg_close"),
    return_histogram=(RETURN_HISTOGRAM_SQL, "density"),
    return_correlation=(RETURN_CORRELATION_SQL, "correlation"),
    monthly_returns=(MONTHLY_RETURNS_SQL, "monthly_return"),
)


def summary_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise date coverage, close prices and volume in one row per company."""
    return profiles.summary_by_stock(read_star(spark, data_dir))


SUMMARY_BY_STOCK_SQL = f"""
SELECT ticker, company_name, count(*) AS row_count, min(trade_date) AS first_date,
       max(trade_date) AS last_date, {round_half_even_sql("avg(close_price)", 2)} AS avg_close,
       {round_half_even_sql("min(close_price)", 2)} AS min_close,
       {round_half_even_sql("max(close_price)", 2)} AS max_close,
       {round_half_even_sql("avg(volume)", 2)} AS avg_volume
FROM ({BARS_SQL}) GROUP BY ALL
"""


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stock's close, volume and daily returns, with return skewness and kurtosis."""
    return profiles.descriptive_stats(read_bars(spark, data_dir))


DESCRIPTIVE_STATS_SQL = f"""
WITH shapes AS (
    SELECT ticker, count(*) AS n, avg(daily_return) AS mean, stddev_samp(daily_return) AS std,
           if(min(daily_return) = max(daily_return), 0, skewness(daily_return)) AS skew,
           if(min(daily_return) = max(daily_return), 0, kurtosis(daily_return)) AS tails
    FROM ({RETURNS_SQL}) GROUP BY ticker
)
SELECT ticker, {round_half_even_sql("avg(close_price)", 2)} AS mean_close,
       {round_half_even_sql("median(close_price)", 2)} AS median_close,
       {round_half_even_sql("stddev_samp(close_price)", 2)} AS std_close,
       {round_half_even_sql("min(close_price)", 2)} AS min_close,
       {round_half_even_sql("max(close_price)", 2)} AS max_close,
       round_even(avg(volume), 0) AS mean_volume, round_even(median(volume), 0) AS median_volume,
       {round_half_even_sql("mean", 4)} AS mean_daily_return_pct,
       {round_half_even_sql("std", 4)} AS std_daily_return_pct,
       {round_half_even_sql("if(n >= 3, skew, NULL)", 4)} AS skewness_daily_return,
       {round_half_even_sql("if(n >= 4, tails, NULL)", 4)} AS kurtosis_daily_return
FROM ({BARS_SQL}) LEFT JOIN shapes USING (ticker) GROUP BY ticker, n, mean, std, skew, tails
"""


def export_eda_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the per-stock summary and statistics, and return the dataset's key findings."""
    layout = resolve_output_layout(spark, out_dir, "summary")
    return exports.export_summary(read_star(spark, data_dir), layout)["key_findings"]


EXPORT_EDA_SUMMARY_SQL = f"""
SELECT sum(row_count)::BIGINT AS total_rows, min(first_date) AS first_date,
       max(last_date) AS last_date, count(*) AS stock_count,
       string_agg(ticker, ', ' ORDER BY ticker) AS tickers,
       first(ticker ORDER BY avg_close DESC, ticker) AS top_close_ticker,
       max(avg_close) AS top_avg_close,
       first(ticker ORDER BY avg_volume DESC, ticker) AS top_volume_ticker,
       max(avg_volume) AS top_avg_volume
FROM ({SUMMARY_BY_STOCK_SQL})
"""
