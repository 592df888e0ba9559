"""Export stages that write chart tables, reports and summaries from the stored bars."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.errors import EmptyInputError, OversizedOutputError
from barloom.functions.statistics import total
from barloom.operators import distributions, profiles, reports, series
from barloom.operators.correlation import return_correlation
from barloom.operators.flat import Prices
from barloom.operators.star import Star
from barloom.plans.layout import Layout
from barloom.session import checkpoint, run_concurrently
from barloom.sources.outputs import write_result, write_stage

# Maximum size of a single string value in Spark.
_MAX_VALUE_BYTES = 2**31 - 16

# Each Parquet page of the correlation matrix spans most tickers and values, so statistics would
# not enable page skipping. Dictionary-encoding the correlations would overflow the dictionary.
_CHART_OPTIONS = {
    "return_correlation": {
        "parquet.column.statistics.enabled": False,
        "parquet.size.statistics.enabled": False,
        "parquet.enable.dictionary#correlation": False,
        "parquet.compression.codec.zstd.level": 1,
    }
}


class Report(NamedTuple):
    """A report's query and sort columns. If `order` is empty, the query's ordering is preserved."""

    query: str | Callable[[Star], DataFrame]
    order: Sequence[str] = ()


STANDARD_REPORTS = {
    "row_counts": Report(reports.row_counts, ["ticker"]),
    "latest_close": Report(reports.latest_close, ["ticker"]),
    "stock_summary": Report(reports.stock_summary, ["ticker"]),
    "yearly_close": Report(reports.yearly_close, ["ticker", "year"]),
    "price_range": Report(reports.price_range, ["ticker"]),
    "date_coverage": Report(reports.date_coverage, ["ticker"]),
    "top_gains": Report(reports.top_gains),
    "top_losses": Report(reports.top_losses),
    "quarterly_close": Report(reports.quarterly_close, ["ticker", "year", "quarter"]),
    "sector_summary": Report(reports.sector_summary, ["sector"]),
}

# The primary metric column of each standard report.
REPORT_VALUES = {
    "row_counts": "row_count",
    "latest_close": "close_price",
    "stock_summary": "avg_close_price",
    "yearly_close": "avg_close_price",
    "price_range": "price_range",
    "date_coverage": "trading_days",
    "top_gains": "daily_return_pct",
    "top_losses": "daily_return_pct",
    "quarterly_close": "avg_close_price",
    "sector_summary": "avg_close_price",
}

# The column plotted by each of the eleven exploratory charts.
CHART_VALUES = {
    "close": "value",
    "adj_close": "value",
    "volume": "value",
    "bars_per_ticker": "bar_count",
    "mean_close": "mean_close",
    "indexed_growth": "indexed_growth",
    "rolling_volume": "rolling_30d_volume",
    "complete_year_close": "avg_close",
    "return_histogram": "density",
    "return_correlation": "correlation",
    "monthly_returns": "monthly_return",
}


def compute_control_totals(
    tables: Mapping[str, DataFrame], value_columns: Mapping[str, str], name_column: str
) -> DataFrame:
    """Return `row_count` and `value_sum` (the sum of absolute values) for each exported table."""
    totals = (
        tables[name].agg(
            F.lit(name).alias(name_column),
            F.count("*").alias("row_count"),
            total(F.abs(F.col(column).cast("double"))).alias("value_sum"),
        )
        for name, column in value_columns.items()
    )
    return reduce(DataFrame.unionByName, totals)


def export_chart_tables(
    prices: Prices, companies: DataFrame, out: Layout, skip: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Write and return the eleven chart tables; also write density, moment and box plot tables.

    `return_correlation` has one row per pair of stocks. Add it to `skip` for large stock universes.
    """
    bars = prices.bars()
    returns = checkpoint(series.adjusted_returns(bars))
    monthly_returns = series.monthly_returns(returns)

    def build_measure_series(measure: str) -> DataFrame:
        return profiles.price_series(prices, companies, [measure])

    builders = {
        "return_correlation": lambda: return_correlation(returns),
        "return_density": lambda: distributions.return_density(returns),
        "return_histogram": lambda: distributions.return_histogram(returns),
        "return_moments": lambda: distributions.return_moments(returns),
        "monthly_returns": lambda: monthly_returns.drop("stock_id"),
        "monthly_return_box": lambda: distributions.monthly_return_box(monthly_returns),
        "indexed_growth": lambda: series.indexed_growth(bars),
        "rolling_volume": lambda: series.rolling_volume(bars),
        **{
            measure: partial(build_measure_series, measure)
            for measure in profiles.MEASURES
        },
        "complete_year_close": lambda: profiles.complete_year_close(prices, companies),
        "bars_per_ticker": lambda: profiles.bars_per_ticker(prices),
        "mean_close": lambda: profiles.mean_close(prices),
    }

    def export_chart(name: str) -> tuple[str, DataFrame]:
        options = _CHART_OPTIONS.get(name, {})
        return name, write_stage(
            builders[name](), out.chart(name), compression="zstd", **options
        )

    if unknown := set(skip) - builders.keys():
        raise ValueError(f"Unknown chart tables: {', '.join(sorted(unknown))}")
    write_tasks = [partial(export_chart, name) for name in builders if name not in skip]
    written_tables = run_concurrently(bars.sparkSession, write_tasks)
    return {name: table for name, table in written_tables if name in CHART_VALUES}


def run_reports(
    star: Star, out: Layout, catalogue: Mapping[str, Report | str] = STANDARD_REPORTS
) -> dict[str, DataFrame]:
    """Export each report in the catalogue as CSV.

    Each query is a function that takes a `Star`, or Spark SQL over `stocks` and `daily_prices`.
    """

    def export_report(name: str, entry: Report | str) -> tuple[str, DataFrame]:
        query, sort_columns = Report(entry) if isinstance(entry, str) else entry
        report_df = (
            reports.run_sql(star, query) if isinstance(query, str) else query(star)
        )
        return name, write_result(report_df, out.report(name), sort_columns)

    write_tasks = [partial(export_report, *entry) for entry in catalogue.items()]
    return dict(run_concurrently(star.stocks.sparkSession, write_tasks))


def export_summary(prices: Prices, out: Layout) -> dict[str, DataFrame]:
    """Export the per-stock summary, descriptive stats and key findings. Raises on empty input."""
    summary = checkpoint(profiles.summary_by_stock(prices))
    size_expr = F.sum(F.octet_length("ticker") + len(profiles.TICKER_SEPARATOR))
    if not (ticker_bytes := summary.agg(size_expr).first()[0]):
        raise EmptyInputError("There are no bars to summarise")
    if ticker_bytes > _MAX_VALUE_BYTES:
        raise OversizedOutputError(
            f"No single value can hold {ticker_bytes} bytes of tickers"
        )
    # Checkpoint because orderBy samples its input first, which would compute the statistics twice.
    statistics = checkpoint(profiles.descriptive_stats(prices.bars()))
    tables = {
        "summary_by_stock": summary.orderBy("ticker"),
        "descriptive_stats": statistics.orderBy("ticker"),
        "key_findings": profiles.key_findings(summary),
    }
    write_tasks = [
        partial(write_result, df, out.summary(name)) for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(summary.sparkSession, write_tasks), strict=True)
    )
