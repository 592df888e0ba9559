"""Ingestion of the requested bars from vendor data. No cleaning is applied here."""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.errors import MissingColumnsError
from barloom.functions.numeric import nan_to_null
from barloom.functions.text import WHITE_SPACE, normalize_ticker
from barloom.schemas import RAW_PRICES, RAW_VALUES

DEFAULT_START = datetime.date(2018, 1, 1)

# Maps vendor column names, after stripping and lower-casing, to canonical names.
COLUMN_ALIASES = {"adj close": "adj_close"}

VENDOR_COLUMNS = ("row_id", "symbol", "date", *RAW_VALUES)

# Matches a two-level pandas MultiIndex column as stored in Parquet, e.g. `('Close', 'ABC')`.
_MULTIINDEX_COLUMN_PATTERN = re.compile(r"^\('([^']*)', '.*'\)$")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Flatten column names to their first level, strip and lower-case them, and apply aliases."""
    first_levels = (_MULTIINDEX_COLUMN_PATTERN.sub(r"\1", name) for name in df.columns)
    names = (name.strip(WHITE_SPACE).lower() for name in first_levels)
    return df.toDF(*[COLUMN_ALIASES.get(name, name) for name in names])


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Select the required columns, or raise `MissingColumnsError` listing any that are missing."""
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(f"Required columns are absent: {', '.join(missing)}")
    return df.select(*required)


def get_requested_tickers(watchlist: DataFrame) -> DataFrame:
    """Return each distinct normalised `ticker` in the watchlist with its `request_count`."""
    tickers = watchlist.select(normalize_ticker("ticker").alias("ticker")).dropna()
    return tickers.groupBy("ticker").agg(F.count("*").alias("request_count"))


def _filter_vendor_bars(
    vendor: DataFrame, start: datetime.date, end: datetime.date | None
) -> DataFrame:
    bars = require_columns(normalize_columns(vendor), VENDOR_COLUMNS).select(
        "row_id",
        F.col("date").cast("date"),
        *[nan_to_null(name).alias(name) for name in RAW_PRICES],
        F.col("volume").try_cast("long"),
        F.col("symbol").alias("ticker"),
    )
    bars = bars.where(F.col("date") >= start)
    return bars.where(F.col("date") < end) if end else bars


def ingest_bars(
    vendor: DataFrame,
    watchlist: DataFrame,
    start: datetime.date = DEFAULT_START,
    end: datetime.date | None = None,
) -> DataFrame:
    """Return vendor bars for the requested tickers, from `start` up to but excluding `end`."""
    # Adaptive query execution (AQE) splits a skewed ticker across tasks only if the other side of
    # the join does not come directly from an aggregate.
    requested = get_requested_tickers(watchlist).hint("rebalance")
    return _filter_vendor_bars(vendor, start, end).join(
        requested, "ticker", "left_semi"
    )


def download_coverage(
    vendor: DataFrame,
    watchlist: DataFrame,
    start: datetime.date = DEFAULT_START,
    end: datetime.date | None = None,
) -> DataFrame:
    """Return each requested ticker's bar count and date range; `status` flags those with none."""
    ticker_stats = (
        _filter_vendor_bars(vendor, start, end)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return (
        get_requested_tickers(watchlist)
        .join(ticker_stats, "ticker", "left")
        .fillna({"row_count": 0})
        .withColumn("status", F.when(F.col("row_count") > 0, "ok").otherwise("empty"))
    )
