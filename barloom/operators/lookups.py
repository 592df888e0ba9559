"""Lookups of ticker attributes in the `companies` table, with defaults for unmatched tickers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_COMPANY = "Unknown Company"
UNKNOWN_SECTOR = "Unknown"


def _look_up(
    df: DataFrame, companies: DataFrame, column: str, default: Column
) -> DataFrame:
    joined = df.join(companies.select("ticker", column), "ticker", "left")
    return joined.select(*df.columns, F.coalesce(column, default).alias(column))


def attach_company(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `company_name`."""
    return _look_up(df, companies, "company_name", F.lit(UNKNOWN_COMPANY))


def attach_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `sector`."""
    return _look_up(df, companies, "sector", F.lit(UNKNOWN_SECTOR))


def attach_label(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `label`, the display name for charts, which falls back to the ticker."""
    return _look_up(df, companies, "label", F.col("ticker"))
