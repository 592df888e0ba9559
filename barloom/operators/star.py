"""The star schema: a stock dimension and a daily price fact table, built from cleaned bars."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.cleaning import dedupe_bars
from barloom.operators.joins import broadcast_if_small
from barloom.operators.lookups import attach_company, attach_label, attach_sector
from barloom.operators.ordering import with_running_totals
from barloom.schemas import FACT_VALUES, RAW_VALUES, STOCKS


class Star(NamedTuple):
    """The stock dimension and the daily price fact table.

    The dimension grows with the data, so it never gets a broadcast hint: Spark broadcasts it while
    it is small, and otherwise shuffles on `stock_id`, a partitioning that per-stock steps reuse.
    """

    stocks: DataFrame
    daily_prices: DataFrame

    def bars(self) -> DataFrame:
        """Return every bar joined with its stock's ticker, company name and sector."""
        return self.daily_prices.join(self.stocks, "stock_id")

    def labelled(self, companies: DataFrame) -> "Star":
        """Return a copy with the display name `label` added to the stock dimension."""
        return self._replace(stocks=attach_label(self.stocks, companies))

    def per_stock(
        self,
        *aggregates: Column,
        by: Sequence[Column] = (),
        names: Sequence[str] = ("ticker",)
    ) -> DataFrame:
        """Aggregate bars per stock and optional `by` keys, adding the dimension columns `names`.

        The fact table is aggregated first, so only one row per group is joined to the dimension.
        """
        grouped = self.daily_prices.groupBy("stock_id", *by).agg(*aggregates)
        return grouped.join(self.stocks, "stock_id").select(
            *names, *grouped.columns[1:]
        )


def deduplicate_across_files(cleaned: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date across files, keeping the first to arrive."""
    return dedupe_bars(cleaned, key=("ticker", "date"))


def get_cross_file_duplicates(cleaned: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return the cleaned bars that `deduplicate_across_files` dropped."""
    duplicated = deduped.filter(F.col("copies") > 1)
    retained_ids = duplicated.select(
        "ticker", "date", F.col("row_id").alias("loaded_row_id")
    )
    matches = cleaned.join(broadcast_if_small(retained_ids), ["ticker", "date"])
    return matches.filter(F.col("row_id") != F.col("loaded_row_id"))


def allocate_ids(deduped: DataFrame) -> DataFrame:
    """Assign each ticker a `stock_id` from 1 in ticker order and a row offset, `earlier_bars`."""
    bar_counts = deduped.groupBy("ticker").agg(F.count("*").alias("bars"))
    numbered = with_running_totals(
        bar_counts, ["ticker"], stock_id=F.lit(1), bars_so_far="bars"
    )
    return numbered.select(
        "ticker",
        "stock_id",
        (F.col("bars_so_far") - F.col("bars")).alias("earlier_bars"),
    )


def build_stocks(ids: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the stock dimension by adding company name and sector to the `allocate_ids` output."""
    return attach_sector(attach_company(ids, companies), companies).select(
        *STOCKS.names
    )


def fact_columns() -> list[Column]:
    """Return a cleaned bar's date, price and volume columns, aliased to their fact table names."""
    name_pairs = zip(("date", *RAW_VALUES), ("trade_date", *FACT_VALUES), strict=True)
    return [F.col(raw_name).alias(fact_name) for raw_name, fact_name in name_pairs]


def build_daily_prices(deduped: DataFrame, ids: DataFrame) -> DataFrame:
    """Build the fact table, with `price_id` from 1 by ticker and date, without a global sort."""
    row_number = F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    price_id = (F.col("earlier_bars") + row_number).alias("price_id")
    return deduped.join(ids, "ticker").select(price_id, "stock_id", *fact_columns())
