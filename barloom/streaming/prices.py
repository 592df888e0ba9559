"""Streaming jobs that maintain tables from the feed of new and corrected bars.

The latest versions are stored once, in Spark's state store or in a table bucketed by stock. Each
micro-batch reads only the versions for its own stocks and writes only the rows its bars affect.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators import features, updates
from barloom.operators.star import Star
from barloom.schemas import (
    DAILY_PRICES,
    FACT_KEY,
    FEATURES,
    PRICE_UPDATES,
    STOCK_COLUMNS,
)
from barloom.session import checkpoint, run_concurrently
from barloom.streaming.feeds import StreamJob


class _PriceJob(StreamJob):
    """Base job whose `table` identifies stocks by ticker. Drops updates for unknown stocks."""

    feed_table = "price_updates"
    table_name: str
    columns: str
    keys = ("ticker", "trade_date")

    def __init__(self, stocks: DataFrame, output_dir: str):
        super().__init__(stocks.sparkSession, output_dir)
        self.tickers = stocks.select(*STOCK_COLUMNS)
        self.table = self._table(self.table_name, self.columns, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._upsert(batch_df, batch_id)

    def _upsert(
        self, df: DataFrame, batch_id: int, remove_if: Column | None = None
    ) -> None:
        self.table.upsert(df.join(self.tickers, "stock_id"), remove_if, batch_id)


class LatestClose(_PriceJob):
    """Maintains each stock's latest close. The streaming state holds one update per stock."""

    table_name = "latest_close"
    columns = "ticker string, trade_date date, close_price double, volume bigint, update_id bigint"
    keys = ("ticker",)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return updates.get_latest_versions(feed_df, key=["stock_id"])


class MonthlySummary(_PriceJob):
    """Maintains each stock's monthly aggregates, excluding superseded bar versions."""

    table_name = "monthly_summary"
    columns = (
        "ticker string, month date, trading_days bigint, avg_close_price double, "
        "min_close_price double, max_close_price double, total_volume bigint"
    )
    keys = ("ticker", "month")

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return updates.monthly_summary(feed_df)


class _SeriesJob(_PriceJob):
    """Base job whose rows depend on up to `lead_in` earlier bars from history or previous batches.

    The first run copies the history into a table bucketed by stock; later changes must arrive
    through the feed.
    """

    output_mode = "append"
    lead_in: int

    def __init__(self, stocks: DataFrame, history_df: DataFrame, output_dir: str):
        super().__init__(stocks, output_dir)
        bucket_options = {"bucket_by": ["stock_id"], "sort_by": FACT_KEY}
        self.winners = self._table("winners", PRICE_UPDATES, FACT_KEY, **bucket_options)
        self.history = self._table("history", DAILY_PRICES, FACT_KEY, **bucket_options)
        self.history.initialize(history_df)

    @abstractmethod
    def derive(self, series_df: DataFrame) -> DataFrame:
        """Compute the `table` rows for each bar in a merged series; set `is_gone` if it has none."""

    def admit(self, updates_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return the updates this job should process."""
        return updates_df

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return feed_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = checkpoint(updates.get_latest_versions(batch_df))
        reads = [
            lambda: self.history.read(near=latest_df),
            lambda: self.winners.read(before=batch_id, near=latest_df),
        ]
        history_df, previous_df = run_concurrently(self.spark, reads)
        newer_df = checkpoint(
            updates.filter_newer_versions(
                self.admit(latest_df, history_df), previous_df
            )
        )
        series_df = updates.build_merged_series(
            history_df, newer_df, self.lead_in, previous_df
        )
        is_affected = (F.col("origin") != updates.STORED) & updates.is_near_update(
            self.lead_in
        )
        affected_df = self.derive(
            series_df.withColumn("is_affected", is_affected)
        ).filter("is_affected")
        writes = [
            lambda: self.winners.upsert(newer_df, version=batch_id),
            lambda: self._upsert(affected_df, batch_id, remove_if=F.col("is_gone")),
        ]
        run_concurrently(self.spark, writes)


class LiveFeatures(_SeriesJob):
    """Maintains features for bars dated after each stock's stored history."""

    table_name = "features"
    columns = "ticker string, trade_date date, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    lead_in = features.LOOKBACK

    def __init__(self, star: Star, output_dir: str):
        super().__init__(
            star.stocks,
            updates.get_latest_bars(star.daily_prices, self.lead_in),
            output_dir,
        )

    def admit(self, updates_df: DataFrame, history_df: DataFrame) -> DataFrame:
        max_dates_df = history_df.groupBy("stock_id").agg(
            F.max("trade_date").alias("stored_until")
        )
        is_after_history = F.isnull("stored_until") | (
            F.col("trade_date") > F.col("stored_until")
        )
        return updates_df.join(max_dates_df, "stock_id", "left").filter(
            is_after_history
        )

    def derive(self, series_df: DataFrame) -> DataFrame:
        return features.with_features(series_df).withColumn(
            "is_gone", features.has_missing_features()
        )


class QualityAlerts(_SeriesJob):
    """Maintains alerts for incoming bars that fail advisory checks. A late bar can retract one."""

    table_name = "alerts"
    columns = "ticker string, trade_date date, check_name string, prev_date date"
    lead_in = 1

    def __init__(self, star: Star, output_dir: str):
        super().__init__(star.stocks, star.daily_prices, output_dir)

    def derive(self, series_df: DataFrame) -> DataFrame:
        return (
            updates.with_failed_checks(series_df)
            .withColumn("check_name", F.explode_outer("failed_checks"))
            .withColumn("is_gone", F.isnull("check_name"))
        )
