"""Incremental jobs that upsert new and corrected bars into stored tables without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import constraints, features, updates
from barloom.operators.ordering import with_row_number
from barloom.operators.star import Star
from barloom.plans.layout import Layout
from barloom.schemas import DAILY_PRICES, FACT_KEY, FEATURED_BARS
from barloom.session import checkpoint, run_concurrently
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.outputs import write_stage


def price_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a daily price fact table that supports upserts."""
    return KeyedTable(spark, path, DAILY_PRICES, FACT_KEY, align_on=["stock_id"])


def feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a feature table that supports upserts."""
    return KeyedTable(spark, path, FEATURED_BARS, FACT_KEY, align_on=["stock_id"])


def upsert_daily_prices(
    table: KeyedTable, feed: DataFrame, stocks: DataFrame, out: Layout
) -> DataFrame:
    """Merge the latest update per key from `feed` into a price table and return the changed bars.

    Invalid messages overwrite the quarantine table in `out`. The merge is validated before it is
    committed, so a failed or interrupted run leaves the existing table intact and can be retried.
    """
    spark, existing_df = table.spark, table.read()
    latest_updates = checkpoint(updates.get_latest_updates(feed, stocks))
    rejected_df = updates.rejected_updates(feed, stocks)
    tasks = [
        lambda: checkpoint(updates.classify_changes(latest_updates, existing_df)),
        existing_df.agg(F.count("*"), F.max("price_id")).first,
        lambda: write_stage(rejected_df, out.quarantine("rejected_updates")),
    ]
    changes, (existing_count, max_price_id), _ = run_concurrently(spark, tasks)

    is_insert = F.col("change") == updates.INSERTED
    numbered_df = with_row_number(changes.filter(is_insert), FACT_KEY, "price_id")
    inserts = numbered_df.withColumn(
        "price_id", F.col("price_id") + (max_price_id or 0)
    )
    upserts = changes.filter(~is_insert).unionByName(inserts)

    def validate_merge(merged_df: DataFrame) -> None:
        checks = [
            lambda: constraints.enforce(
                constraints.check_constraints(merged_df, stocks)
            ),
            lambda: constraints.reconcile_counts(
                existing_count + inserts.count(), merged=merged_df.count()
            ),
        ]
        run_concurrently(spark, checks)

    table.upsert(upserts, check=validate_merge)
    return upserts


def affected_bars(star: Star, feed: DataFrame) -> DataFrame:
    """Recompute features for bars affected by the latest updates in `feed`; values may be null.

    An update affects the label of the preceding bar and the features of the following 19 bars.
    All earlier feeds must already be merged into `star`; this one may or may not be.
    """
    latest_df = checkpoint(updates.get_latest_versions(feed))
    series = updates.build_merged_series(
        star.daily_prices, latest_df, lead_in=features.LOOKBACK + 1
    )
    is_affected = updates.is_near_update(before=features.LOOKBACK, after=1)
    return (
        features.with_features(series.withColumn("is_affected", is_affected))
        .filter("is_affected")
        .join(star.stocks, "stock_id")
        .select(*FEATURED_BARS.names)
    )


def refresh_features(table: KeyedTable, star: Star, feed: DataFrame) -> DataFrame:
    """Apply the latest updates in `feed` to the feature table of `star`; return the upserted rows.

    Only the `affected_bars` are written; any of them with missing features are deleted instead.
    """
    affected_df = checkpoint(affected_bars(star, feed))
    table.upsert(affected_df, remove_if=features.has_missing_features())
    return affected_df.filter(~features.has_missing_features())
