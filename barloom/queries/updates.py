"""Validate the feed of new and corrected bars and merge it into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import constraints, features, updates
from barloom.plans import incremental
from barloom.queries.common import resolve_output_layout
from barloom.queries.features import BUILD_FEATURES_SQL
from barloom.schemas import (
    DAILY_PRICES,
    FACT_KEY,
    FACT_PRICES,
    FACT_VALUES,
    FEATURES,
    TARGET,
)
from barloom.sources.tables import read_star, read_table

_VALUE_COLUMNS_SQL = ", ".join(FACT_VALUES)

_VALIDATED_UPDATES_SQL = f"""
SELECT *, CASE WHEN {" OR ".join(f"{name} IS NULL" for name in (*FACT_KEY, *FACT_VALUES))}
                    THEN 'null_required_values'
               WHEN {" OR ".join(f"NOT isfinite({name})" for name in FACT_PRICES)}
                    THEN 'non_finite_prices'
               WHEN least({", ".join(FACT_PRICES)}) <= 0 THEN 'negative_or_zero_prices'
               WHEN least(open_price, close_price) < low_price
                    OR greatest(open_price, close_price) > high_price
                    THEN 'price_relationship_invariants'
               WHEN stock_id NOT IN (SELECT stock_id FROM stocks) THEN 'unknown_stock'
          END AS reject_reason
FROM price_updates
"""

LATEST_UPDATES_SQL = f"""
FROM ({_VALIDATED_UPDATES_SQL}) WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY stock_id, trade_date
                           ORDER BY published_at DESC, update_id DESC) = 1
"""

MERGED_BARS_SQL = f"""
SELECT stock_id, trade_date, {_VALUE_COLUMNS_SQL}, true AS is_winner FROM ({LATEST_UPDATES_SQL})
UNION ALL
SELECT stock_id, trade_date, {_VALUE_COLUMNS_SQL}, false
FROM daily_prices ANTI JOIN ({LATEST_UPDATES_SQL}) USING (stock_id, trade_date)
"""


def _read_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_updates")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the star schema constraint violations that loading the feed as is would cause."""
    stocks, daily_prices = read_star(spark, data_dir)
    return constraints.check_constraints(
        _read_price_updates(spark, data_dir), stocks, daily_prices, "update_id"
    )


_VIOLATIONS_SQL = {
    "primary_key": "count(*) - count(DISTINCT update_id)",
    **{f"not_null_{n}": f"count(*) - count({n})" for n in (*FACT_KEY, "volume")},
    **{
        f"not_null_{n}": f"count(*) FILTER ({n} IS NULL OR isnan({n}))"
        for n in FACT_PRICES
    },
    "unique_in_batch": "count(bar) - count(DISTINCT bar)",
    "unique_against_stored": (
        "count(*) FILTER (bar IN (SELECT stock_id || ' ' || trade_date FROM daily_prices))"
    ),
    "foreign_key": "count(stock_id) FILTER (stock_id NOT IN (SELECT stock_id FROM stocks))",
}

CHECK_CONSTRAINTS_SQL = f"""
SELECT *, violations = 0 AS passed
FROM (SELECT unnest({list(_VIOLATIONS_SQL)}) AS constraint_name, count(*) AS rows_checked,
             unnest([{", ".join(_VIOLATIONS_SQL.values())}]) AS violations
      FROM (SELECT *, stock_id || ' ' || trade_date AS bar FROM price_updates))
"""


def rejected_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that fail validation, each with its reject reason."""
    stocks = read_table(spark, data_dir, "stocks")
    rejected = updates.rejected_updates(_read_price_updates(spark, data_dir), stocks)
    return rejected.select("update_id", *FACT_KEY, "reject_reason")


REJECTED_UPDATES_SQL = f"""
SELECT update_id, stock_id, trade_date, reject_reason
FROM ({_VALIDATED_UPDATES_SQL}) WHERE reject_reason IS NOT NULL
"""


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored price or volume that the vendor has since corrected."""
    stocks, daily_prices = read_star(spark, data_dir)
    return updates.restated_bars(
        _read_price_updates(spark, data_dir), daily_prices, stocks
    )


RESTATED_BARS_SQL = f"""
FROM (SELECT ticker, trade_date, unnest({list(FACT_VALUES)}) AS field,
             unnest([{", ".join(f"kept.{name}" for name in FACT_VALUES)}]) AS old_value,
             unnest([{", ".join(f"winner.{name}" for name in FACT_VALUES)}]) AS new_value, update_id
      FROM ({LATEST_UPDATES_SQL}) AS winner JOIN daily_prices AS kept USING (stock_id, trade_date)
      JOIN stocks USING (stock_id))
WHERE old_value <> new_value
"""


def upsert_daily_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into a copy of the price table; return it with a `change` column."""
    layout = resolve_output_layout(spark, out_dir, "upsert")
    stocks, daily_prices = read_star(spark, data_dir)
    table = incremental.price_table(spark, layout.keyed_table("daily_prices"))
    table.initialize(daily_prices)
    changed = incremental.upsert_daily_prices(
        table, _read_price_updates(spark, data_dir), stocks, layout
    )
    return (
        table.read()
        .join(changed.select(*FACT_KEY, "change"), list(FACT_KEY), "left")
        .select(*DAILY_PRICES.names, "change")
        .fillna({"change": updates.UNCHANGED})
    )


UPSERT_DAILY_PRICES_SQL = f"""
SELECT coalesce(price_id, coalesce(max(price_id) OVER (), 0)
                + row_number() OVER (PARTITION BY price_id ORDER BY stock_id, trade_date))
           AS price_id,
       merged.* EXCLUDE (is_winner),
       CASE WHEN kept.price_id IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"merged.{name} <> kept.{name}" for name in FACT_VALUES)}
            THEN 'updated' ELSE 'unchanged' END AS change
FROM ({MERGED_BARS_SQL}) AS merged LEFT JOIN daily_prices AS kept USING (stock_id, trade_date)
"""


def refresh_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the feature table from the update feed; return the affected rows."""
    layout = resolve_output_layout(spark, out_dir, "refresh")
    star = read_star(spark, data_dir)
    table = incremental.feature_table(spark, layout.keyed_table("featured_bars"))
    table.initialize(features.build_features(star.bars()))
    refreshed = incremental.refresh_features(
        table, star, _read_price_updates(spark, data_dir)
    )
    return refreshed.select("ticker", "trade_date", *FEATURES, TARGET)


REFRESH_FEATURES_SQL = f"""
WITH merged AS ({MERGED_BARS_SQL}), affected AS (
    SELECT ticker, trade_date FROM merged JOIN stocks USING (stock_id)
    QUALIFY bool_or(is_winner) OVER (PARTITION BY ticker ORDER BY trade_date
                                     ROWS BETWEEN 19 PRECEDING AND 1 FOLLOWING)
), rebuilt AS (WITH daily_prices AS (FROM merged) {BUILD_FEATURES_SQL})
SELECT ticker, trade_date, {", ".join(FEATURES)}, target_next_day_up
FROM rebuilt JOIN affected USING (ticker, trade_date)
"""
