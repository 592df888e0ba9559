"""Feature engineering and feature analysis queries on the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models import inputs, moments
from barloom.operators import features
from barloom.plans import learning
from barloom.queries.common import (
    BARS_SQL,
    SERIES_WINDOW_SQL,
    round_half_even_sql,
    resolve_output_layout,
    read_features,
)
from barloom.schemas import FEATURES
from barloom.sources.tables import read_bars


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return eleven features and the next-day label for each bar with enough history."""
    layout = resolve_output_layout(spark, out_dir, "features")
    return learning.store_features(read_bars(spark, data_dir), layout).drop(
        "stock_id", "next_return"
    )


BUILD_FEATURES_SQL = f"""
SELECT ticker, company_name, trade_date, open_price, high_price, low_price, close_price,
       adjusted_close, volume, daily_return,
       {", ".join(f"lag(close_price, {n}) OVER series AS lag_{n}" for n in range(1, 6))},
       avg(close_price) OVER (series ROWS 4 PRECEDING) AS ma_5,
       avg(close_price) OVER (series ROWS 9 PRECEDING) AS ma_10,
       avg(close_price) OVER (series ROWS 19 PRECEDING) AS ma_20,
       stddev_samp(daily_return) OVER (series ROWS 9 PRECEDING) AS volatility_10,
       volume / nullif(lag(volume) OVER series, 0) - 1 AS volume_change,
       if(lead(close_price) OVER series > close_price, 1, 0) AS target_next_day_up
FROM (SELECT *, close_price / lag(close_price) OVER series - 1 AS daily_return
      FROM ({BARS_SQL}) {SERIES_WINDOW_SQL})
{SERIES_WINDOW_SQL} QUALIFY row_number() OVER series >= 20 AND volume_change IS NOT NULL
"""


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's feature row count and rate of positive (next day up) labels."""
    return features.label_summary(read_features(spark, data_dir))


LABEL_SUMMARY_SQL = f"""
SELECT ticker, count(*) AS row_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(target_next_day_up)::BIGINT AS up_days,
       {round_half_even_sql("up_days / row_count", 3)} AS up_day_rate
FROM ({BUILD_FEATURES_SQL}) GROUP BY ticker
"""


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return moments.feature_correlation(read_features(spark, data_dir))


FEATURE_CORRELATION_SQL = f"""
WITH cells AS (
    SELECT ticker, trade_date, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]) AS value
    FROM ({BUILD_FEATURES_SQL})
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS correlation
    FROM cells AS a JOIN cells AS b USING (ticker, trade_date)
    GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
FROM (SELECT feature_a, unnest({list(FEATURES)}) AS feature_b
      FROM (SELECT unnest({list(FEATURES)}) AS feature_a))
LEFT JOIN measured USING (feature_a, feature_b)
"""


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the eleven features to measure their effective dimensionality."""
    return moments.principal_components(read_features(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stock's feature rows by date: the first 80% for training, the rest for testing."""
    split_df = features.chronological_split(read_features(spark, data_dir))
    return split_df.select("ticker", "trade_date", "row_no", "split")


SPLIT_ROWS_SQL = f"""
SELECT *, target_next_day_up AS label, row_number() OVER series::INT AS row_no,
       count(*) OVER (PARTITION BY ticker) AS n,
       if(row_no <= least(greatest(1, n * 4 // 5), n - 1), 'train', 'test') AS split
FROM ({BUILD_FEATURES_SQL}) {SERIES_WINDOW_SQL}
"""

CHRONOLOGICAL_SPLIT_SQL = (
    f"SELECT ticker, trade_date, row_no, split FROM ({SPLIT_ROWS_SQL})"
)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded ticker and all model inputs, standardised with training set statistics."""
    return inputs.design_matrix(
        inputs.checkpoint_model_inputs(read_features(spark, data_dir))
    )


def _z_score_sql(name: str) -> str:
    mean_sql, min_sql, max_sql, stddev_sql = (
        f"{agg_func}({name}) FILTER (split = 'train') OVER ()"
        for agg_func in ("avg", "min", "max", "stddev_pop")
    )
    return f"({name} - {mean_sql}) / if({min_sql} < {max_sql}, {stddev_sql}, 1) AS z_{name}"


DESIGN_MATRIX_SQL = f"""
SELECT ticker, trade_date, split, label,
       (dense_rank() OVER (ORDER BY ticker) - 1)::INT AS ticker_index,
       {", ".join(map(_z_score_sql, FEATURES))},
       (1 - share) / if(share IN (0, 1), 1, sqrt(share * (1 - share))) AS z_own_ticker
FROM (SELECT *, count(*) FILTER (split = 'train') OVER (PARTITION BY ticker)
                / nullif(count(*) FILTER (split = 'train') OVER (), 0) AS share
      FROM ({SPLIT_ROWS_SQL}))
"""
