"""Streaming jobs run by replaying a stored table in micro-batches.

Each returns its output table. Rerunning with the same `out_dir` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.queries.cleaning import VALID_BARS_SQL
from barloom.queries.common import SERIES_WINDOW_SQL
from barloom.queries.features import BUILD_FEATURES_SQL
from barloom.queries.forecasts import VALID_PREDICTIONS_SQL
from barloom.queries.updates import MERGED_BARS_SQL, LATEST_UPDATES_SQL
from barloom.schemas import FEATURES
from barloom.session import new_scratch_dir
from barloom.sources.tables import read_table
from barloom.streaming.catalogue import STREAM_JOBS
from barloom.streaming.feeds import replay_as_stream


def _backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None, job_name: str
) -> DataFrame:
    job = STREAM_JOBS[job_name](
        spark, data_dir, out_dir or new_scratch_dir(spark, job_name)
    )
    job.catch_up(
        replay_as_stream(
            read_table(spark, data_dir, job.feed_table), f"{job.folder}/feed"
        )
    )
    return job.table.read()


def stream_clean_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming raw bars, quarantining rejected rows and tracking failure counts."""
    return _backfill(spark, data_dir, out_dir, "clean_bars")


STREAM_CLEAN_BARS_SQL = VALID_BARS_SQL


def stream_latest_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each stock's latest close from the update feed."""
    return _backfill(spark, data_dir, out_dir, "latest_close")


STREAM_LATEST_CLOSE_SQL = f"""
SELECT ticker, trade_date, close_price, volume, update_id
FROM ({LATEST_UPDATES_SQL}) JOIN stocks USING (stock_id)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
"""


def stream_monthly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each stock's monthly aggregates from a feed with late and corrected bars."""
    return _backfill(spark, data_dir, out_dir, "monthly")


STREAM_MONTHLY_SUMMARY_SQL = f"""
SELECT ticker, date_trunc('month', trade_date)::DATE AS month, count(*) AS trading_days,
       avg(close_price) AS avg_close_price, min(close_price) AS min_close_price,
       max(close_price) AS max_close_price, sum(volume)::BIGINT AS total_volume
FROM ({LATEST_UPDATES_SQL}) JOIN stocks USING (stock_id) GROUP BY ALL
"""


def stream_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute model features for incoming bars that extend each stock's stored history."""
    return _backfill(spark, data_dir, out_dir, "features")


STREAM_FEATURES_SQL = f"""
WITH arrivals AS (
    FROM ({LATEST_UPDATES_SQL}) AS winner
    WHERE trade_date > ALL (SELECT max(trade_date) FROM daily_prices
                            WHERE stock_id = winner.stock_id GROUP BY stock_id)
), extended AS (FROM daily_prices UNION ALL BY NAME FROM arrivals),
featured AS (WITH daily_prices AS (FROM extended) {BUILD_FEATURES_SQL})
SELECT ticker, trade_date, {", ".join(FEATURES)}
FROM featured SEMI JOIN (FROM arrivals JOIN stocks USING (stock_id)) USING (ticker, trade_date)
"""


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag incoming bars with zero volume, a price move above 50% or a date gap above five days."""
    return _backfill(spark, data_dir, out_dir, "alerts")


STREAM_QUALITY_ALERTS_SQL = f"""
WITH paired AS (
    SELECT *, lag(trade_date) OVER series AS prev_date, lag(close_price) OVER series AS prev_close
    FROM ({MERGED_BARS_SQL}) JOIN stocks USING (stock_id) {SERIES_WINDOW_SQL} QUALIFY is_winner
)
SELECT ticker, trade_date, 'zero_volume_days' AS check_name, prev_date FROM paired WHERE volume = 0
UNION ALL SELECT ticker, trade_date, 'extreme_daily_returns_gt_50pct', prev_date
          FROM paired WHERE abs(close_price - prev_close) / prev_close * 100 > 50
UNION ALL SELECT ticker, trade_date, 'date_gap_above_5_calendar_days', prev_date
          FROM paired WHERE trade_date - prev_date > 5
"""


def stream_model_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each model's weekly accuracy as forecast outcomes arrive."""
    return _backfill(spark, data_dir, out_dir, "accuracy")


STREAM_MODEL_ACCURACY_SQL = f"""
SELECT model, date_trunc('week', trade_date)::DATE AS week_start,
       count(*) FILTER (label + prediction = 2) AS tp, count(*) FILTER (label < prediction) AS fp,
       count(*) FILTER (label > prediction) AS fn, count(*) FILTER (label + prediction = 0) AS tn,
       (tp + tn) / count(*) AS accuracy
{VALID_PREDICTIONS_SQL} GROUP BY 1, 2
"""
