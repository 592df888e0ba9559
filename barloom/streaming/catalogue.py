"""Registry of streaming job factories, each taking a session and data and output directories."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from barloom.sources.tables import read_star, read_table
from barloom.streaming.cleaning import CleanBars
from barloom.streaming.feeds import StreamJob
from barloom.streaming.forecasts import ModelAccuracy
from barloom.streaming.prices import (
    LatestClose,
    LiveFeatures,
    MonthlySummary,
    QualityAlerts,
)

STREAM_JOBS: dict[str, Callable[[SparkSession, str, str], StreamJob]] = {
    "clean_bars": lambda spark, _, out_dir: CleanBars(spark, out_dir),
    "latest_close": lambda spark, data_dir, out_dir: LatestClose(
        read_table(spark, data_dir, "stocks"), out_dir
    ),
    "monthly": lambda spark, data_dir, out_dir: MonthlySummary(
        read_table(spark, data_dir, "stocks"), out_dir
    ),
    "features": lambda spark, data_dir, out_dir: LiveFeatures(
        read_star(spark, data_dir), out_dir
    ),
    "alerts": lambda spark, data_dir, out_dir: QualityAlerts(
        read_star(spark, data_dir), out_dir
    ),
    "accuracy": lambda spark, _, out_dir: ModelAccuracy(spark, out_dir),
}
