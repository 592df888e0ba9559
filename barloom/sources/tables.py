"""Read the Parquet tables in a data directory with their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.errors import MissingInputError
from barloom.operators.star import Star
from barloom.session import get_compute_partition_count, create_small_dataframe
from barloom.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise MissingInputError(f"Table {name} is missing: nothing at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `schemas.TABLES`; raise if it is missing."""
    return spark.read.schema(schemas.TABLES[name]).parquet(
        _require_table_path(spark, data_dir, name)
    )


def read_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vendor bars with an inferred schema, so that ingestion can validate the columns."""
    return spark.read.parquet(_require_table_path(spark, data_dir, "vendor_bars"))


def read_watchlist(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Return `tickers` as a DataFrame, defaulting to the stored watchlist."""
    if tickers is None:
        return read_table(spark, data_dir, "watchlist")
    return create_small_dataframe(spark, zip(tickers), schemas.WATCHLIST)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the dimension and fact tables of the star schema; raise if either is missing."""
    return Star(*(read_table(spark, data_dir, name) for name in Star._fields))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily bars joined to the stock dimension, partitioned by `stock_id`.

    Repartitioning first lets the join reuse the shuffle and keeps dimension columns out of it.
    """
    stocks, daily_prices = read_star(spark, data_dir)
    return Star(
        stocks, daily_prices.repartition(get_compute_partition_count(spark), "stock_id")
    ).bars()


def save_bucketed(star: Star, prefix: str, num_buckets: int) -> Star:
    """Save the star schema as new catalog tables `<prefix>_stocks` and `<prefix>_daily_prices`.

    Both are bucketed by `stock_id`, so their join, per-stock windows and per-stock aggregates
    need no shuffle. The copy is worth its cost when many jobs read the tables.
    """
    spark = star.stocks.sparkSession
    for name, table in star._asdict().items():
        writer = table.repartition(num_buckets, "stock_id").write.format("parquet")
        writer.bucketBy(num_buckets, "stock_id").sortBy("stock_id").saveAsTable(
            f"{prefix}_{name}"
        )
    return Star(*(spark.table(f"{prefix}_{name}") for name in Star._fields))
