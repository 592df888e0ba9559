"""Job outputs: Parquet for intermediate stages, CSV with headers for reports.

Every writer overwrites the previous output and reads it back, so downstream steps use the
materialized data instead of recomputing it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barloom.errors import MissingInputError, OccupiedOutputError
from barloom.sources import files

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Prefixes of the files and directories that an incomplete write leaves behind.
_OUTPUT_FILE_PREFIXES = ("part-", ".part-", "_temporary", "__magic")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the write to `path` was committed, based on its `_SUCCESS` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def _require_complete(spark: SparkSession, path: str) -> None:
    if not is_complete(spark, path):
        raise MissingInputError(
            f"{path} is missing or half-written; run the stage that makes it"
        )


def _safe_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer; raise if `path` is uncommitted and has unrelated files."""
    spark = frame.sparkSession
    if not is_complete(spark, path):
        for name in files.list_names(spark, path):
            if not name.startswith(_OUTPUT_FILE_PREFIXES):
                raise OccupiedOutputError(
                    f"{path} is no earlier output: it holds {name}"
                )
    return frame.write.mode("overwrite")


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet output; raise if it is missing or incomplete."""
    _require_complete(spark, path)
    return spark.read.schema(schema).parquet(path)


def write_stage(frame: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write `frame` as Parquet, passing any `options` to the Spark writer."""
    _safe_overwrite_writer(frame, path).options(**options).parquet(path)
    return read_stage(frame.sparkSession, path, frame.schema)


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader for our own CSV output that fails on a header mismatch or malformed row."""
    reader = (
        spark.read.format("csv").schema(schema).options(**CSV_OPTIONS, multiLine=True)
    )
    # A custom `nullValue` lets the reader distinguish a quoted empty string from a null.
    return reader.options(nullValue="\0", enforceSchema=False, mode="FAILFAST")


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV output; raise if it is missing or incomplete."""
    _require_complete(spark, path)
    return csv_reader(spark, schema).load(path)


def write_result(frame: DataFrame, path: str, order: Sequence[str] = ()) -> DataFrame:
    """Write `frame` as CSV part files with headers, globally sorted by `order` if given."""
    ordered = frame.orderBy(*order) if order else frame
    _safe_overwrite_writer(ordered, path).options(**CSV_OPTIONS).csv(path)
    return read_result(frame.sparkSession, path, frame.schema)
