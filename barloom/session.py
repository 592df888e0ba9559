"""Spark session setup, the shared checkpoint directory and job execution helpers."""

import posixpath
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session and config key: the original value, then the active `session_setting` overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("barloom").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block.

    Blocks may overlap across threads; the last one to exit restores the original value.
    """
    with _overrides_lock:
        values = _overrides.setdefault((spark, key), [spark.conf.get(key, None)])
        spark.conf.set(key, value)
        values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[-1 - values[::-1].index(value)]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _overrides[spark, key]


def _is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or posixpath.normpath(urlparse(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its partitioning so later steps on that key avoid a shuffle.

    Spark records a checkpoint's partitioning only if it is planned without adaptive execution.
    """
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(df)


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage with a small input.

    Adaptive execution sizes partitions by bytes and would give such a stage too few tasks, while
    Spark's default of 200 is far too many for a single machine.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and _is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model's coefficients."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs share the cluster.

    Returns their results in order. If any fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
