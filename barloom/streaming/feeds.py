"""Streaming sources and the base class for the jobs that consume them."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barloom.session import (
    SHUFFLE_PARTITIONS,
    session_setting,
    get_compute_partition_count,
)
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.outputs import is_complete, read_stage, write_stage

# Without watermarks, state is never evicted, so it must be stored outside the executor heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_feed(
    spark: SparkSession, feed_dir: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in `feed_dir` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(feed_dir)


def replay_as_stream(df: DataFrame, feed_dir: str, num_batches: int = 3) -> DataFrame:
    """Stage `df` in `feed_dir` and replay it as a file stream, for example for a backfill.

    The files are written once, so that a restarted job recognises those it has already read.
    """
    spark = df.sparkSession
    if not is_complete(spark, feed_dir):
        num_files = num_batches * max(
            num_batches, spark.sparkContext.defaultParallelism
        )
        write_stage(df, feed_dir, maxRecordsPerFile=math.ceil(df.count() / num_files))
    part_files = read_stage(spark, feed_dir, df.schema).inputFiles()
    return read_feed(
        spark, feed_dir, df.schema, max(1, math.ceil(len(part_files) / num_batches))
    )


class StreamJob(ABC):
    """Base class for jobs that upsert each micro-batch of a feed into keyed tables under `folder`.

    The feed has the schema of the input table `feed_table`, and `table` is the job's output.
    """

    feed_table: str
    table: KeyedTable
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations; Spark manages any state they need."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute") or with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        # The first run pins the state store provider and partition count in the checkpoint.
        with (
            session_setting(
                self.spark,
                SHUFFLE_PARTITIONS,
                str(get_compute_partition_count(self.spark)),
            ),
            session_setting(
                self.spark,
                "spark.sql.streaming.stateStore.providerClass",
                _ROCKSDB_PROVIDER,
            ),
        ):
            return writer.start()

    def catch_up(self, feed: DataFrame) -> None:
        """Process all data currently available in `feed`, blocking until it is written."""
        self.start(feed).awaitTermination()

    def _table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        **layout: Sequence[str],
    ) -> KeyedTable:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", struct_type, keys, **layout
        )
