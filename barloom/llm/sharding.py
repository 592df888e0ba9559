"""Partition documents into shards of nearly equal byte size using histogram sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.columns import document_id, long_array, unwrap_rows, wrap_rows
from barloom.llm.splitters import (
    Splitter,
    uniform_split_targets,
    find_splitters,
    range_partition_id,
    sort_key,
)
from barloom.session import get_compute_partition_count

# Range partitions within a shard only provide parallelism, so they need not be tightly balanced.
_RANGE_TOLERANCE = 0.25


def shard_documents(
    documents: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add `size`, `shard` and `slot`, a contiguous 0-based row index within each shard.

    A row's size is its text length in bytes plus 1. Rows are sorted by text hash, then by ID hash,
    and split so that each shard is within `tolerance` of the mean size or, failing that, within one
    row's size of it. Identical texts are therefore adjacent and span shards only when balancing
    requires it. Rows with the same ID and text share a shard. The result is independent of
    partitioning.

    Each shard is sorted as multiple range partitions, so it does not need to fit in a single task.
    The input is scanned twice and shuffled once.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    keyed = wrap_rows(
        documents, document_id(), sort_key(F.xxhash64(text), document_id()), size
    )

    range_targets = uniform_split_targets(
        get_compute_partition_count(documents.sparkSession), _RANGE_TOLERANCE
    )
    splitters = find_splitters(
        keyed, "size", uniform_split_targets(num_shards, tolerance) + range_targets
    )
    shard_splitters = sorted(splitters[: num_shards - 1])
    range_splitters = sorted(set(splitters))

    rank = F.row_number().over(
        Window.partitionBy("range").orderBy("key", "doc_id", "size")
    )
    slot = (
        _rows_before(range_splitters, "range")
        - _rows_before(shard_splitters, "shard")
        + rank
        - 1
    )
    sharded = (
        keyed.withColumns(
            {
                "range": range_partition_id(range_splitters),
                "shard": range_partition_id(shard_splitters),
            }
        )
        .repartitionById(len(range_splitters) + 1, "range")
        .withColumn("slot", slot)
    )
    return unwrap_rows(sharded, "size", "shard", "slot")


def _rows_before(splitters: Sequence[Splitter], partition_column: str) -> Column:
    return F.get(
        long_array([0, *(splitter.rows_below for splitter in splitters)]),
        partition_column,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_documents` to a new directory as Parquet, partitioned by shard.

    The part files under each `shard=N` are in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
