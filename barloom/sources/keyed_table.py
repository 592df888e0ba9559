"""Merge-on-read upserts on plain Parquet, for the incremental and streaming jobs.

Rows are hashed into buckets. Each write adds a version directory with the changed rows by bucket,
and is committed by a marker file that lists the versions making up each bucket. An upsert
therefore writes only what changed, a reader scans only the buckets it needs, and an interrupted
write leaves the previous version readable.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from barloom.errors import IntegrityError
from barloom.operators.joins import with_bloom_filter_match
from barloom.session import get_compute_partition_count, create_small_dataframe
from barloom.sources import files

_COMMIT_MARKER = "_PUBLISHED"
_ALIGNED = "_ALIGNED"
_BUCKET_COLUMN = "key_bucket"
_METADATA_FIELDS = [
    StructField("_removed", BooleanType()),
    StructField("_version", LongType()),
]

# Maps each bucket to its base version, followed by its delta versions.
_VersionsByBucket = Mapping[int, list[int]]


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which newer rows replace all older rows with the same non-null `keys`.

    Attributes:
        bucket_by: Bucketing columns, defaulting to the keys. Their values must be the same for all
            rows of a key. The first write creates one bucket per shuffle partition.
        sort_by: Sort order within files, which enables data skipping for filters on these columns.
        max_change_sets: The next upsert compacts any bucket that has this many deltas.
        align_on: A subset of the keys, used instead of `bucket_by`. Buckets then match Spark's hash
            partitioning on these columns, so rows already partitioned that way are written without
            a shuffle. A table created without this option keeps its original bucketing.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    max_change_sets: int = 16
    align_on: Sequence[str] = ()

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the last one preceding version `before`.

        If `near` is given, prune the scan to the buckets that its rows hash to.
        """
        _, bucket_versions = self._published(before)
        if bucket_versions and near is not None:
            matching_buckets = (
                near.select(self._bucket(len(bucket_versions))).distinct().collect()
            )
            bucket_versions = {
                bucket: bucket_versions[bucket] for (bucket,) in matching_buckets
            }
        return self._combine(bucket_versions)

    def initialize(self, df: DataFrame) -> None:
        """Write `df` as the first version, unless the table already has one."""
        if not self._published()[1]:
            self.upsert(df)

    def upsert(
        self,
        df: DataFrame,
        remove_if: Column | None = None,
        version: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert `df` by key; a row matching `remove_if` is a tombstone that deletes its key.

        Streams pass their batch id as `version`, so a retried batch overwrites its earlier attempt.
        `check` receives the resulting snapshot and can raise to abort the commit.
        """
        latest_version, _ = self._published()
        new_version = latest_version + 1 if version is None else version
        if new_version < latest_version:
            raise IntegrityError(f"{self.path} is already beyond version {new_version}")
        if self.align_on and latest_version < 0:
            files.write_text(self.spark, f"{self.path}/{_ALIGNED}", "")
        bucket_versions = self._published(new_version)[1] or dict.fromkeys(
            range(get_compute_partition_count(self.spark)), []
        )
        to_compact = {
            bucket: versions
            for bucket, versions in bucket_versions.items()
            if len(versions) > self.max_change_sets
        }
        output = df.select(
            *self.schema.names,
            (F.lit(False) if remove_if is None else remove_if).alias("_removed"),
            F.lit(new_version).cast("long").alias("_version"),
        )
        if to_compact:
            unchanged = self._without(self._combine(to_compact), output)
            output = output.unionByName(unchanged, allowMissingColumns=True)
        partitioned = self._deal(output, len(bucket_versions))
        writer = partitioned.sortWithinPartitions(
            _BUCKET_COLUMN, *self.sort_by
        ).write.partitionBy(_BUCKET_COLUMN)
        writer.mode("overwrite").parquet(self._folder(new_version), compression="zstd")

        written_names = set(files.list_names(self.spark, self._folder(new_version)))
        bucket_versions = {
            bucket: ([] if bucket in to_compact else versions)
            + [new_version] * (f"{_BUCKET_COLUMN}={bucket}" in written_names)
            for bucket, versions in bucket_versions.items()
        }
        if check:
            check(self._combine(bucket_versions))
        files.write_text(
            self.spark,
            self._marker(new_version),
            json.dumps(list(bucket_versions.values())),
        )

    def _deal(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition by bucket; otherwise every task would write a file to every bucket."""
        bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets).cast("int"))
        if self._is_aligned():
            return bucketed.repartition(num_buckets, *self._typed(self.align_on))
        # Spark ignores the hint without adaptive execution, as in the batches of a stateful stream.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return bucketed.hint("rebalance", _BUCKET_COLUMN)
        return bucketed.repartitionById(num_buckets, _BUCKET_COLUMN)

    def _bucket(self, num_buckets: int) -> Column:
        if self._is_aligned():
            return F.pmod(F.hash(*self._typed(self.align_on)), F.lit(num_buckets))
        return F.pmod(
            F.xxhash64(*self._typed(self.bucket_by or self.keys)), F.lit(num_buckets)
        )

    def _typed(self, columns: Sequence[str]) -> list[Column]:
        # Cast to the table schema, because a value's hash depends on its data type.
        return [F.col(name).cast(self.schema[name].dataType) for name in columns]

    def _is_aligned(self) -> bool:
        return bool(self.align_on) and files.exists(
            self.spark, f"{self.path}/{_ALIGNED}"
        )

    def _combine(self, bucket_versions: _VersionsByBucket) -> DataFrame:
        """Merge each bucket's base with its deltas, keeping the latest version of each key."""
        bases = [
            (bucket, versions[0])
            for bucket, versions in bucket_versions.items()
            if versions
        ]
        deltas = [
            (bucket, version)
            for bucket, versions in bucket_versions.items()
            for version in versions[1:]
        ]
        if not bases:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self._scan(bases)
        if deltas:
            changes = self._scan(deltas)
            unchanged = self._without(df, changes)
            if max(map(len, bucket_versions.values())) > 2:
                latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
                is_superseded = F.col("_version") < latest_version
                changes = changes.withColumn(
                    "_removed", F.col("_removed") | is_superseded
                )
            df = changes.unionByName(unchanged)
        return df.filter(~F.col("_removed").eqNullSafe(True)).select(*self.schema.names)

    def _without(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        """Anti join `existing` to `changes`; a Bloom filter lets most rows skip the shuffle."""
        keys = changes.select(*self._typed(self.keys))
        flagged = with_bloom_filter_match(existing, keys)
        may_match = F.col("_may_match")
        # Use an outer join, because Spark would push an anti join below the filter.
        changed_keys = keys.withColumn("_changed", F.lit(True))
        joined = flagged.filter(may_match).join(changed_keys, list(self.keys), "left")
        unmatched = joined.filter(F.isnull("_changed")).drop("_changed")
        return flagged.filter(~may_match).unionByName(unmatched).drop("_may_match")

    def _scan(self, partitions: Iterable[tuple[int, int]]) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema, *_METADATA_FIELDS]))
        return reader.parquet(
            *(
                f"{self._folder(version)}/{_BUCKET_COLUMN}={bucket}"
                for bucket, version in partitions
            )
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:012d}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/{_COMMIT_MARKER}"

    def _published(self, before: int | None = None) -> tuple[int, _VersionsByBucket]:
        """Return the last committed version and its per-bucket versions, or `(-1, {})` if none."""
        versions = (
            int(name)
            for name in files.list_names(self.spark, self.path)
            if name.isdigit()
        )
        for version in sorted(versions, reverse=True):
            marker = self._marker(version)
            if (before is None or version < before) and files.exists(
                self.spark, marker
            ):
                return version, dict(
                    enumerate(json.loads(files.read_text(self.spark, marker)))
                )
        return -1, {}
