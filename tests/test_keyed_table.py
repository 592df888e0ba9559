"""Tests for upserts into keyed tables."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.errors import IntegrityError
from barloom.session import get_compute_partition_count, create_small_dataframe
from barloom.sources import keyed_table
from tests.comparing import collect_sorted_rows
from tests.measuring import shuffled

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return keyed_table.KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"]
    )


def upsert(table, *rows, **options):
    table.upsert(
        create_small_dataframe(table.spark, rows, SCHEMA), F.isnull("value"), **options
    )


def get_scanned_partitions(df):
    """Return the (version, bucket) pair of each partition directory that `df` scans."""
    return {(int(path.split("/")[-3]), path.split("/")[-2]) for path in df.inputFiles()}


def test_compaction_preserves_upserts_and_deletes(table):
    table = replace(table, max_change_sets=1)
    assert collect_sorted_rows(table.read()) == []
    expected = {}
    for changes in (
        {1: "a", 2: "b"},
        {2: "c", 3: "d"},
        {1: None, 3: "e"},
        {3: None},
        {1: "f"},
    ):
        upsert(table, *changes.items())
        expected |= changes
        assert collect_sorted_rows(table.read()) == [
            row for row in sorted(expected.items()) if row[1]
        ]
        assert (
            max(
                Counter(
                    bucket for _, bucket in get_scanned_partitions(table.read())
                ).values()
            )
            <= 2
        )


def test_compacts_only_buckets_exceeding_max_change_sets(table):
    table = replace(table, max_change_sets=2)
    upsert(table, *((key, "old") for key in range(100)))
    for value in "abc":
        upsert(table, (0, value))
    assert collect_sorted_rows(table.read()) == [
        (0, "c"),
        *((key, "old") for key in range(1, 100)),
    ]
    buckets_per_version = Counter(
        version for version, _ in get_scanned_partitions(table.read())
    )
    assert buckets_per_version == {
        0: get_compute_partition_count(table.spark) - 1,
        3: 1,
    }


def test_upsert_replaces_all_rows_for_a_key(table):
    upsert(table, (1, "a"), (1, "b"))
    upsert(table, (1, "c"))
    upsert(table, (1, "d"), (1, "e"))
    assert collect_sorted_rows(table.read()) == [(1, "d"), (1, "e")]


def test_upsert_overwrites_same_version_and_rejects_older_version(table):
    upsert(table, (1, "a"), version=0)
    upsert(table, (2, "first attempt"), version=1)
    upsert(table, (3, "second attempt"), version=1)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (3, "second attempt")]
    assert collect_sorted_rows(table.read(before=1)) == [(1, "a")]
    with pytest.raises(IntegrityError):
        upsert(table, (4, "too old"), version=0)


def test_upsert_is_not_committed_when_validation_fails(table):
    def fail_validation(merged_df):
        assert collect_sorted_rows(merged_df) == [(1, "b")]
        raise IntegrityError("refused")

    upsert(table, (1, "a"))
    with pytest.raises(IntegrityError):
        upsert(table, (1, "b"), check=fail_validation)
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    upsert(table, (2, "c"))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "c")]


def make_large_df(spark):
    return spark.range(5000).select(
        F.col("id").cast("int").alias("key"), F.lit("a").alias("value")
    )


def test_read_shuffles_only_potentially_changed_rows(spark, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    table.initialize(make_large_df(spark))
    upsert(table, (0, "b"), (1, None))
    with shuffled(spark) as shuffle_metrics:
        actual = sorted(table.read().collect())
    assert actual == [(0, "b"), *((key, "a") for key in range(2, 5000))]
    assert shuffle_metrics["rows"] < 100


def test_aligned_table_writes_prepartitioned_rows_without_extra_shuffle(spark, table):
    table = replace(table, align_on=["key"])
    partitioned_df = make_large_df(spark).repartition(
        get_compute_partition_count(spark), "key"
    )
    with shuffled(spark) as shuffle_metrics:
        table.initialize(
            partitioned_df.groupBy("key").agg(F.max("value").alias("value"))
        )
    assert shuffle_metrics["rows"] == table.read().count() == 5000
    assert len(table.read().inputFiles()) == get_compute_partition_count(spark)


def test_enabling_alignment_preserves_existing_bucketing(table):
    upsert(table, *((key, "old") for key in range(20)))
    table = replace(table, align_on=["key"], max_change_sets=0)
    upsert(table, (0, None), (1, "new"))
    assert collect_sorted_rows(table.read()) == [
        (1, "new"),
        *((key, "old") for key in range(2, 20)),
    ]
