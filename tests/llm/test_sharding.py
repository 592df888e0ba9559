"""Tests that histogram sort produces exact counts below each splitter and balanced shards."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barloom.llm.sharding import shard_documents, write_shards
from barloom.llm.splitters import (
    uniform_split_targets,
    find_splitters,
    range_partition_id,
)
from barloom.session import SHUFFLE_PARTITIONS
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, text


def test_splitters_meet_tolerance_with_exact_counts_on_skewed_keys(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id * id * id * id * id AS key", "id % 5 + 1 AS weight"
    )
    splitters = find_splitters(skewed_df, "weight", uniform_split_targets(7, 0.01))
    rows = skewed_df.withColumn("range", range_partition_id(splitters)).collect()
    for index, splitter in enumerate(splitters, start=1):
        weights_below = [row.weight for row in rows if row.key < splitter.key]
        assert (sum(weights_below), len(weights_below)) == splitter[1:]
        assert abs(sum(weights_below) - 9000 * index / 7) <= 0.005 * 9000 / 7
    assert all(
        row.range == sum(boundary.key <= row.key for boundary in splitters)
        for row in rows
    )


def test_shards_are_balanced_when_half_the_rows_are_duplicates(spark, configure):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(text(n, n % 40) for n in range(600)),
        *[text(0, 20)] * 600,
    ]
    sharded_df = shard_documents(documents(spark, enumerate(texts)), 5)
    rows = collect_by_id(sharded_df.withColumn("task", F.spark_partition_id()))
    sizes = [rows[n].size for n in range(len(texts))]
    assert sizes == [len((doc_text or "").encode()) + 1 for doc_text in texts]
    for shard in range(5):
        shard_rows = [row for row in rows.values() if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 5) <= max(sizes)
    assert len({row.task for row in rows.values()}) > 5

    configure(SHUFFLE_PARTITIONS, "29")
    repartitioned_rows = collect_by_id(
        shard_documents(documents(spark, enumerate(texts), 1), 5)
    )
    assert repartitioned_rows == {n: row[:-1] for n, row in rows.items()}


def test_small_duplicate_groups_stay_in_one_shard(spark):
    texts = [text("long", 200), *(text(n % 50, 10) for n in range(200))]
    rows = shard_documents(documents(spark, enumerate(texts)), 8).collect()
    assert set(
        Counter(
            doc_text for doc_text, _ in {(row.text, row.shard) for row in rows}
        ).values()
    ) == {1}


def test_handles_more_shards_than_rows_and_single_shard(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    assert [row.slot for row in shard_documents(docs_df, 16).collect()] == [0, 0]
    assert sorted(row[-2:] for row in shard_documents(docs_df, 1).collect()) == [
        (0, 0),
        (0, 1),
    ]


def test_shard_part_files_are_written_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, [(n, text(n, 9)) for n in range(200)])
    write_shards(shard_documents(docs_df, 2), str(tmp_path / "shards"))
    shard_slots = [
        pq.read_table(sorted(shard_dir.glob("part-*")))["slot"].to_pylist()
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert sum(map(len, shard_slots)) == 200 and all(
        slots == list(range(len(slots))) for slots in shard_slots
    )
