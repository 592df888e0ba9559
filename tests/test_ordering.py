"""Tests comparing distributed running totals, lag and connected components with naive versions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barloom.operators import components, ordering
from barloom.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def rows(spark, configure):
    """Create a skewed DataFrame of 3,000 rows, half of them in the group `hot`."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_id = F.col("id")
    group = F.when(row_id % 2 == 0, "hot").otherwise((row_id % 37).cast("string"))
    return spark.range(3000).select(
        row_id, group.alias("group"), F.hash(row_id).alias("value")
    )


def test_running_totals_accumulate_across_range_partitions(rows):
    sort_cols = [F.col("group"), F.desc("id")]
    expected = rows.toPandas().sort_values(["group", "id"], ascending=[True, False])
    expected = expected.assign(position=range(1, 3001), total=expected.value.cumsum())
    actual = ordering.with_running_totals(
        rows, sort_cols, position=F.lit(1), total="value"
    )
    assert_same_rows(actual, expected)


def test_with_row_number_handles_empty_input(rows):
    assert (
        ordering.with_row_number(rows.where("id < 0"), ["id"], "position").count() == 0
    )


def test_with_previous_row_splits_skewed_group_and_matches_lag(rows):
    previous = F.lag(F.struct("id", "value")).over(
        Window.partitionBy("group").orderBy("id")
    )
    actual = ordering.with_previous_row(
        rows, "group", ["id"], ["value"], max_window_rows=100
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        rows.withColumn("previous", previous)
    )
    partition_ids = actual.withColumn("task", F.spark_partition_id()).toPandas().task
    assert partition_ids.value_counts().max() < len(partition_ids) / 4


@pytest.mark.parametrize("links_per_batch", ["2", "10000"])
def test_connected_components_of_chain_ring_and_star_graphs(
    spark, configure, links_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    nodes = np.random.default_rng(1).permutation(100).tolist()
    chain = nodes[:50]
    ring = nodes[50:70]
    star = nodes[70:99]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((star[0], n) for n in star),
    ]
    expected_roots = {
        node: min(component)
        for component in (chain, ring, star, nodes[99:])
        for node in component
    }

    actual = components.connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )
    assert (
        dict(enumerate(components.local_components(100, *np.array(edges).T)))
        == expected_roots
    )
