"""Tests that the metric range join matches a brute-force comparison of all pairs."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import range_join
from barloom.llm.range_join import embedding_near_duplicates
from barloom.session import create_small_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import brute_force_components


def table(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.98), (24, 0.95)])
def test_links_across_cells_and_tiles_match_brute_force(spark, dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    scattered = rng.standard_normal((200, dimensions))
    clustered = scattered[0] + 0.2 * rng.standard_normal((120, dimensions))
    vectors = np.vstack(
        [
            scattered,
            clustered,
            scattered[[1] * 30],
            scattered[2] * np.arange(2, 60)[:, None],
        ]
    )
    ids = (rng.permutation(len(vectors)) * 10**10).tolist()
    is_similar = (l2_normalize(vectors) @ l2_normalize(vectors).T >= threshold).tolist()
    result_df = embedding_near_duplicates(
        table(spark, zip(ids, vectors.tolist())), threshold, 12
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        ids, lambda a, b: is_similar[a][b]
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        range_join, "map_tiles", map_tiles_spy := Mock(wraps=range_join.map_tiles)
    )
    vectors = 1 + 0.02 * np.random.default_rng(0).standard_normal((3000, 16))
    result_df = embedding_near_duplicates(
        table(spark, enumerate(vectors.tolist())), cell_rows=100
    )
    assert collect_sorted_rows(result_df) == [(n, 2999, 0, not n) for n in range(3000)]
    assert map_tiles_spy.call_args.args[0].isEmpty()


def test_zero_and_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]] * 2
    valid = [[1e300, 0.0], [1e-300, 0.0], [1.0, 0.0, 0.0], [2.0, 0.0, 0.1], [-1.0, 0.0]]
    rows = [(None, [1.0, 0.0]), *enumerate([*invalid, *valid]), (16, [-1.0, 0.0])]
    assert collect_sorted_rows(embedding_near_duplicates(table(spark, rows))) == [
        *((n, 0, n, True) for n in [None, *range(12)]),
        *[(12, 1, 12, True), (13, 1, 12, False), (14, 1, 14, True), (15, 1, 14, False)],
        *[(16, 1, 16, True)] * 2,
    ]


def test_only_vectors_near_a_cell_boundary_are_replicated():
    angles = np.radians([5, 35, 37, 53, 55])
    points = pa.record_batch(
        {"vector": np.column_stack([np.cos(angles), np.sin(angles)]).tolist()}
    )
    assignments = range_join._with_cells(points, np.eye(2), math.sqrt(2 - 2 * 0.95))
    assert assignments["visits"].to_pylist() == [[], [], [1], [0], []]
